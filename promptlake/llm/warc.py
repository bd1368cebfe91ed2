"""Write web captures as WARC archives and read them back, one nested row per capture.

A capture is a transaction of three records: the request, the response and a
metadata record that carries the page's id.  The request and the metadata name
the response they belong to in WARC-Concurrent-To.  A response whose payload
another capture already holds is written as a revisit record that refers to
it and has no payload of its own.

Archives are written and read through Spark's file systems only.  Spark's text
writer ends every row with a separator; with two line breaks as separator
that is exactly how a WARC record ends.
"""

from __future__ import annotations

import gzip
import io
import math
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty
from promptlake.runtime import fresh_dir, write_and_read

CRLF = "\r\n"
# Uncompressed bytes per archive file: a reader holds one file at a time.
FILE_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED_AT = "2026-01-01T00:00:00Z"

RECORD_COLUMNS = {
    "type": pa.string(), "record_id": pa.string(), "concurrent_to": pa.string(), "refers_to": pa.string(),
    "target_uri": pa.string(), "headers": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a text or binary column, as WARC headers state it."""
    # 10 hexadecimal digits are 40 bits, which is 8 digits of base 32.
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line; a null value leaves it out."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def _record(kind: Column, record_id: Column, media_type: Column, block: Column, *headers: Column) -> Column:
    """The text of a record without the two line breaks that end it."""
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), _header("WARC-Type", kind), _header("WARC-Record-ID", record_id),
                    _header("WARC-Date", F.lit(CAPTURED_AT)), *headers, _header("Content-Type", media_type),
                    _header("Content-Length", F.octet_length(block)), F.lit(CRLF), block)


def _record_id(part: str, id_col: Column, digest: Column) -> Column:
    """A URN that depends on the page id, the payload and the part of the transaction only."""
    name = F.md5(F.concat_ws("|", F.lit(part), F.coalesce(id_col.cast("string"), F.lit("null")), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_warc(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, *,
               min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Write every row of `pages` as a request, a response or revisit, and a metadata record.

    Of the rows with equal payloads of at least `min_revisit_bytes` bytes, the
    one with the largest id is the response and the others revisit it.  A null
    payload is an empty one.  A null URL leaves out the target header.  Line
    breaks in a URL are percent-encoded.  Rows that repeat both id and payload
    get the same record ids.  An empty table gives an archive without records.
    """
    payload = text_or_empty(F.col(payload_col))
    rows = pages.select(F.col(id_col).alias("id"), payload.alias("payload"),
                        F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
                        .alias("url"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload")), "bytes": F.octet_length("payload").cast("long")})
    # A payload that a third of the pages share is one row per task here.
    shared = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("captures"))
              .where("captures > 1").select("digest", "holder"))
    # Read back from a table, this side gets a shuffle of its own, and Spark can split a hot payload in the join.
    shared = write_and_read(shared, fresh_dir(pages.sparkSession, "shared_payloads"))
    rows = rows.join(shared, "digest", "left")
    revisits = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))

    url, digest = F.col("url"), F.col("digest")
    response_id = _record_id("response", F.col("id"), digest)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    _header("Content-Length", F.col("bytes")), F.lit(CRLF))
    target = _header("WARC-Target-URI", url)
    ask = F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{CRLF}{CRLF}"))
    request = _record(F.lit("request"), _record_id("request", F.col("id"), digest),
                      F.lit("application/http;msgtype=request"), ask, target,
                      _header("WARC-Concurrent-To", response_id))
    response = _record(F.when(revisits, "revisit").otherwise("response"), response_id,
                       F.lit("application/http;msgtype=response"),
                       F.concat(http, F.when(revisits, "").otherwise(F.col("payload"))), target,
                       _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
                       _header("WARC-Profile", F.when(revisits, REVISIT_PROFILE)),
                       _header("WARC-Refers-To", F.when(revisits, _record_id("response", F.col("holder"), digest))))
    about = F.concat(_header("page-id", F.col("id")), _header("refers-to-page-id", F.when(revisits, F.col("holder"))))
    metadata = _record(F.lit("metadata"), _record_id("metadata", F.col("id"), digest),
                       F.lit("application/warc-fields"), about, target, _header("WARC-Concurrent-To", response_id))

    size = pages.select(F.octet_length(payload).alias("bytes")).agg(F.sum(F.col("bytes") + 2000)).first()[0] or 0
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .repartition(max(1, math.ceil(size / file_bytes)))
     .write.mode("errorifexists").option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def _read_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive, in the order of RECORD_COLUMNS."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        kind, headers, payload = fields["warc-type"], block, b""
        if fields.get("content-type", "").startswith("application/http"):
            headers, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
        if kind == "revisit":
            # The payload is with the response that this one refers to; the headers describe it.
            size = next(int(h.partition(b":")[2]) for h in headers.split(b"\r\n")
                        if h.lower().startswith(b"content-length:"))
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
        yield (kind, fields["warc-record-id"], fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
               fields.get("warc-target-uri"), headers.decode("utf-8", "replace"), payload, size, digest)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(RECORD_COLUMNS.items()))
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            with gzip.open(io.BytesIO(content.as_py())) as stream:
                for record in _read_records(stream):
                    rows.append(record)
                    held += len(record[6])
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)


def read_warc_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped archives under `path`, with the columns of RECORD_COLUMNS.

    For a revisit, size and digest are those of the payload it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    names = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long"}
    return files.mapInArrow(_parse_archives, ", ".join(f"{c} {names[t]}" for c, t in RECORD_COLUMNS.items()))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: `response`, `request` and `metadata`, each a struct of its record.

    Requests and metadata join the response or revisit they are concurrent to;
    a missing one is null, and of repeated ones a single one is taken.  The
    response has all columns of `records`; a caller that needs no payloads
    drops that column first, and the join then moves none.
    """
    response = records.where("type IN ('response', 'revisit')").select(
        "record_id", F.struct(*(c for c in records.columns if c != "concurrent_to")).alias("response"))

    def side(kind: str) -> DataFrame:
        fields = F.struct("record_id", "target_uri", "headers")
        return (records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
                .groupBy(F.col("concurrent_to").alias("record_id")).agg(F.max(fields).alias(kind)))

    return (response.join(side("request"), "record_id", "left").join(side("metadata"), "record_id", "left")
            .select("response", "request", "metadata"))


def metadata_field(name: str) -> Column:
    """A field of a capture's metadata record, null if it is absent."""
    found = F.regexp_extract(F.col("metadata.headers"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))
