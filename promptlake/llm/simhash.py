"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of that bit over the
hashes of the text's word shingles.  Fingerprints within a few bits of each
other link their documents.  To find them, a fingerprint is cut into segments.
Of two fingerprints within the allowed distance, at least one segment differs
in no more than its share of the bits, so each fingerprint looks up every
value in that small Hamming ball around each of its segments, and the full
distance is checked on what it finds.  No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty
from promptlake.llm.components import connected_components
from promptlake.runtime import fresh_dir, write_and_read

HASH_SEED = 42
SEGMENTS = 2
# Shingles whose bits are counted at once, which bounds the memory a long text takes.
SHINGLES_PER_STEP = 1 << 16


def fingerprint(text: str, words: int) -> int:
    """The SimHash of one text over shingles of `words` words, as a signed 64-bit number.

    Letters A to Z are lower-cased and words end at ASCII white space.  A text
    with fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = [end - 1 for end in accumulate(len(token) + 1 for token in tokens)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[min(words, len(ends)) - 1:]))
    votes = np.zeros(64, np.int64)
    for first in range(0, len(spans), SHINGLES_PER_STEP):
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
                           for start, end in spans[first:first + SHINGLES_PER_STEP]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(spans), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, words: int) -> Column:
    """The fingerprint of a text column; null counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((fingerprint(value.as_py(), words) for value in batch), pa.int64())

    return fingerprints(text_or_empty(text))


def link_fingerprints(fingerprints: DataFrame, max_distance: int, segments: int = SEGMENTS) -> DataFrame:
    """(a, b) for every two different values of the column `fingerprint` within `max_distance` bits.

    Of two segments that differ, only the side whose lowest differing bit is
    0 looks the other up, so a pair is found once per segment at most.
    """
    width = 64 // segments
    radius = max_distance // segments
    probes = []
    for segment in range(segments):
        places = range(segment * width, 64 if segment == segments - 1 else (segment + 1) * width)
        inside = sum(1 << place for place in places)
        probes += [(segment, inside, sum(1 << p for p in flipped), 1 << flipped[0] if flipped else 0)
                   for size in range(radius + 1) for flipped in combinations(places, size)]
    ball = F.array(*(F.struct(F.lit(segment).alias("segment"), *(F.lit(_signed(mask)).alias(name) for name, mask in
                                                                 (("inside", inside), ("flip", flip), ("low", low))))
                     for segment, inside, flip, low in probes))
    distinct = fingerprints.select(F.col("fingerprint").alias("a")).distinct()
    looked_up = (distinct.select("a", F.explode(ball).alias("probe"))
                 .where(F.col("a").bitwiseAND(F.col("probe.low")) == 0)
                 .select("a", "probe.segment", (F.col("probe.flip") == 0).alias("same"),
                         F.col("a").bitwiseAND(F.col("probe.inside")).bitwiseXOR(F.col("probe.flip")).alias("value")))
    exact = F.array(*(F.struct(F.lit(segment).alias("segment"), F.lit(_signed(inside)).alias("inside"))
                      for segment, inside in {(p[0], p[1]) for p in probes}))
    table = (distinct.select(F.col("a").alias("b"), F.explode(exact).alias("part"))
             .select("b", F.col("part.segment").alias("segment"),
                     F.col("b").bitwiseAND(F.col("part.inside")).alias("value")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    once = ~F.col("same") | (F.col("a") < F.col("b"))
    # Both sides outgrow what their source's size suggests, so neither may be broadcast.
    return (looked_up.alias("l").hint("merge").join(table.alias("t"), (F.col("l.segment") == F.col("t.segment"))
                                                    & (F.col("l.value") == F.col("t.value")) & near & once)
            .select("a", "b"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, *, shingle_words: int, max_distance: int,
                    columns: list[str] | None = None) -> DataFrame:
    """The `columns` of `docs` (all by default) with `fingerprint` and `component_id`.

    Documents whose fingerprints differ in at most `max_distance` bits are
    linked, and a component holds all documents that links connect;
    `component_id` is its smallest id, null if it has none but null ids.
    Input columns named like the two new ones are replaced.  Null and empty
    texts share fingerprint 0 and are linked like any others.  Repeated rows
    share their component.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    kept = [c for c in (columns or docs.columns) if c not in ("fingerprint", "component_id")]
    marked = docs.withColumn("fingerprint", simhash(F.col(text_col), shingle_words))
    marked = write_and_read(marked.select(*kept, "fingerprint"), fresh_dir(spark, "fingerprints"))
    values = write_and_read(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")),
                            fresh_dir(spark, "fingerprint_values"))
    roots = connected_components(link_fingerprints(values, max_distance))
    rooted = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        *kept, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    """One row of `docs` per component of near-duplicates, the one with the smallest id."""
    # Whole rows travel in one column, so no input column can clash with a result.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    marked = near_duplicates(rows, "id", "text", columns=["id", "row"], **options)
    first = marked.where(F.col("id").eqNullSafe(F.col("component_id")))
    # Ids can repeat, and a component of null ids has no smallest one.
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("#"), F.col("fingerprint")))
    return first.withColumn("group", group).dropDuplicates(["group"]).select("row.*")
