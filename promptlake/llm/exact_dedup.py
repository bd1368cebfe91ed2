"""Exact deduplication through an extendible-hash index of the distinct texts.

Texts are entered under a 64-bit hash key.  A directory over the leading bits
of the key assigns every key to a bucket.  It doubles, taking in one more bit,
while a bucket is overfull, so each bucket is a range of keys of bounded size.
One task owns a bucket: it gets the bucket's texts in key order, chains the
different texts that share a key, and finds copies by comparing the texts
themselves.  What it finds is written to the index in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty, unused_names
from promptlake.runtime import fresh_dir, write_and_read

# Keys in a bucket.
BUCKET_ENTRIES = 1 << 13
# Keys spread evenly, so a directory that doubled this often beyond its expected depth has keys that don't differ in more bits.
SPARE_DOUBLINGS = 6
# Characters of text that a task holds to count copies before they travel.
HELD_CHARS = 16 << 20
MARKS = ("keep_id", "group_size", "kept", "text_sha256")


def split_directory(fill: dict[int, int], bits: int, capacity: int) -> list[int]:
    """The bucket of every directory slot, given the entries counted under each `bits` leading key bits.

    One bucket covers the whole directory at first.  A bucket above `capacity`
    splits in two by its next key bit, down to a single slot.
    """
    upto = [0, *accumulate(fill.get(slot, 0) for slot in range(1 << bits))]
    owner: list[int] = []
    waiting, buckets = [(0, 1 << bits)], 0
    while waiting:
        first, end = waiting.pop()
        if upto[end] - upto[first] > capacity and end - first > 1:
            middle = (first + end) // 2
            waiting += [(middle, end), (first, middle)]
        else:
            owner += [buckets] * (end - first)
            buckets += 1
    return owner


def _slot(depth: int) -> Column:
    """The directory slot of a key: its leading `depth` bits."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def grow_directory(keys: DataFrame, capacity: int) -> list[int]:
    """The bucket of every slot of a directory that has doubled until no bucket holds more than `capacity` of `keys`.

    Keys that differ only in their last bits stay together.
    """
    depth = (keys.count() // capacity).bit_length()
    deepest = depth + SPARE_DOUBLINGS
    while True:
        counts = keys.groupBy(_slot(depth).alias("slot")).count().toArrow()
        fill = dict(zip(*(counts[c].to_pylist() for c in ("slot", "count"))))
        if depth == deepest or max(fill.values(), default=0) <= capacity:
            return split_directory(fill, depth, capacity)
        depth += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _enter(chain: dict[str, list], text: str, keep_id, copies: int) -> bool:
    """Add copies of a text to a chain of different texts; true if the text is new to it."""
    entry = chain.get(text)
    if entry is None:
        chain[text] = [keep_id, copies]
        return True
    if entry[0] is None or (keep_id is not None and keep_id > entry[0]):
        entry[0] = keep_id
    entry[1] += copies
    return False


def build_text_index(docs: DataFrame, id_col: str, text_col: str, *, bucket_entries: int = BUCKET_ENTRIES,
                     hash_key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """The written index: (bucket, key, text_sha256, keep_id, group_size), one row per distinct text.

    Copies are counted within every reading task first, so a text that fills a
    third of the table reaches its owner as few rows.
    """
    spark = docs.sparkSession
    text = text_or_empty(F.col(text_col))
    keys = write_and_read(docs.select(hash_key(text).alias("key")).distinct(), fresh_dir(spark, "text_keys"))
    # Four bytes a slot and a few slots per bucket: about 10 MB for ten billion texts.
    directory = np.array(grow_directory(keys, bucket_entries), np.int32)
    unread_bits = 64 - (len(directory).bit_length() - 1)
    rows = docs.select(hash_key(text).alias("key"), text.alias("text"), F.col(id_col).alias("keep_id"))
    id_type = rows.schema["keep_id"].dataType.simpleString()
    entry_schema = f"bucket int, key long, text string, keep_id {id_type}, copies long"
    index_schema = f"bucket int, key long, text_sha256 string, keep_id {id_type}, group_size long"
    entry_arrow, index_arrow = (spark.createDataFrame([], s).toArrow().schema for s in (entry_schema, index_schema))

    def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def entries_of(chains: dict[int, dict]) -> pa.RecordBatch:
        return batch_of([(int(directory[key % (1 << 64) >> unread_bits]), key, text, *entry)
                         for key, chain in chains.items() for text, entry in chain.items()], entry_arrow)

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains, held = {}, 0
        for key, text, keep_id in _rows(batches):
            if _enter(chains.setdefault(key, {}), text, keep_id, 1):
                held += len(text) + 100
            if held >= HELD_CHARS:
                yield entries_of(chains)
                chains, held = {}, 0
        if chains:
            yield entries_of(chains)

    def own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (bucket, key), entries in groupby(_rows(batches), itemgetter(0, 1)):
            chain = {}
            for _, _, text, keep_id, copies in entries:
                _enter(chain, text, keep_id, copies)
            found += [(bucket, key, sha256(text.encode()).hexdigest(), *entry) for text, entry in chain.items()]
            if len(found) >= 10_000:
                yield batch_of(found, index_arrow)
                found = []
        if found:
            yield batch_of(found, index_arrow)

    index = (rows.mapInArrow(count_copies, entry_schema).repartition("bucket").sortWithinPartitions("bucket", "key")
             .mapInArrow(own_buckets, index_schema))
    return write_and_read(index, fresh_dir(spark, "text_index"))


def mark_duplicates(docs: DataFrame, id_col: str, text_col: str, *, bucket_entries: int = BUCKET_ENTRIES,
                    hash_key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """`docs` with the group of equal texts that each row belongs to.

    Adds `keep_id` (the largest id among the equal texts), `group_size`,
    `kept` (this row's id is that id) and `text_sha256` (lowercase hex of the
    UTF-8 text), replacing input columns of those names.  Null counts as the
    empty text.  A null id stays only if no equal text has an id.  Rows that repeat the
    id and the text of another row are marked alike.  An empty table gives an
    empty result.
    """
    docs = docs.drop(*MARKS)
    key, sha = unused_names(docs, "key", "sha")
    index = build_text_index(docs, id_col, text_col, bucket_entries=bucket_entries, hash_key=hash_key)
    text = text_or_empty(F.col(text_col))
    keyed = docs.withColumns({key: hash_key(text), sha: F.sha2(text, 256)})
    marks = index.select(F.col("key").alias(key), F.col("text_sha256").alias(sha), "keep_id", "group_size")
    return (keyed.join(marks, [key, sha])
            .select(*docs.columns, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col(sha).alias("text_sha256")))


def drop_duplicates(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    """One row of `docs` per distinct text, the one with the largest id, with the columns of `docs`."""
    # Whole rows travel in one column, so no input column can clash with a mark.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*docs.columns).alias("row"))
    marked = mark_duplicates(rows, "id", "text", **options)
    return marked.where("kept").dropDuplicates(["text_sha256"]).select("row.*")
