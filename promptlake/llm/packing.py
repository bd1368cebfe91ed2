"""Pack documents into fixed-size training windows by conflict-constrained best fit.

A window (bin) never holds two documents of one source or two documents of one
duplicate cluster, so a model does not read the same voice or the same text
twice in one context.  Each bin carries a bitmap of its sources and one of its
clusters.  Bins are ordered by the room they have left; a document starts at
the tightest bin that has room for it and moves on to the next until one has
no conflict, or opens a new bin.

Tasks pack independently, a chunk of documents at a time, each chunk from
long to short.  Documents are dealt to tasks evenly whatever their source or
cluster, so one that fills a third of the corpus is spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import unused_names

# Pieces packed together: more fill bins better, fewer keep the search for a bin short.
CHUNK_ROWS = 2048


def _bits(labels: Sequence[Hashable]) -> list[int]:
    """A bitmap with one bit for each label; labels that occur once conflict with nothing and get none."""
    bit_of: dict[Hashable, int] = {}
    counts = Counter(labels)
    return [0 if label is None or counts[label] < 2 else 1 << bit_of.setdefault(label, len(bit_of))
            for label in labels]


def best_fit(sizes: Sequence[int], sources: Sequence[Hashable], clusters: Sequence[Hashable],
             capacity: int) -> list[tuple[int, int]]:
    """(bin, offset in the bin) of every piece; None as source or cluster conflicts with nothing."""
    source_bits, cluster_bits = _bits(sources), _bits(clusters)
    in_sources: list[int] = []
    in_clusters: list[int] = []
    bins: list[tuple[int, int]] = []  # (room left, bin), tightest first
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bits[i], cluster_bits[i]
        at = bisect_left(bins, (sizes[i], -1))
        while at < len(bins) and (in_sources[bins[at][1]] & source or in_clusters[bins[at][1]] & cluster):
            at += 1
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        in_sources[number] |= source
        in_clusters[number] |= cluster
        placed[i] = (number, capacity - room)
        insort(bins, (room - sizes[i], number))
    return placed


def pack_documents(docs: DataFrame, id_col: str, size: Column, source: Column, cluster: Column, capacity: int,
                   *, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The windows that hold `docs`: (id_col, piece, first, length, bin, offset).

    A document of more than `capacity` units is cut into full windows and a
    rest, its pieces numbered from 0; `first` is where a piece begins in its
    document, `offset` where it begins in its bin, both in the units of
    `size`.  Every unit of every document is in exactly one bin.

    Null sources and null clusters conflict with nothing.  Documents of size
    0 or null get a place of length 0.  Repeated rows are packed each time.
    An empty table gives an empty result.  Only the four inputs are read, so
    other columns cannot clash.
    """
    spark = docs.sparkSession
    (piece,) = unused_names(docs.select(id_col), "piece")
    length = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    items = docs.select(F.col(id_col).alias("id"), length.alias("size"), source.cast("string").alias("source"),
                        cluster.cast("string").alias("cluster"))
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0))
    pieces = (items.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
              .withColumn("first", F.col("piece") * capacity)
              .withColumn("length", F.least(F.col("size") - F.col("first"), F.lit(capacity)))
              .select("id", "piece", "first", "length", "source", "cluster"))
    id_type = items.schema["id"].dataType
    names = ["id", "piece", "first", "length", "bin", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Bins are numbered within the task, below the task's own number.
        number = TaskContext.get().partitionId() << 40
        for rows in _chunks(batches, chunk_rows):
            placed = best_fit(*(rows.column(c).to_pylist() for c in ("length", "source", "cluster")), capacity)
            bins, offsets = zip(*placed)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in names[:4]), pa.array([number + b for b in bins], pa.int64()),
                 pa.array(offsets, pa.int64())], names)
            number += max(bins) + 1

    # Dealing rows out in turn is even whatever they hold; the order within a task makes a retry repeat it.
    dealt = pieces.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = dealt.sortWithinPartitions(F.xxhash64("id", "piece"), "id", "piece", "length", "source", "cluster")
    packed = ordered.mapInArrow(pack, f"id {id_type.simpleString()}, piece long, first long, length long, "
                                      "bin long, offset long")
    return packed.select(F.col("id").alias(id_col), F.col("piece").alias(piece), "first", "length", "bin", "offset")


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` regrouped into batches of `rows`, the last one shorter."""
    waiting: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, rows - count)
            waiting.append(taken)
            count += taken.num_rows
            batch = batch.slice(taken.num_rows)
            if count == rows:
                yield pa.concat_batches(waiting)
                waiting, count = [], 0
    if waiting:
        yield pa.concat_batches(waiting)
