"""Exact top-k search by integer inner product, pruned by vector length and partial sums.

Vectors are laid out in blocks from long to short.  The block of the longest
vectors is searched first; the k-th best score that a query finds there is a
bar that later blocks have to reach.  Within a block, vectors are rotated so
that the first coordinates hold most of their length.  The inner product of
those coordinates plus the product of the remaining lengths is an upper bound
on the score (Cauchy-Schwarz), and only pairs whose bound reaches the bar are
scored exactly.  Results do not depend on the rotation, only the work does.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promptlake.runtime import fresh_dir, write_and_read

# Vectors per block, queries per block, and vectors scored at once.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
STEP_ROWS = 1024
# Vectors that the rotation is fitted to at most, picked by a hash of their id.
ROTATION_SAMPLE = 10_000
HITS = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(values or [np.zeros(0, np.int64)]).reshape(len(column), dim)


def fit_rotation(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns hold most of the vectors' length."""
    return np.linalg.svd(vectors.T @ vectors)[0]


def _exact(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both integer matrices as floats if every inner product stays exact that way, else unchanged."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    return (left.astype(float), right.astype(float)) if largest < 2 ** 53 else (left, right)


def search_block(queries: np.ndarray, query_ids: np.ndarray, bars: np.ndarray, vectors: np.ndarray,
                 vector_ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, score) of each query's k best vectors among those that reach its bar."""
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    vectors, vector_ids = vectors[order], vector_ids[order]
    head = max(1, vectors.shape[1] // 4)
    turned_queries, turned = queries @ rotation, vectors @ rotation
    query_rest = np.linalg.norm(turned_queries[:, head:], axis=1)
    rest = np.linalg.norm(turned[:, head:], axis=1)
    left, right = _exact(queries, vectors)
    bars = bars.astype(float).copy()
    best = np.zeros((3, 0), np.int64)
    for start in range(0, len(vectors), STEP_ROWS):
        part = slice(start, start + STEP_ROWS)
        bound = turned_queries[:, :head] @ turned[part, :head].T + np.outer(query_rest, rest[part])
        # Slack for the rounding of the rotated coordinates.
        alive = bound + 1e-9 * np.abs(bound) + 1e-3 >= bars[:, None]
        alive &= query_ids[:, None] != vector_ids[part][None, :]
        wanted = np.flatnonzero(alive.any(0))
        if not len(wanted):
            continue
        scores = left @ right[start + wanted].T
        query, at = np.nonzero(alive[:, wanted] & (scores >= bars[:, None]))
        found = np.stack([query, vector_ids[start + wanted[at]], scores[query, at].astype(np.int64)])
        best = np.concatenate([best, found], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        first = np.searchsorted(best[0], best[0])
        place = np.arange(best.shape[1]) - first
        full = place == k - 1
        bars[best[0, full]] = np.maximum(bars[best[0, full]], best[2, full])
        best = best[:, place < k]
    return best[0], best[1], best[2]


def top_inner_products(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, *,
                       scale: float = 64.0, block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` best other vectors by exact inner product.

    Queries are the rows where `is_query` holds; candidates are all rows.
    Every component x counts as floor(scale * x).  Equal scores rank the
    smaller id first.  A query with fewer than `k` candidates gets them all.

    Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part.  Vectors are compared with vectors of their
    own length only.  Rows that share the query's id count as the query.
    Other repeated rows are candidates each.  An empty table gives an empty
    result.  Scores have to fit in 64 bits.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("v"), lambda x: F.floor(x * F.lit(scale)))
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
                             F.col(vector_col).cast("array<double>").alias("v"))
              .where("vec_id IS NOT NULL AND v IS NOT NULL")
              .where(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
              .withColumn("v", whole).withColumn("dim", F.size("v"))
              .withColumn("length", F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    laid_out = write_and_read(
        usable.repartitionByRange(blocks, "dim", F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()),
        fresh_dir(spark, "vector_blocks"))

    sample = laid_out.select("vec_id", "dim", "v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROTATION_SAMPLE).toArrow()
    dims = np.array(sample["dim"], int)
    rotations = {int(d): fit_rotation(_matrix(sample.filter(dims == d)["v"], d).astype(float))
                 for d in np.unique(dims) if d}

    queries = laid_out.where("asks").select(F.col("vec_id").alias("query_id"), "dim", F.col("v").alias("q"))
    parts = max(1, math.ceil(queries.count() / query_rows))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    records = laid_out.select("vec_id", "dim", "v", "block",
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    places = laid_out.groupBy("dim", "block").count().withColumn(
        "first", F.col("block") == F.min("block").over(Window.partitionBy("dim"))).drop("count")

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": [], "vec_id": [], "score": []},
                         pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")]))
        if not len(asked) or not len(block):
            return empty
        dim = block["dim"][0].as_py()
        ids = asked["query_id"].to_numpy()
        query, vec, score = search_block(_matrix(asked["q"], dim), ids, asked["bar"].to_numpy(),
                                         _matrix(block["v"], dim), block["vec_id"].to_numpy(),
                                         rotations.get(dim, np.eye(dim)), k)
        return pa.table({"query_id": ids[query], "vec_id": vec, "score": score})

    def over(asked: DataFrame, where: str) -> DataFrame:
        wanted = places.where(where).drop("first")
        keys = ["dim", "block", "part"]
        candidates = records.join(wanted, ["dim", "block"], "left_semi")
        # Both sides come from one table, so one gets columns of its own.
        return (asked.join(wanted, "dim").groupBy(*keys)
                .cogroup(candidates.toDF(*candidates.columns).groupBy(*keys)).applyInArrow(search, HITS))

    lowest = F.lit(float("-inf"))
    longest = write_and_read(over(queries.withColumn("bar", lowest), "first"), fresh_dir(spark, "longest_hits"))
    bars = (longest.groupBy("query_id").agg(F.count(F.lit(1)).alias("hits"), F.min("score").alias("bar"))
            .where(F.col("hits") >= k).select("query_id", F.col("bar").cast("double").alias("bar")))
    barred = queries.join(bars, "query_id", "left").withColumn("bar", F.coalesce("bar", lowest))
    hits = longest.unionByName(over(barred, "not first"))
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
