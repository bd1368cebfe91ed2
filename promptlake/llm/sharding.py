"""Shuffle a table into shards of equal row counts with a two-pass external shuffle.

The first pass scatters the records over buckets by a seeded hash of their id,
so that each bucket fits in a task's memory.  The second pass puts each bucket
into a Fisher-Yates order and writes it.  Buckets follow one another, which
gives every record a position in one global random order; the shards cut that
order into ranges whose row counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promptlake.llm.columns import unused_names
from promptlake.runtime import fresh_dir

BUCKET_BYTES = 64 << 20
BUCKET_ROWS = 50_000
# Buckets per shuffle partition, so that hashing buckets to partitions stays even.
BUCKETS_PER_PARTITION = 8


def _bucket_orders(buckets: int, longest: int, seed: int, spark) -> DataFrame:
    """(bucket, draw): a Fisher-Yates order of 0 .. longest - 1 for every bucket.

    `range` fixes which task makes which bucket, so the seeded orders are the
    same in every run and in every retried task.
    """
    tasks = max(1, min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    numbers = F.sequence(F.lit(0), F.lit(longest - 1))
    return spark.range(0, buckets, 1, tasks).select(F.col("id").alias("bucket"),
                                                    F.shuffle(numbers, seed).alias("draw"))


def shuffle_into_shards(records: DataFrame, id_col: str, size: Column, shards: int, *, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write `records` in random order as `shards` shards and return the written table.

    The result has every input column, `shard` (0 to `shards` - 1) and `slot`,
    the record's place in its shard, counted from 0 without gaps.  Shards
    differ by at most one row.  `size` is a record's size in bytes and only
    sizes the buckets.

    Null ids are scattered like any other value.  Rows that repeat an id stay
    separate records of one bucket, in an unspecified order among themselves
    if they are equal throughout.  An empty table gives an empty result, fewer rows than
    shards leave some shards empty, and an input column named `shard` or
    `slot` is replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    bucket, place, start, draw = unused_names(records, "bucket", "place", "start", "draw")
    total = records.select(size.alias("size")).agg(F.count(F.lit(1)).alias("rows"),
                                                   F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(math.ceil(total["bytes"] / bucket_bytes), math.ceil(total["rows"] / bucket_rows),
                  BUCKETS_PER_PARTITION * partitions)

    scattered = records.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets)))
    filled = scattered.groupBy(F.col(bucket).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    longest = filled.agg(F.coalesce(F.max("rows"), F.lit(1))).first()[0]
    # An order of 0 .. longest - 1 without the numbers past a bucket's end is a uniform order of that bucket.
    orders = (filled.join(_bucket_orders(buckets, longest, seed, spark), "bucket")
              .select(F.col("bucket").alias(bucket), F.col("start").alias(start),
                      F.filter("draw", lambda i: i < F.col("rows")).alias(draw)))

    within = Window.partitionBy(bucket).orderBy(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.col(id_col))
    placed = scattered.withColumn(place, F.row_number().over(within))
    # The orders hold a number per record, so they are never broadcast.
    placed = (placed.join(orders.hint("merge"), bucket)
              .withColumn(place, F.col(start) + F.element_at(draw, F.col(place))))
    rows = max(total["rows"], 1)
    shard = F.expr(f"int(`{place}` * {shards} div {rows})")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    sharded = (placed.withColumn("shard", shard).withColumn("slot", F.col(place) - first)
               .select(*records.columns, "shard", "slot"))
    path = fresh_dir(spark, "shards")
    (sharded.sortWithinPartitions("shard", "slot").write.mode("errorifexists")
     .option("compression", "zstd").partitionBy("shard").parquet(path))
    return spark.read.schema(sharded.schema).parquet(path)
