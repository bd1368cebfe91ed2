"""Vector tables: (id, embedding) rows stored as Parquet partitioned by model and config.

Partitioning by model and configuration lets a reader of one encoder's one
input configuration prune every other folder at planning time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["model", "config"]


def write_vectors(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write (id, model, config, embedding) rows partitioned by model and config.

    Rows are clustered by partition values first, so each task writes few files;
    rebalancing splits a partition larger than the advisory partition size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) over several tasks.
    """
    (df.select("id", "model", "config", "embedding")
       .hint("rebalance", *PARTITION_COLUMNS)
       .sortWithinPartitions(*PARTITION_COLUMNS, "id")
       .write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_vectors(spark: SparkSession, path: str, model: str | None = None, config: str | None = None) -> DataFrame:
    """Read a vector table, optionally one model and configuration (partition pruned)."""
    df = spark.read.parquet(path)
    if model is not None:
        df = df.where(F.col("model") == model)
    if config is not None:
        df = df.where(F.col("config") == config)
    return df.select("id", "model", "config", "embedding")
