"""Import of embedding matrices stored as NumPy .npy shard files.

Each file is read whole by one task through Spark's binaryFile source (so a
shard must stay under 2 GiB) and unpacked with ``allow_pickle=False``.  Rows
come out as (path, pos, embedding); ids are attached by joining a companion
table of (shard, pos, id), never by file order.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROWS_SCHEMA = "path string, pos bigint, embedding array<float>"


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            matrix = np.load(io.BytesIO(content), allow_pickle=False)
            if matrix.ndim != 2:
                raise ValueError(f"{path}: expected a 2-D matrix, got shape {matrix.shape}")
            yield pd.DataFrame({
                "path": path,
                "pos": np.arange(matrix.shape[0], dtype=np.int64),
                "embedding": list(matrix.astype(np.float32)),
            })


def read_npy_shards(spark: SparkSession, path: str, glob: str = "*.npy") -> DataFrame:
    """One row per matrix row of every .npy file under `path`: (path, pos, embedding)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_unpack, _ROWS_SCHEMA)


def attach_ids(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Join matrix rows to ids through (shard, pos) → id.

    `positions` has shard, pos and id; shard is the end of the file's path,
    as many parts of it as the companion table uses (``x.npy``, ``a/x.npy``),
    the same number in every row.  A row without a companion entry is
    dropped; use an anti join to report them.
    """
    parts = positions.select(F.size(F.split("shard", "/")).alias("n")).first()
    name = F.substring_index("path", "/", -(parts["n"] if parts else 1))
    keyed = rows.withColumn("shard", name)
    return keyed.join(positions, ["shard", "pos"], "inner").select("id", "shard", "pos", "embedding")


def number_rows(rows: DataFrame, file_col: str, pos_col: str) -> DataFrame:
    """`rows` with `row`, their place from 0 when the files are read one after the other in path order.

    Only row counts per file meet in one task.
    """
    earlier = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows")).select(
        file_col, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(files, file_col).withColumn("row", F.col("_start") + F.col(pos_col)).drop("_start")
