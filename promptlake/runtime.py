"""Session-level helpers: table loading, working folders, checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only
    a local session without one gets a fresh temporary folder; on a cluster
    the setting is required, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="promptlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the work root for one run of `job`."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                   row_group_rows: int | None = None) -> DataFrame:
    """Write `df` as Parquet at a new `path` and return the table read back.

    Tasks hold a row group in memory while writing and reading it.  Parquet
    first looks at its size after 100 rows, so give `row_group_rows` where
    rows take megabytes.
    """
    writer = df.write.mode("errorifexists")
    if row_group_rows:
        writer = writer.option("parquet.block.row.count.limit", row_group_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | None):
    """Set one session setting for the duration of a block, then put back what was there."""
    if value is None:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream finds the table `name`: a folder and, if the table is one file, its name in there."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if fs.getFileStatus(p).isDirectory() else (tables_dir, f"{name}.parquet")
