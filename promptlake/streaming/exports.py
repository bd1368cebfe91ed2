"""Export files ingested as a stream and upserted into the corpus.

Each micro-batch parses its lines with the declared schema and appends the
readable records to a revision log, one folder per batch id, and the
unreadable lines to a quarantine, likewise.  The corpus is the latest
revision per id over the starting records and the whole log.  Choosing the
latest revision does not depend on the order in which records arrive and is
unchanged by applying a record twice, so replayed batches, redelivered lines
and restarts have no further effect, and no micro-batch rewrites the corpus.
``compact_corpus`` writes the current corpus as a new snapshot when the log
grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.operators.revisions import latest_revisions
from promptlake.runtime import path_exists
from promptlake.sources.corpus import PROMPT_COLUMNS
from promptlake.sources.exports import LINE_KEYS, parse_export_lines

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_export_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                       files_per_batch: int = 1) -> DataFrame:
    """A stream of export line rows (export_file, line_no, line) from Parquet files."""
    reader = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def ingest_stream(stream: DataFrame, log_dir: str, quarantine_dir: str, checkpoint_dir: str,
                  *, available_now: bool = True):
    """Append each batch's parsed records and quarantined lines under its own batch folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, quarantine = parse_export_lines(batch)
        records.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_corpus(spark: SparkSession, base: DataFrame, log_dir: str) -> DataFrame:
    """The latest revision per id over the starting corpus and every logged record."""
    pooled = base.select(*PROMPT_COLUMNS)
    if path_exists(spark, log_dir):
        pooled = pooled.unionByName(spark.read.parquet(log_dir).select(*PROMPT_COLUMNS))
    return latest_revisions(pooled)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Unreadable lines, each (export_file, line_no) once."""
    q = spark.read.parquet(quarantine_dir)
    return q.groupBy(*LINE_KEYS).agg(F.max(F.struct("line", "reason")).alias("_q")).select(
        *LINE_KEYS, "_q.line", "_q.reason")


def compact_corpus(spark: SparkSession, base: DataFrame, log_dir: str, snapshot_dir: str) -> DataFrame:
    """Write the current corpus as a snapshot keyed by id, to start a new log from."""
    corpus = current_corpus(spark, base, log_dir).repartitionByRange("id").sortWithinPartitions("id")
    corpus.write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)
