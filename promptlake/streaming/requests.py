"""Search requests handled as they arrive: answers and daily query counts.

Both jobs read the request log as a file stream and keep their progress in a
checkpoint folder.  Their sinks are idempotent per micro-batch: each batch
writes its own folder named by batch id, replacing whatever an interrupted
run of the same batch left, so a stop and restart neither loses nor repeats
output.  There is no watermark: a request counts and is answered however late
it arrives, so the state keeps every request id (one long each).  The state
lies in RocksDB, on the executors' disks, so it may outgrow their memory.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.functions.timestamps import utc_date
from promptlake.operators import requests as rq
from promptlake.runtime import materialize, session_setting


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves what it changed, not the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would read every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_request_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                        files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of request log files from `source_dir`, `files_per_batch` or about `bytes_per_batch` at a time."""
    reader = spark.readStream.schema(schema)
    reader = (reader.option("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch
              else reader.option("maxFilesPerTrigger", files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def answer_stream(stream: DataFrame, documents: DataFrame, results_dir: str, checkpoint_dir: str,
                  *, available_now: bool = True, state_partitions: int | None = None):
    """Answer each request once, appending (request_id, rank, id, score) per micro-batch.

    `documents` (config, id, embedding, category, tags) is computed once and
    checkpointed before the stream starts.  `state_partitions` fixes how many
    partitions the deduplication state has; it is recorded in the checkpoint
    at the first start and kept by every restart.
    """
    docs = materialize(documents)
    fresh = (stream.select(*rq.LOG_COLUMNS)
             .dropDuplicates(["request_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's requests are written once, so answering reads them instead of
        # running the micro-batch plan again for each of its actions.
        staged = _batch_folder(f"{results_dir}/_requests", batch_id)
        rq.dedupe_requests(batch).write.mode("overwrite").parquet(staged)
        answers = rq.answer(batch.sparkSession.read.parquet(staged), docs)
        answers.write.mode("overwrite").parquet(_batch_folder(results_dir, batch_id))

    writer = fresh.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, stream.sparkSession, state_partitions)


def read_answers(spark: SparkSession, results_dir: str) -> DataFrame:
    """Every answer the stream has written so far."""
    return spark.read.parquet(results_dir).select("request_id", "rank", "id", "score")


def daily_counts_stream(stream: DataFrame, updates_dir: str, checkpoint_dir: str, *, available_now: bool = True,
                        state_partitions: int | None = None):
    """Requests per UTC issue day and normalised query, as a changelog of updated counts.

    Counts are kept in streaming state per one-day window of issue time.
    Every request counts once, however late it arrives.
    """
    counted = (stream.select(*rq.LOG_COLUMNS).dropDuplicates(["request_id"])
               .withColumn("query", F.coalesce(rq.normalized_query("query_text"), F.lit("")))
               .groupBy(F.window("issued_at", "1 day").alias("w"), "query")
               .agg(F.count(F.lit(1)).alias("requests")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_date(F.col("w.start")).alias("day"), "query", "requests")
         .write.mode("overwrite").parquet(_batch_folder(updates_dir, batch_id)))

    writer = (counted.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, stream.sparkSession, state_partitions)


def _start(writer, spark: SparkSession, state_partitions: int | None):
    """Start a stream whose stateful operators get `state_partitions` partitions when given."""
    settings = {"spark.sql.shuffle.partitions": None if state_partitions is None else str(state_partitions),
                **STATE_SETTINGS}
    with ExitStack() as held:
        for key, value in settings.items():
            held.enter_context(session_setting(spark, key, value))
        return writer.start()


def read_daily_counts(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The current count per (day, query): its update from the latest batch."""
    updates = spark.read.parquet(updates_dir)
    latest = updates.groupBy("day", "query").agg(F.max_by("requests", "batch_id").alias("requests"))
    return latest.select("day", "query", F.col("requests").cast("bigint"))
