"""Streaming jobs: same result as the batch jobs, whatever the batch boundaries, across a restart."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from promptlake.operators.revisions import latest_revisions
from promptlake.plans import corpus as corpus_jobs
from promptlake.plans.tables import prompts
from promptlake.runtime import read_table, work_root
from promptlake.streaming import exports as se
from promptlake.streaming import requests as sq


def _split_by_day(df, folder, column, days):
    """Write the rows as one Parquet file per arrival day, in arrival order."""
    day = F.to_date(column)
    for d in days:
        df.where(day == d).coalesce(1).write.parquet(f"{folder}/day={d}")


def test_export_stream_matches_merge(spark, tables):
    root = f"{work_root(spark)}/stream-test/{uuid.uuid4().hex}"
    lines = read_table(spark, tables, "prompt_exports")
    files = sorted(r.export_file for r in lines.select("export_file").distinct().collect())
    for i, f in enumerate(files):
        lines.where(F.col("export_file") == f).coalesce(1).write.parquet(f"{root}/in/part={i}")
    lines.where(F.col("export_file") == files[0]).coalesce(1).write.parquet(f"{root}/in/part=again")
    se.ingest_stream(se.read_export_stream(spark, f"{root}/in"), f"{root}/log", f"{root}/q",
                     f"{root}/ck").awaitTermination()
    got = se.current_corpus(spark, prompts(spark, tables), f"{root}/log")
    expected = corpus_jobs.merge_exports_into_corpus(spark, tables)
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    snapshot = se.compact_corpus(spark, prompts(spark, tables), f"{root}/log", f"{root}/snapshot")
    assert sorted(snapshot.select(*got.columns).collect()) == sorted(got.collect())
    quarantined = se.read_quarantine(spark, f"{root}/q").count()
    _, batch_quarantine = corpus_jobs._export_records(spark, tables)
    assert quarantined == batch_quarantine.count()
    assert latest_revisions(got).count() == got.count()


def test_daily_counts_keep_late_requests(spark):
    import datetime as dt

    schema = ("request_id long, session_id long, issued_at timestamp, received_at timestamp, query_text string, "
              "config string, top_k int, filter_category string, filter_tag string")
    # Made-up requests: the third arrives ten days after it was issued, in a later file.
    early = [(1, 1, dt.datetime(2026, 1, 20, 9), dt.datetime(2026, 1, 20, 9), "A", "config_a", 5, None, None),
             (2, 1, dt.datetime(2026, 1, 20, 10), dt.datetime(2026, 1, 20, 10), "a ", "config_a", 5, None, None)]
    late = [(3, 1, dt.datetime(2026, 1, 10, 8), dt.datetime(2026, 1, 20, 11), "b", "config_a", 5, None, None),
            (1, 1, dt.datetime(2026, 1, 20, 9), dt.datetime(2026, 1, 20, 9), "A", "config_a", 5, None, None)]
    root = f"{work_root(spark)}/stream-test/{uuid.uuid4().hex}"
    struct = spark.createDataFrame(early, schema).schema
    for part, rows in enumerate((early, late)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/part={part}")
        stream = sq.read_request_stream(spark, f"{root}/in", struct)
        sq.daily_counts_stream(stream, f"{root}/updates", f"{root}/ck", state_partitions=2).awaitTermination()
    got = {(r.day.isoformat(), r.query): r.requests for r in sq.read_daily_counts(spark, f"{root}/updates").collect()}
    assert got == {("2026-01-20", "a"): 2, ("2026-01-10", "b"): 1}
