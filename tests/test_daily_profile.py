"""The profile merged from daily summaries against exact statistics of the same records."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from promptlake.operators.daily_profile import merge_summaries, store_summaries
from promptlake.plans.corpus import profile_by_day
from promptlake.plans.tables import prompts
from tests.conftest import data_dir


def measure(value):
    if isinstance(value, bool):
        return None
    return len(value.split()) if isinstance(value, str) else len(value) if isinstance(value, list) else value


def check(profile, rows, columns):
    found = {r.column_name: r for r in profile.collect()}
    assert set(found) == set(columns)
    for name in columns:
        row, cells = found[name], [r[name] for r in rows if r[name] is not None]
        assert (row["rows"], row["nulls"]) == (len(rows), len(rows) - len(cells))
        values = [v for c in cells for v in (c if isinstance(c, list) else [c]) if v is not None]
        counts = Counter(str(v).lower() if isinstance(v, bool) else str(v) for v in values)
        assert abs(row.distinct_values - len(counts)) <= 0.05 * len(counts)
        assert len(set(row.frequent)) == len(row.frequent)
        assert {v for v, n in counts.items() if n >= 0.01 * len(values)} <= set(row.frequent)
        assert all(counts[v] >= 0.005 * len(values) for v in row.frequent)
        sizes = [m for m in map(measure, cells) if m is not None]
        for quantile, share in {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}.items():
            if not sizes:
                assert row[quantile] is None
                continue
            assert sum(s <= row[quantile] for s in sizes) >= (share - 0.01) * len(sizes)
            assert sum(s < row[quantile] for s in sizes) <= (share + 0.01) * len(sizes)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stays_within_the_stated_errors(spark, scale):
    records = prompts(spark, data_dir(scale))
    check(profile_by_day(spark, data_dir(scale)), records.collect(), records.columns)


def test_new_records_leave_stored_summaries_alone(spark, tmp_path):
    rows = [(f"2025-01-0{1 + i % 3}T00:00:00Z" if i % 7 else None, i, "" if i % 2 else f"text {i}", ["a", None], None)
            for i in range(60)]
    records = spark.createDataFrame(rows, "created_at string, n long, text string, tags array<string>, none boolean")
    path = str(tmp_path / "summaries")
    early = F.coalesce(F.col("created_at") < "2025-01-03", F.lit(False))
    store_summaries(records.where(early), path)
    before = spark.read.parquet(path).collect()
    store_summaries(records.where(~early), path)
    after = spark.read.parquet(path)
    assert all(row in after.collect() for row in before)
    check(merge_summaries(after), records.collect(), records.columns)


def test_no_records(spark, tmp_path):
    path = str(tmp_path / "summaries")
    store_summaries(spark.createDataFrame([], "created_at string, n long"), path)
    assert merge_summaries(spark.read.parquet(path)).count() == 0
