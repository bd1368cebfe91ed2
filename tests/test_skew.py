"""A key holding a third of all rows: results stay right and is reduced before any shuffle."""

from __future__ import annotations

import datetime as dt
from promptlake.operators.revisions import latest_revisions
from promptlake.sources.corpus import PROMPT_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_prompt_id_is_reduced_map_side(spark):
    rows = []
    for i in range(3000):
        pid = "hot" if i % 3 == 0 else f"pk_{i:05d}"
        rows.append(tuple({"id": pid, "version": i % 7, "likes": i}.get(f.name) for f in PROMPT_SCHEMA.fields))
    df = spark.createDataFrame(rows, PROMPT_SCHEMA).repartition(12)
    out = latest_revisions(df, with_row_count=True)
    hot = out.where("id = 'hot'").first()
    assert (hot.version, hot.likes, hot.n_rows) == (6, 2988, 1000)
    assert out.count() == 2001
    plan = _plan(out)
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")
