"""Plan shape: profile and corpus jobs stay in JVM expressions and read only the columns they use."""

from __future__ import annotations

import pytest

from promptlake.plans import corpus

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    corpus.text_length_stats, corpus.prompt_text_features, corpus.validate_corpus, corpus.top_tags,
    corpus.latest_prompt_revisions, corpus.rows_at_positions,
    corpus.placeholder_consistency, corpus.null_counts, corpus.flag_rates,
])
def test_no_python_in_corpus_plans(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_used_columns(spark, tables):
    plan = corpus.top_tags(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tags:array<string>>" in plan


def test_reading_one_vector_partition_reads_no_other(spark):
    import uuid

    from promptlake.runtime import work_root
    from promptlake.sources.vector_store import read_vectors, write_vectors

    path = f"{work_root(spark)}/vectors-test/{uuid.uuid4().hex}"
    rows = [(f"id{i}", m, c, [float(i), 1.0]) for i in range(20) for m in ("m1", "m2") for c in ("config_a", "config_b")]
    write_vectors(spark.createDataFrame(rows, "id string, model string, config string, embedding array<float>"), path)
    part = read_vectors(spark, path, model="m1", config="config_b")
    assert sorted(r.id for r in part.collect()) == sorted(f"id{i}" for i in range(20))
    plan = part._jdf.queryExecution().executedPlan().toString()
    pruned = plan[plan.index("PartitionFilters"):].split("]", 1)[0]
    assert "(model#" in pruned and "= m1)" in pruned and "= config_b)" in pruned, pruned
