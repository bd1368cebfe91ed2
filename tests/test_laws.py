"""Laws the jobs promise, checked on the sample tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.plans import corpus, retrieval
from promptlake.plans.tables import inputs, prompts


def test_scores_bounded_and_not_increasing(spark, tables):
    hits = retrieval.cosine_top_k(spark, tables)
    assert hits.where((F.col("score") < -1) | (F.col("score") > 1)).count() == 0
    w = Window.partitionBy("config", "query_id").orderBy("rank")
    rising = hits.withColumn("_prev", F.lag("score").over(w)).where(F.col("score") > F.col("_prev"))
    assert rising.count() == 0
    assert hits.groupBy("config", "query_id").count().where("count > 10").count() == 0


def test_context_text_never_shorter(spark, tables):
    inp = inputs(spark, tables)
    shorter = inp.where((tx.char_count("content") > 0)
                        & (F.length("text_config_b") < F.length("text_config_a")))
    assert shorter.count() == 0


def test_one_row_per_distinct_id(spark, tables):
    latest = corpus.latest_prompt_revisions(spark, tables)
    raw = prompts(spark, tables)
    assert latest.count() == raw.select("id").distinct().count()
    assert latest.agg(F.sum("n_rows")).first()[0] == raw.count()


def test_value_counts_sum_to_non_null_rows(spark, tables):
    counts = {r.column_name: r.total for r in corpus.value_counts(spark, tables).groupBy("column_name").agg(
        F.sum("count").alias("total")).collect()}
    raw = prompts(spark, tables)
    for c in ("language", "difficulty", "has_placeholders"):
        assert counts[c] == raw.where(F.col(c).isNotNull()).count()
