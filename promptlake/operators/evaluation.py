"""Relevance judgments and retrieval quality: precision, recall, reciprocal rank, nDCG.

Everything is joins and aggregations keyed by (config, query_id, id); the
ideal ranking per query is a per-group top 10, limited on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlake.operators.frames import ranked_top_per_group

RELEVANT_GRADE = 2
CUTOFF = 10


def resolve_judgments(judgments: DataFrame) -> DataFrame:
    """One grade per (query_id, id): the latest non-null grade, ties to the higher one."""
    graded = F.when(F.col("grade").isNotNull(), F.struct("judged_at", "grade"))
    out = judgments.groupBy("query_id", "id").agg(
        F.max(graded).alias("_latest"),
        F.count(F.lit(1)).alias("n_judgments"),
        F.min("grade").alias("_lo"),
        F.max("grade").alias("_hi"),
    ).where(F.col("_latest").isNotNull())
    return out.select("query_id", "id", F.col("_latest.grade").cast("int").alias("grade"),
                      F.col("n_judgments").cast("bigint"), (F.col("_lo") != F.col("_hi")).alias("disagree"))


def _gain(grade: F.Column, rank: F.Column) -> F.Column:
    return (F.pow(F.lit(2.0), grade.cast("double")) - F.lit(1.0)) / F.log2(rank.cast("double") + F.lit(1.0))


def retrieval_metrics(hits: DataFrame, grades: DataFrame, members: DataFrame, k: int = CUTOFF) -> DataFrame:
    """Per (config, query_id) with a relevant record in the collection: the four metrics at k.

    `hits` has config, query_id, rank, id; `grades` query_id, id, grade;
    `members` config and id of each collection.  Unjudged hits have grade 0.
    """
    judged = grades.join(members.select("config", "id"), "id")
    ideal = ranked_top_per_group(judged, ["config", "query_id"], [F.desc("grade"), F.asc("id")], k, "_pos")
    ideal_agg = ideal.groupBy("config", "query_id").agg(F.sum(_gain(F.col("grade"), F.col("_pos"))).alias("_idcg"))
    totals = judged.groupBy("config", "query_id").agg(
        F.count_if(F.col("grade") >= RELEVANT_GRADE).alias("_n_rel")).where(F.col("_n_rel") > 0)
    h = hits.where(F.col("rank") <= k).join(judged, ["config", "query_id", "id"], "left").withColumn(
        "_g", F.coalesce(F.col("grade"), F.lit(0)))
    hit_agg = h.groupBy("config", "query_id").agg(
        F.count_if(F.col("_g") >= RELEVANT_GRADE).alias("_rel_hits"),
        F.min(F.when(F.col("_g") >= RELEVANT_GRADE, F.col("rank"))).alias("_first"),
        F.sum(_gain(F.col("_g"), F.col("rank"))).alias("_dcg"),
    )
    out = totals.join(ideal_agg, ["config", "query_id"], "left").join(hit_agg, ["config", "query_id"], "left")
    rel_hits = F.coalesce(F.col("_rel_hits"), F.lit(0)).cast("double")
    return out.select(
        "config", "query_id",
        (rel_hits / F.lit(float(k))).alias("precision_at_10"),
        (rel_hits / F.col("_n_rel").cast("double")).alias("recall_at_10"),
        F.coalesce(F.lit(1.0) / F.col("_first").cast("double"), F.lit(0.0)).alias("reciprocal_rank"),
        F.coalesce(F.col("_dcg") / F.col("_idcg"), F.lit(0.0)).alias("ndcg_at_10"),
    )


def mean_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Plain means of the per-query metrics per `keys`, with the query count."""
    return metrics.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.avg("precision_at_10").alias("mean_precision_at_10"),
        F.avg("recall_at_10").alias("mean_recall_at_10"),
        F.avg("reciprocal_rank").alias("mrr"),
        F.avg("ndcg_at_10").alias("mean_ndcg_at_10"),
    )


def evaluate_configs(metrics: DataFrame) -> DataFrame:
    """Per configuration: mean metrics and wins, the queries where its nDCG is strictly higher."""
    means = mean_metrics(metrics, ["config"])
    a = metrics.select("query_id", F.col("config").alias("config"), F.col("ndcg_at_10").alias("_mine"))
    b = metrics.select("query_id", F.col("config").alias("_other_config"), F.col("ndcg_at_10").alias("_theirs"))
    pairs = a.join(b, "query_id").where(F.col("config") != F.col("_other_config"))
    wins = pairs.groupBy("config").agg(F.count_if(F.col("_mine") > F.col("_theirs")).alias("wins"))
    out = means.join(wins, "config", "left")
    return out.select("config", F.col("n_queries").cast("bigint"), "mean_precision_at_10", "mean_recall_at_10",
                      "mrr", "mean_ndcg_at_10", F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"))
