"""Jobs that re-order search results and judge the difference between configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.operators import evaluation as ev
from promptlake.operators import reranking as rr
from promptlake.operators import search as sr
from promptlake.operators.significance import paired_difference_test
from promptlake.plans.retrieval import retrieval_metrics
from promptlake.plans.tables import collection_vectors, eval_query_vectors, latest_prompts
from promptlake.runtime import fresh_dir, materialize, read_table, write_and_read

TOP_K = 10
# Hits per query that the learned model puts in order.
CANDIDATES = 100


def learned_reranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best of every query's 100 most similar records by a model learned from judgments of other queries.

    The weights are saved for new queries, and mean nDCG on held-out queries
    is written beside that of the fixed engagement weight.
    """
    root = fresh_dir(spark, "learned_reranking")
    records = materialize(collection_vectors(spark, tables_dir).select("config", "id", "embedding"))
    queries = eval_query_vectors(spark, tables_dir).withColumn("k", F.lit(CANDIDATES))
    latest = materialize(latest_prompts(spark, tables_dir).select("id", *rr.SIGNALS))
    hits = write_and_read(sr.search_top_k(records, queries), f"{root}/candidates")
    features = materialize(rr.hit_features(hits, latest))
    grades = materialize(ev.resolve_judgments(read_table(spark, tables_dir, "relevance_judgments")))
    models = write_and_read(rr.learn_ranking(features, grades), f"{root}/models")
    ranked = write_and_read(rr.rank_by_model(features, models, TOP_K), f"{root}/ranked")

    members = records.select("config", "id")
    fixed = sr.rerank_by_engagement(hits.drop("rank"), latest, members).where(F.col("rank") <= TOP_K)
    scores = None
    for order, run in (("learned", ranked), ("fixed", fixed)):
        found = ev.retrieval_metrics(run, grades, members).withColumn("order", F.lit(order))
        scores = found if scores is None else scores.unionByName(found)
    write_and_read(ev.mean_metrics(scores, ["order", "config"]), f"{root}/metrics")
    return ranked


def varied_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 records per evaluation query that are similar to it yet differ from each other."""
    records = materialize(collection_vectors(spark, tables_dir).select("config", "id", "embedding"))
    return rr.varied_top_k(records, materialize(eval_query_vectors(spark, tables_dir)), TOP_K)


def config_difference_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per retrieval metric, how far config_b is above config_a and whether that could be chance."""
    return paired_difference_test(retrieval_metrics(spark, tables_dir))
