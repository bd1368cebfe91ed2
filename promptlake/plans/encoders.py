"""Jobs that learn a text encoder from the corpus and measure it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.functions.hashing import HASH_MODEL
from promptlake.functions.text import collapse_whitespace
from promptlake.operators import evaluation as ev
from promptlake.operators import learned_encoder as le
from promptlake.operators import search as sr
from promptlake.operators.inputs import CONFIGS, inputs_long
from promptlake.plans.tables import hashed_eval_queries, hashing_collection_vectors, inputs
from promptlake.runtime import fresh_dir, materialize, read_table, write_and_read
from promptlake.sources.vector_store import read_vectors, write_vectors

TOP_K = 10


def _learn(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Learn and save an encoder, write the corpus vectors, and encode the evaluation queries: (vectors, queries)."""
    texts = materialize(inputs(spark, tables_dir).select("id", "text_config_a", "text_config_b"))
    # The second input text holds the first, so it alone shows every word in its company.
    le.save_encoder(spark, le.learn_encoder(texts, "text_config_b"), f"{root}/encoder")
    model = le.load_encoder(spark, f"{root}/encoder")
    vectors = inputs_long(texts).select("id", F.lit(le.LEARNED_MODEL).alias("model"), "config",
                                        le.learned_embedding(spark, "text", model).alias("embedding"))
    write_vectors(vectors, f"{root}/vectors")
    queries = read_table(spark, tables_dir, "eval_queries").select(
        "query_id", le.learned_embedding(spark, collapse_whitespace("query_text"), model).alias("embedding"))
    return read_vectors(spark, f"{root}/vectors"), queries


def _compare(spark: SparkSession, tables_dir: str, learned: DataFrame, learned_queries: DataFrame) -> DataFrame:
    grades = materialize(ev.resolve_judgments(read_table(spark, tables_dir, "relevance_judgments")))
    runs = [(le.LEARNED_MODEL, learned, learned_queries),
            (HASH_MODEL, hashing_collection_vectors(spark, tables_dir), hashed_eval_queries(spark, tables_dir))]
    metrics = None
    for model, vectors, queries in runs:
        documents = materialize(vectors.select("config", "id", "embedding"))
        asked = queries.select("query_id", "embedding", F.lit(TOP_K).alias("k"),
                               F.explode(F.array(*[F.lit(c) for c in CONFIGS])).alias("config"))
        found = ev.retrieval_metrics(sr.search_top_k(documents, asked), grades, documents.select("config", "id"))
        found = found.withColumn("model", F.lit(model))
        metrics = found if metrics is None else metrics.unionByName(found)
    means = ev.mean_metrics(metrics, ["model", "config"])
    return means.select("model", "config", F.col("n_queries").cast("bigint"), "mean_precision_at_10",
                        "mean_recall_at_10", "mrr", "mean_ndcg_at_10")


def encode_corpus_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both input texts of every latest record through an encoder learned from them, stored by model and config.

    The encoder, and its retrieval metrics beside the hashing encoder's, are
    written next to the vectors.
    """
    root = fresh_dir(spark, "learned_vectors")
    vectors, queries = _learn(spark, tables_dir, root)
    write_and_read(_compare(spark, tables_dir, vectors, queries), f"{root}/metrics")
    return vectors


def compare_learned_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retrieval metrics of the learned and the hashing encoder over all latest records, per configuration."""
    root = fresh_dir(spark, "learned_vectors")
    return write_and_read(_compare(spark, tables_dir, *_learn(spark, tables_dir, root)), f"{root}/metrics")
