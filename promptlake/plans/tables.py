"""The inputs every job starts from, read from a folder of Parquet tables.

Tables live at ``<tables_dir>/<name>.parquet``.  Derived inputs (latest
revisions, embedding inputs, collections) are plain DataFrames built from
them, so each job reads only the columns it uses and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.functions.hashing import HASH_MODEL, hash_embedding
from promptlake.functions import text as tx
from promptlake.functions import vectors as vx
from promptlake.operators.collections import collection_records
from promptlake.operators.encoding import hash_vectors
from promptlake.operators.inputs import CONFIGS, embedding_inputs
from promptlake.operators.revisions import latest_revisions
from promptlake.operators.vectors import usable_vectors
from promptlake.runtime import read_table
from promptlake.sources.corpus import PROMPT_COLUMNS

# The stored encoder whose vectors the collections hold.
STORED_MODEL = "encoder-small-v1"


def prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw prompt records, the 20 declared columns in order."""
    return read_table(spark, tables_dir, "prompts").select(*PROMPT_COLUMNS)


def latest_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per prompt id: its latest revision."""
    return latest_revisions(prompts(spark, tables_dir))


def inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both embedding input texts of every latest record, with the fields the collections keep."""
    return embedding_inputs(latest_prompts(spark, tables_dir))


def stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored encoder output, every row as written."""
    return read_table(spark, tables_dir, "prompt_vectors")


def collections(spark: SparkSession, tables_dir: str, model: str = STORED_MODEL) -> DataFrame:
    """(collection, id, document, embedding, metadata) of every configuration, not yet written."""
    latest = latest_prompts(spark, tables_dir)
    vectors = usable_vectors(stored_vectors(spark, tables_dir), model)
    out = None
    for cfg in CONFIGS:
        recs = collection_records(latest, vectors.where(F.col("config") == cfg)).select(
            F.lit(cfg).alias("collection"), "*")
        out = recs if out is None else out.unionByName(recs)
    return out


def collection_vectors(spark: SparkSession, tables_dir: str, model: str = STORED_MODEL) -> DataFrame:
    """(config, id, embedding, category, tags) of the collections, for search."""
    return collections(spark, tables_dir, model).select(
        F.col("collection").alias("config"), "id", "embedding",
        F.col("metadata.category").alias("category"), F.col("metadata.tags").alias("tags"))


def hashing_collection_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(config, id, embedding, category, tags): hashing vectors of every latest record."""
    return hash_vectors(inputs(spark, tables_dir), keep=["category", "tags"]).select(
        "config", "id", "embedding", "category", "tags")


def eval_query_vectors(spark: SparkSession, tables_dir: str, model: str = STORED_MODEL) -> DataFrame:
    """(config, query_id, embedding): the stored query vectors of `model`, one per query and config."""
    qv = read_table(spark, tables_dir, "query_vectors").where(
        (F.col("model") == model) & vx.is_valid_vector("embedding"))
    return qv.groupBy("config", "query_id").agg(F.max("embedding").alias("embedding"))


def hashed_eval_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(query_id, model, embedding): hashing vectors of the cleaned evaluation query texts."""
    q = read_table(spark, tables_dir, "eval_queries")
    return q.select("query_id", F.lit(HASH_MODEL).alias("model"),
                    hash_embedding(tx.collapse_whitespace("query_text")).alias("embedding"))
