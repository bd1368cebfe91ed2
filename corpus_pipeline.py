"""From raw documents to packed training windows.

Five stages, each working on what the one before kept: low-quality documents
go, exact copies go, near copies go, the sources are mixed to their weights,
and the result is packed into training windows.  Every stage's output is
written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.llm import jobs
from promptlake.llm.columns import word_count
from promptlake.llm.exact_dedup import drop_duplicates
from promptlake.llm.mixing import mix_sources
from promptlake.llm.quality import train_quality_score
from promptlake.llm.simhash import drop_near_duplicates
from promptlake.runtime import fresh_dir, read_table, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores as low quality."""
    score = train_quality_score(docs, "doc_id", "text", jobs.quality_labels(spark, sf_dir), "quality")
    return docs.where(score(F.col("text")) >= jobs.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every text, the one with the largest id."""
    return drop_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, "doc_id", "text", shingle_words=jobs.SHINGLE_WORDS, max_distance=jobs.MAX_BITS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source contributes its share of words."""
    # Whole rows travel in one column, so no input column can clash with what the mix adds.
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    mixed = mix_sources(rows, "doc_id", "source", word_count(F.col("row.text")), weights=jobs.MIX_WEIGHTS,
                        share=jobs.MIX_SHARE, cap=jobs.MIX_CAP)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def pack_into_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training windows."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_into_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packed windows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), fresh_dir(spark, "corpus"))
    return docs
