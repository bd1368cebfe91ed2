"""Corpus preparation jobs over a folder of Parquet tables.

Each job applies one operator of this package to a whole table and returns a
digest of its result: ids, sizes, marks and scores instead of full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlake.llm.benchmark_overlap import benchmark_overlap
from promptlake.llm.columns import text_or_empty, word_count
from promptlake.llm.exact_dedup import mark_duplicates
from promptlake.llm.inner_product import top_inner_products
from promptlake.llm.mixing import mix_sources
from promptlake.llm.packing import pack_documents
from promptlake.llm.quality import train_quality_score
from promptlake.llm.repeated_passages import remove_repeated_passages
from promptlake.llm.sharding import shuffle_into_shards
from promptlake.llm.simhash import near_duplicates
from promptlake.llm.warc import assemble_captures, metadata_field, read_warc_records, write_warc
from promptlake.runtime import fresh_dir, read_table, write_and_read

SHARDS = 8
# Words per training window.
WINDOW_WORDS = 2048
# SimHash: words per shingle, and bits in which near copies may differ.
SHINGLE_WORDS = 3
MAX_BITS = 3
# Documents below this score count as low quality.
MIN_QUALITY = 0.3
# Sources take these weights in turn and share 150% of all words; no document is taken more than twice.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_CAP = 2


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place after shuffling the corpus into eight shards of equal row counts."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.octet_length(text_or_empty(F.col("text"))).cast("long") + 1
    sharded = shuffle_into_shards(docs, "doc_id", size, SHARDS)
    return sharded.select("doc_id", size.alias("size"), F.crc32(text_or_empty(F.col("text"))).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of the documents with the same text stays."""
    docs = read_table(spark, tables_dir, "documents")
    return mark_duplicates(docs, "doc_id", "text").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, each source near its target."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, "doc_id", "source", word_count(F.col("text")), weights=MIX_WEIGHTS, share=MIX_SHARE,
                        cap=MIX_CAP)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    score = train_quality_score(docs, "doc_id", "text", quality_labels(spark, tables_dir), "quality")
    return (docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int")))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled documents that the classifier may learn from."""
    return read_table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))


def _held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring the classifier."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and the near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents")
    marked = near_duplicates(docs, "doc_id", "text", shingle_words=SHINGLE_WORDS, max_distance=MAX_BITS,
                             columns=["doc_id"])
    return marked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training windows that hold the corpus: which words of which document lie where."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_texts(docs)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents into windows, equal texts forming the duplicate clusters."""
    text = text_or_empty(F.col("text"))
    return pack_documents(docs, "doc_id", word_count(text), F.col("source"), F.xxhash64(text), WINDOW_WORDS)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and how many sentences that removed."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_passages(docs, "doc_id", "text").select("doc_id", "text", "removed_sentences")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's capture as read back from the WARC archives that the pages were written to."""
    path = fresh_dir(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    # All three kinds of records are read from one parse of the archives.
    records = write_and_read(read_warc_records(spark, path).drop("payload"), fresh_dir(spark, "warc_headers"))
    captures = assemble_captures(records)
    return captures.select(metadata_field("page-id").cast("long").alias("page_id"), "response.payload_bytes",
                           "response.payload_digest", F.col("response.type").alias("record_type"),
                           metadata_field("refers-to-page-id").cast("long").alias("refers_to"),
                           F.col("request.target_uri").alias("requested_uri"),
                           F.regexp_extract("request.headers", r"\A(\S+) ", 1).alias("request_method"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by exact inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat ten words or more of a benchmark item, and which items."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                              read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
