"""The prompt record schema and readers for corpus files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 20 fields of a prompt record, in their declared order.
PROMPT_FIELDS = [
    ("id", T.StringType()),
    ("author_reputation", T.LongType()),
    ("version", T.LongType()),
    ("fork_count", T.LongType()),
    ("likes", T.LongType()),
    ("upvotes", T.LongType()),
    ("downvotes", T.LongType()),
    ("views", T.LongType()),
    ("uses", T.LongType()),
    ("created_at", T.StringType()),
    ("title", T.StringType()),
    ("content", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("tags", T.ArrayType(T.StringType())),
    ("has_placeholders", T.BooleanType()),
    ("placeholders", T.ArrayType(T.StringType())),
    ("difficulty", T.StringType()),
    ("language", T.StringType()),
    ("target_model", T.StringType()),
]
PROMPT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PROMPT_FIELDS])
PROMPT_COLUMNS = [n for n, _ in PROMPT_FIELDS]

COUNT_COLUMNS = [
    "author_reputation", "version", "fork_count", "likes",
    "upvotes", "downvotes", "views", "uses",
]

# Fields embedded into the input texts, and fields kept for ranking and filtering.
SEMANTIC_FIELDS = ["title", "content", "category", "subcategory", "tags", "placeholders", "language"]
METADATA_FIELDS = [
    "author_reputation", "version", "fork_count", "likes", "upvotes", "downvotes",
    "views", "uses", "created_at", "has_placeholders", "difficulty", "target_model",
]


def read_corpus_json(spark: SparkSession, path: str, *, json_lines: bool = False) -> DataFrame:
    """Read prompt records from JSON with the declared schema, never inferring one.

    A file holding one JSON array is read with ``multiLine`` and so by one task
    per file; JSON Lines files (``json_lines=True``) split across tasks and are
    the form to use for large corpora.  A value of the wrong type becomes null.
    """
    reader = spark.read.schema(PROMPT_SCHEMA).option("mode", "PERMISSIVE")
    if not json_lines:
        reader = reader.option("multiLine", True)
    return reader.json(path).select(*PROMPT_COLUMNS)


def select_by_role(df: DataFrame, role: str) -> DataFrame:
    """The id and the fields of one role: "semantic" or "metadata"."""
    fields = {"semantic": SEMANTIC_FIELDS, "metadata": METADATA_FIELDS}[role]
    return df.select("id", *fields)
