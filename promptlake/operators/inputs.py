"""The two embedding input texts per prompt and their size comparison.

Configuration A is the cleaned content alone; configuration B adds labelled
lines for title, category, subcategory and the first four tags.  Both are
plain Column expressions, so composing them costs one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.operators.frames import stack_rows

CONFIGS = ["config_a", "config_b"]
INPUT_COLUMNS = {"config_a": "text_config_a", "config_b": "text_config_b"}


def embedding_inputs(latest: DataFrame) -> DataFrame:
    """id, the raw fields the collections keep, and both input texts."""
    return latest.select(
        "id", "title", "category", "subcategory", "tags", "content",
        tx.input_content_only("content").alias("text_config_a"),
        tx.input_with_context("title", "category", "subcategory", "tags", "content").alias("text_config_b"),
    )


def record_input(config: str, document: Column, metadata: Column) -> Column:
    """The input text of a stored collection record under `config`."""
    if config == "config_a":
        return tx.input_content_only(document)
    return tx.input_with_context(*(metadata[c] for c in ("title", "category", "subcategory", "tags")), document)


def inputs_long(inputs: DataFrame, keep: list[str] = []) -> DataFrame:
    """(id, config, text) and the `keep` columns: one row per record and configuration."""
    pairs = F.array(*[
        F.struct(F.lit(cfg).alias("config"), F.col(col).alias("text")) for cfg, col in INPUT_COLUMNS.items()
    ])
    return inputs.select("id", *keep, F.inline(pairs))


def config_length_stats(inputs: DataFrame) -> DataFrame:
    """Per configuration: texts, empty texts, characters and words."""
    aggs = []
    for cfg, col in INPUT_COLUMNS.items():
        chars = tx.char_count(col)
        aggs += [
            F.count(F.lit(1)).alias(f"{cfg}__n"),
            F.count_if(F.col(col) == F.lit("")).alias(f"{cfg}__empty"),
            F.sum(chars).alias(f"{cfg}__total"),
            F.avg(chars.cast("double")).alias(f"{cfg}__mean_chars"),
            F.avg(tx.word_count(col).cast("double")).alias(f"{cfg}__mean_words"),
            F.max(chars).alias(f"{cfg}__max"),
        ]
    wide = inputs.agg(*aggs)
    rows = [
        (cfg, [F.col(f"{cfg}__n").cast("bigint"), F.col(f"{cfg}__empty").cast("bigint"),
               F.coalesce(F.col(f"{cfg}__total"), F.lit(0)).cast("bigint"), F.col(f"{cfg}__mean_chars"),
               F.col(f"{cfg}__mean_words"), F.col(f"{cfg}__max").cast("bigint")])
        for cfg in INPUT_COLUMNS
    ]
    return stack_rows(wide, "config", rows,
                      ["n_texts", "n_empty", "total_chars", "mean_chars", "mean_words", "max_chars"])
