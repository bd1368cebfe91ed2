"""Corpus profile: shape, missing values, distributions, lengths, title flags and examples.

Every statistic is an aggregation that Spark computes partially on each
executor and merges after one small shuffle; statistics that share an input
are computed in one ``agg`` so the corpus is scanned once per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.functions import text as tx
from promptlake.operators.frames import ranked_top, ranked_top_per_group, stack_rows

# Percentiles of the text length summary, and of the list size summary.
LENGTH_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
LIST_PERCENTILES = [0.25, 0.5, 0.75]

# Columns whose full distribution, and whose most frequent values, the profile reports.
DISTRIBUTION_COLUMNS = ["language", "difficulty", "has_placeholders"]
TOP_VALUE_COLUMNS = ["category", "subcategory"]

# Positions of the id order whose input texts the profile shows.
SAMPLE_POSITIONS = [0, 10, 25, 100, 250, 500]

TITLE_FLAGS = ["title_very_short", "title_all_caps_style", "title_informal_style"]


def text_features(df: DataFrame) -> DataFrame:
    """Per record lengths, list sizes and title styles; one output row per input row."""
    return df.select(
        "id",
        tx.char_count("title").alias("title_len_chars"),
        tx.char_count("content").alias("content_len_chars"),
        tx.word_count("title").alias("title_len_words"),
        tx.word_count("content").alias("content_len_words"),
        tx.list_length("placeholders").alias("n_placeholders"),
        tx.list_length("tags").alias("n_tags"),
        tx.flag_very_short("title").alias("title_very_short"),
        tx.flag_all_caps("title").alias("title_all_caps_style"),
        tx.flag_informal("title").alias("title_informal_style"),
    )


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type, and the table's size."""
    n_columns = len(df.schema.fields)
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    entries = [
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(n_columns).cast("bigint").alias("n_columns"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counted.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, most first; "" and [] are not missing."""
    names = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    long = stack_rows(wide, "column_name", [(c, [F.col(c).cast("bigint")]) for c in names], ["missing"])
    return ranked_top(long, [F.desc("missing"), F.asc("column_name")], len(names), "order_no").select(
        "order_no", "column_name", "missing"
    )


def value_counts(df: DataFrame, columns: list[str] = DISTRIBUTION_COLUMNS) -> DataFrame:
    """Rows per (column, non-null value), the value as text exactly as stored."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, columns: list[str] = TOP_VALUE_COLUMNS, n: int = 20) -> DataFrame:
    """The `n` most frequent non-null values of each column; ties by value ascending."""
    counts = value_counts(df, columns)
    top = ranked_top_per_group(counts, ["column_name"], [F.desc("count"), F.asc("value")], n)
    return top.select("column_name", "rank", "value", "count")


def _summary(values: dict[str, Column], percentiles: list[float], df: DataFrame) -> DataFrame:
    """count, mean, std, min, max and exact percentiles of each named measure, one row each.

    Exact percentiles keep a count per distinct value, which stays small for
    lengths and list sizes however many rows there are.
    """
    aggs = []
    for name, v in values.items():
        aggs += [
            F.count(v).alias(f"{name}__count"),
            F.avg(v.cast("double")).alias(f"{name}__mean"),
            F.stddev_samp(v.cast("double")).alias(f"{name}__std"),
            F.min(v).alias(f"{name}__min"),
            F.max(v).alias(f"{name}__max"),
            F.percentile(v, F.array(*[F.lit(p) for p in percentiles])).alias(f"{name}__pct"),
        ]
    wide = df.agg(*aggs)
    pct_names = [f"p{round(p * 100)}" for p in percentiles]
    value_names = ["count", "mean", "std", "min", "max", *pct_names]
    rows = [
        (name, [
            F.col(f"{name}__count").cast("bigint"), F.col(f"{name}__mean"), F.col(f"{name}__std"),
            F.col(f"{name}__min").cast("bigint"), F.col(f"{name}__max").cast("bigint"),
            *[F.col(f"{name}__pct")[i].cast("double") for i in range(len(percentiles))],
        ])
        for name in values
    ]
    return stack_rows(wide, "measure", rows, value_names)


def text_length_stats(df: DataFrame) -> DataFrame:
    """Length summary of titles and contents, in characters and in words."""
    measures = {
        "title_len_chars": tx.char_count("title"),
        "content_len_chars": tx.char_count("content"),
        "title_len_words": tx.word_count("title"),
        "content_len_words": tx.word_count("content"),
    }
    return _summary(measures, LENGTH_PERCENTILES, df)


def list_length_stats(df: DataFrame) -> DataFrame:
    """Summary of how many placeholders and tags the records carry."""
    measures = {"n_placeholders": tx.list_length("placeholders"), "n_tags": tx.list_length("tags")}
    return _summary(measures, LIST_PERCENTILES, df)


def flag_rates(df: DataFrame) -> DataFrame:
    """Percentage of records with each title flag, rounded half-to-even to 2 decimals."""
    flags = {
        "title_very_short": tx.flag_very_short("title"),
        "title_all_caps_style": tx.flag_all_caps("title"),
        "title_informal_style": tx.flag_informal("title"),
    }
    wide = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(v).alias(k) for k, v in flags.items()])

    def pct(flagged: Column) -> Column:
        x = F.try_divide(flagged.cast("double"), F.col("total").cast("double")) * F.lit(100.0)
        return F.rint(x * F.lit(100.0)) / F.lit(100.0)

    rows = [(k, [F.col(k).cast("bigint"), F.col("total").cast("bigint"), pct(F.col(k))]) for k in flags]
    return stack_rows(wide, "flag", rows, ["flagged", "total", "pct"])


def top_list_elements(df: DataFrame, column: str, n: int, value_name: str) -> DataFrame:
    """The `n` most frequent elements over all lists of `column`.

    Repeats within one list count again; null lists and null elements are
    skipped; elements are compared exactly as stored.
    """
    elements = df.select(F.explode(column).alias(value_name)).where(F.col(value_name).isNotNull())
    counts = elements.groupBy(value_name).agg(F.count(F.lit(1)).alias("count"))
    top = ranked_top(counts, [F.desc("count"), F.asc(value_name)], n)
    return top.select("rank", value_name, "count")


def top_placeholders(df: DataFrame, n: int = 30) -> DataFrame:
    """The `n` most frequent declared placeholder names."""
    return top_list_elements(df, "placeholders", n, "placeholder")


def top_tags(df: DataFrame, n: int = 50) -> DataFrame:
    """The `n` most frequent tags, every tag of a record counted."""
    return top_list_elements(df, "tags", n, "tag")


def head_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """The first `n` records in id order; one id's rows latest revision first, repeats kept."""
    order = [F.asc("id"), F.desc_nulls_last("version"), F.desc_nulls_last("likes"),
             F.desc_nulls_last("content")]
    order += [F.asc(c) for c in df.columns if c not in ("id", "version", "likes", "content")]
    top = ranked_top(df, order, n, "position").withColumn("position", F.col("position") - 1)
    return top.select("position", "id", "version", "title", "content", "category", "subcategory",
                      "tags", "language")


def shortest_texts(latest: DataFrame, n: int = 5) -> DataFrame:
    """The `n` records with the fewest content words, full content; ties by id."""
    words = latest.withColumn("content_len_words", tx.word_count("content"))
    top = ranked_top(words, [F.asc("content_len_words"), F.asc("id")], n)
    return top.select("rank", "id", "content_len_words", "title", "content", "category", "subcategory")


def longest_texts(latest: DataFrame, n: int = 5, preview_chars: int = 1200) -> DataFrame:
    """The `n` records with the most content words, content cut to `preview_chars`."""
    words = latest.withColumn("content_len_words", tx.word_count("content"))
    top = ranked_top(words, [F.desc("content_len_words"), F.asc("id")], n)
    return top.select("rank", "id", "content_len_words", "title",
                      tx.text_preview("content", preview_chars).alias("content_preview"),
                      "category", "subcategory")


def filter_templated(latest: DataFrame, n: int = 5, preview_chars: int = 1000) -> DataFrame:
    """The first `n` records in id order whose has_placeholders flag is true."""
    templated = latest.where(F.coalesce(F.col("has_placeholders"), F.lit(False)))
    top = ranked_top(templated, [F.asc("id")], n)
    return top.select("rank", "id", "title", "placeholders",
                      tx.text_preview("content", preview_chars).alias("content_preview"))


def rows_at_positions(inputs: DataFrame, positions: list[int] = SAMPLE_POSITIONS,
                      preview_chars: int = 1000) -> DataFrame:
    """Both input texts, cut to `preview_chars`, at fixed 0-based positions of the id order.

    Only the first max(positions)+1 rows of the order are ever numbered; a
    position past the end gives no row.
    """
    top = ranked_top(inputs, [F.asc("id")], max(positions) + 1, "position")
    top = top.withColumn("position", F.col("position") - 1).where(F.col("position").isin(positions))
    return top.select("position", "id",
                      tx.text_preview("text_config_a", preview_chars).alias("preview_a"),
                      tx.text_preview("text_config_b", preview_chars).alias("preview_b"))
