"""A corpus profile that adds up: one small summary per publication day, merged on demand.

A summary holds exact counts, a HyperLogLog sketch of the distinct values, a
KLL sketch of the quantiles, and every value that makes up a noticeable share
of the day.  All of these merge, so the profile of the whole corpus comes from
the stored summaries, and new records cost one pass over themselves only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.functions import text as tx
from promptlake.functions.timestamps import parse_iso_utc, utc_date
from promptlake.runtime import fresh_dir, write_and_read

# Distinct values are within 1% in two of three cases; quantile ranks within 0.35% in 99 of 100.
HLL_LOG_SIZE = 14
KLL_SIZE = 800
# A day keeps the values that make up this share of its own, so a share of the corpus is short by less than this.
KEPT_SHARE = 0.0025
# True shares from 1% are reported and true shares under 0.75% are not.
FREQUENT_SHARE = 0.0075
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DAY_KEY = ["day", "column_name"]


def _measure(field: T.StructField) -> Column:
    """What the quantiles describe: numbers, words of a text, length of a list; null for other types."""
    cell = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        size = tx.list_length(cell)
    elif isinstance(field.dataType, T.StringType):
        size = tx.word_count(cell)
    elif isinstance(field.dataType, T.IntegralType):
        size = cell.cast("long")
    else:
        return F.lit(None).cast("long")
    return F.when(cell.isNotNull(), size)


def _values(field: T.StructField) -> Column:
    """The values of a cell as text: its elements for a list, else itself."""
    cell = F.col(field.name)
    return cell.cast("array<string>") if isinstance(field.dataType, T.ArrayType) else F.array(cell.cast("string"))


def summarize_days(records: DataFrame, created_col: str = "created_at") -> DataFrame:
    """One row per publication day and column of `records`, ready to be stored.

    (day, column_name, rows, nulls, quantiles, values, distinct, frequent); the
    day is the UTC date of `created_col`, null where that is no ISO 8601 UTC
    time.  Equal values are counted before the shuffle.
    """
    fields = records.schema.fields
    day = utc_date(parse_iso_utc(created_col)).alias("day")
    cells = records.select(day, F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).isNull().alias("missing"), _measure(f).alias("measure"))
        for f in fields])))
    sizes = cells.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("nulls"),
        F.kll_sketch_agg_bigint("measure", KLL_SIZE).alias("quantiles"))
    values = records.select(day, F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _values(f).alias("items")) for f in fields])))
    counted = (values.select(*DAY_KEY, F.explode("items").alias("value")).where("value IS NOT NULL")
               .groupBy(*DAY_KEY, "value").agg(F.count(F.lit(1)).alias("count")))
    counted = write_and_read(counted, fresh_dir(records.sparkSession, "daily_value_counts"))
    # The sketch passes over empty strings, so it gets hashes.
    totals = counted.groupBy(*DAY_KEY).agg(
        F.sum("count").alias("values"), F.hll_sketch_agg(F.xxhash64("value"), HLL_LOG_SIZE).alias("distinct"))
    frequent = (_join_days(counted, totals.select(*DAY_KEY, "values"), "inner")
                .where(F.col("count") >= F.lit(KEPT_SHARE) * F.col("values"))
                .groupBy(*DAY_KEY).agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("frequent")))
    return _join_days(_join_days(sizes, totals, "left"), frequent, "left")


def _join_days(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two tables by day and column, a null day matching a null day."""
    other = right.withColumnsRenamed({"day": "_day", "column_name": "_column"})
    same = F.col("day").eqNullSafe(F.col("_day")) & (F.col("column_name") == F.col("_column"))
    return left.join(other, same, how).drop("_day", "_column")


def store_summaries(records: DataFrame, path: str) -> None:
    """Summarise `records` and add the result to the summaries at `path`; what is stored there stays as it is.

    `records` are those that no earlier call has had.  A day whose records
    arrive in several calls has a summary from each, and these merge like days.
    """
    summarize_days(records).write.mode("append").parquet(path)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """The profile of all summarised records, one row per column.

    (column_name, rows, nulls, distinct_values, p25, p50, p75, p95, frequent).
    A column without values has no distinct ones, null quantiles and an empty
    list of frequent values; booleans have no quantiles.
    """
    merged = summaries.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.sum("values").alias("values"),
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_bigint("quantiles").alias("quantiles"))
    shares = (summaries.select("column_name", F.inline("frequent")).groupBy("column_name", "value")
              .agg(F.sum("count").alias("count")))
    frequent = (shares.join(merged.select("column_name", "values"), "column_name")
                .where(F.col("count") >= F.lit(FREQUENT_SHARE) * F.col("values"))
                .groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("frequent")))
    described = F.kll_sketch_get_n_bigint("quantiles") > 0
    return merged.join(frequent, "column_name", "left").select(
        "column_name", "rows", "nulls",
        F.when(F.col("values") > 0, F.hll_sketch_estimate("distinct")).otherwise(0).cast("long").alias("distinct_values"),
        *[F.when(described, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(q))).cast("double").alias(name)
          for name, q in QUANTILES.items()],
        F.coalesce("frequent", F.array().cast("array<string>")).alias("frequent"))
