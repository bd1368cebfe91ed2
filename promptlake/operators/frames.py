"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first `n` rows of `df` in `order`, with a 1-based rank.

    The limit runs as a global top-n (each task keeps its own n best rows,
    then one task merges them), so the window that numbers the rows only ever
    sees `n` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked_top_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: Column | int, rank_name: str = "rank"
) -> DataFrame:
    """The first `n` rows of every group of `keys` in `order`, ranked from 1.

    With a constant `n` Spark limits each group on the map side before the
    shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
    limit = F.lit(n) if isinstance(n, int) else n
    return ranked.where(F.col(rank_name) <= limit)


def stack_rows(df: DataFrame, name_col: str, rows: list[tuple[str, list[Column]]], value_names: list[str]) -> DataFrame:
    """Turn one wide row into several: one output row per (name, values) entry.

    `rows` lists, for each output row, its name and its value expressions over
    `df`; each output row gets `name_col` plus the columns of `value_names`.
    """
    structs = [
        F.struct(F.lit(name).alias(name_col), *[v.alias(n) for v, n in zip(values, value_names)])
        for name, values in rows
    ]
    return df.select(F.inline(F.array(*structs)))


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of `df`.

    An equi-join on a constant key to a one-row side, planned as a broadcast
    hash join; the output has exactly the rows of `df`.
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(1))
              .join(F.broadcast(scalar.withColumn(key, F.lit(1))), key, "left")
              .drop(key))
