"""Is one configuration really better?  A paired permutation test and bootstrap intervals over queries.

Both questions are answered by drawing the evaluation again many times.  The
draws are dealt to tasks in blocks, each with its own seed, so every run gives
the same result whatever the partitioning.  Each task holds the differences of
the judged queries, one number per query and metric.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ["precision_at_10", "recall_at_10", "reciprocal_rank", "ndcg_at_10"]
# Up to this many queries every way to swap them is tried; beyond it, DRAWS random ways.
ENUMERATED_QUERIES = 12
DRAWS = 1 << 17
DRAWS_PER_BLOCK = 1 << 10
# Values closer than this are equal.
TOLERANCE_DECIMALS = 9
SEED = 23


def _draw(block: int, draws: int, differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean differences with queries swapped at random, and with queries drawn with replacement, one row per draw."""
    n = len(differences)
    rng = np.random.default_rng([SEED, block])
    if n <= ENUMERATED_QUERIES:
        way = np.arange(block * DRAWS_PER_BLOCK, block * DRAWS_PER_BLOCK + draws)
        signs = 1.0 - 2 * (way[:, None] >> np.arange(n) & 1)
    else:
        signs = rng.choice([-1.0, 1.0], (draws, n))
    drawn = rng.integers(n, size=(draws, n))
    return signs @ differences / n, np.stack([column[drawn].mean(axis=1) for column in differences.T], axis=1)


def paired_difference_test(metrics: DataFrame, left: str = "config_a", right: str = "config_b") -> DataFrame:
    """One row per metric: metric, n_queries, mean_difference, p_value, low, high.

    `metrics` has config, query_id and the METRICS.  Differences are `right`
    minus `left`, over the queries that both have.  `p_value` is the share of
    ways to swap the two configurations query by query whose mean difference
    is at least as far from 0.  `low` and `high` enclose the middle 95% of the
    mean differences of equally many queries drawn with replacement.  Without
    a common query, all but `n_queries` is null.
    """
    spark = metrics.sparkSession
    a, b = (metrics.where(F.col("config") == c).select("query_id", *[F.col(m).alias(f"{m}_{side}") for m in METRICS])
            for c, side in ((left, "left"), (right, "right")))
    pairs = a.join(b, "query_id").select("query_id", *[(F.col(f"{m}_right") - F.col(f"{m}_left")).alias(m) for m in METRICS])
    differences = pairs.toPandas().sort_values("query_id")[METRICS].to_numpy(np.float64)
    n = len(differences)
    names = spark.createDataFrame([(m, n) for m in METRICS], "metric string, n_queries long")
    if not n:
        return names.select("*", *[F.lit(None).cast("double").alias(c) for c in ("mean_difference", "p_value", "low", "high")])
    ways = 1 << n if n <= ENUMERATED_QUERIES else DRAWS
    shared = spark.sparkContext.broadcast(differences)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"]:
                # Intervals take all draws; swaps stop when every way was tried.
                swapped, drawn = _draw(block, DRAWS_PER_BLOCK, shared.value)
                number = block * DRAWS_PER_BLOCK + np.arange(DRAWS_PER_BLOCK)
                for i, metric in enumerate(METRICS):
                    yield pd.DataFrame({"metric": metric, "tried": number < ways,
                                        "swapped": np.abs(np.round(swapped[:, i], TOLERANCE_DECIMALS)),
                                        "drawn": np.round(drawn[:, i], TOLERANCE_DECIMALS)})

    draws = spark.range(DRAWS // DRAWS_PER_BLOCK).mapInPandas(
        draw, "metric string, tried boolean, swapped double, drawn double")
    real = spark.createDataFrame([(m, float(d)) for m, d in zip(METRICS, differences.mean(axis=0))],
                                 "metric string, mean_difference double").withColumn(
        "mean_difference", F.round("mean_difference", TOLERANCE_DECIMALS))
    as_far = F.col("swapped") >= F.abs("mean_difference") - 1.5 * 10 ** -TOLERANCE_DECIMALS
    found = draws.join(F.broadcast(real), "metric").groupBy("metric", "mean_difference").agg(
        (F.count_if(as_far & F.col("tried")) / F.count_if("tried")).alias("p_value"),
        F.expr("percentile_disc(0.025) within group (order by drawn)").alias("low"),
        F.expr("percentile_disc(0.025) within group (order by drawn desc)").alias("high"))
    return names.join(found, "metric").select("metric", "n_queries", "mean_difference", "p_value", "low", "high")
