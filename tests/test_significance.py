"""The paired test and its intervals against full enumeration."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from promptlake.operators.significance import METRICS, paired_difference_test


def run(spark, a, b):
    rows = [("config_a", i, *[float(v)] * 4) for i, v in enumerate(a)] + [("config_b", i, *[float(v)] * 4) for i, v in enumerate(b)]
    metrics = spark.createDataFrame(rows, f"config string, query_id long, {', '.join(f'{m} double' for m in METRICS)}")
    found = paired_difference_test(metrics).orderBy("metric").collect()
    assert sorted(r.metric for r in found) == sorted(METRICS) and len({tuple(r)[1:] for r in found}) == 1
    return found[0]


@pytest.mark.parametrize("n", [1, 3, 5])
def test_few_queries_equal_full_enumeration(spark, n):
    draw = np.random.default_rng(n)
    a, b = draw.integers(0, 10, size=(2, n)) / 10
    r = run(spark, a, b)
    d = b - a
    ways = [abs(np.dot(s, d)) / n for s in product([1, -1], repeat=n)]
    assert r.n_queries == n and abs(r.mean_difference - d.mean()) < 1e-9
    assert r.p_value == np.mean([w >= abs(d.mean()) - 1e-9 for w in ways])
    means = np.round([np.mean(d[list(i)]) for i in product(range(n), repeat=n)], 9)
    assert (means < r.low).mean() <= 0.035 and (means <= r.low).mean() >= 0.015
    assert (means > r.high).mean() <= 0.035 and (means >= r.high).mean() >= 0.015


def test_many_queries(spark):
    draw = np.random.default_rng(0)
    a = draw.random(100)
    better, same = run(spark, a, a + 0.1 + 0.05 * draw.normal(size=100)), run(spark, a, a)
    assert better.p_value < 0.001 and 0.08 < better.low < 0.1 < better.high < 0.12
    assert (same.p_value, same.low, same.high) == (1, 0, 0)


def test_same_values_in_every_run_and_partitioning(spark):
    a, b = np.random.default_rng(8).random((2, 30))
    first = run(spark, a, b)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert run(spark, a, b) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_common_query(spark):
    r = run(spark, [], [0.5])
    assert r.n_queries == 0 and r.p_value is None and r.mean_difference is None and r.low is None
