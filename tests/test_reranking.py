"""Learned re-ranking and varied result lists on small made-up collections."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promptlake.operators import reranking as rr


def brute_force(ids, x, q, k):
    """Maximal marginal relevance over the whole collection, one pick at a time."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    score, cosine = np.round(unit @ q / np.linalg.norm(q), 6), np.round(unit @ unit.T, 6)
    picked = []
    for _ in range(min(k, len(x))):
        overlap = [max([0.0, *cosine[i, [p for p, _ in picked]]]) for i in range(len(x))]
        value = [round(0.7 * s - 0.3 * o, 7) for s, o in zip(score, overlap)]
        best = min((i for i in range(len(x)) if i not in dict(picked)), key=lambda i: (-value[i], ids[i]))
        picked.append((best, value[best]))
    return [(ids[i], v) for i, v in picked]


@pytest.mark.parametrize("candidates,n", [(10, 300), (200, 300), (10, 4)])
def test_varied_lists_equal_brute_force(spark, candidates, n):
    draw = np.random.default_rng(9)
    centers = draw.normal(size=(12, 8))
    x = (centers[draw.integers(12, size=n)] + 0.1 * draw.normal(size=(n, 8))).astype(np.float32)
    x[1::7] = x[0]
    q = (centers[:6] + 0.3 * draw.normal(size=(6, 8))).astype(np.float32)
    ids = [f"r{i * 37 % 1000:03d}" for i in range(n)]
    records = spark.createDataFrame([("g", i, v.tolist()) for i, v in zip(ids, x)], "config string, id string, embedding array<float>")
    queries = spark.createDataFrame([("g", i, v.tolist()) for i, v in enumerate(q)], "config string, query_id long, embedding array<float>")
    found = {}
    for r in rr.varied_top_k(records, queries, 10, candidates).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.value))
    assert found == {i: brute_force(ids, x.astype(float), v.astype(float), 10) for i, v in enumerate(q)}


def test_many_copies_do_not_bring_more_candidates(spark, monkeypatch):
    draw = np.random.default_rng(2)
    x = np.repeat(draw.normal(size=(6, 8)), 60, axis=0).astype(np.float32)
    ids = [f"r{i:03d}" for i in range(len(x))]
    records = spark.createDataFrame([("g", i, v.tolist()) for i, v in zip(ids, x)], "config string, id string, embedding array<float>")
    queries = spark.createDataFrame([("g", 0, x[0].tolist())], "config string, query_id long, embedding array<float>")
    asked, search = [], rr.search_top_k

    def counted(records, queries, **options):
        asked.append(queries.agg(F.max("k")).first()[0])
        return search(records, queries, **options)

    monkeypatch.setattr(rr, "search_top_k", counted)
    found = [(r.id, r.value) for r in rr.varied_top_k(records, queries, 10, 10).orderBy("rank").collect()]
    assert found == brute_force(ids, x.astype(float), x[0].astype(float), 10)
    assert len(asked) > 1 and max(asked) <= 20


@pytest.fixture(scope="module")
def judged(spark):
    """Hits whose grade follows their likes, not their similarity."""
    draw = np.random.default_rng(4)
    hits, grades = [], []
    for query in range(40):
        for i in range(20):
            likes = int(draw.integers(1000))
            hits.append(("g", query, i + 1, f"{query}-{i:02d}", 0.9 - 0.01 * i, 5, likes, 0, None, -3))
            grades.append((query, f"{query}-{i:02d}", 3 * likes // 1000))
    features = spark.createDataFrame(hits, "config string, query_id long, rank long, id string, score double, "
                                           "author_reputation long, likes long, upvotes long, views long, uses long")
    return (rr.hit_features(features.select("config", "query_id", "rank", "id", "score"), features.select("id", *rr.SIGNALS)).cache(),
            spark.createDataFrame(grades, "query_id long, id string, grade int").cache())


def order(features, grades):
    ranked = rr.rank_by_model(features, rr.learn_ranking(features, grades), 10)
    return sorted(map(tuple, ranked.collect()))


def test_model_learns_what_grades_follow(judged):
    features, grades = judged
    best = {r.query_id: r.id for r in features.groupBy("query_id").agg(F.max_by("id", "likes").alias("id")).collect()}
    first = {r[1]: r[3] for r in order(features, grades) if r[2] == 1}
    assert np.mean([first[q] == best[q] for q in best]) > 0.8


def test_own_grades_of_a_query_do_not_matter(judged):
    features, grades = judged
    turned = grades.withColumn("grade", F.when(F.col("query_id") == 7, 3 - F.col("grade")).otherwise(F.col("grade")))
    own = lambda rows: [r for r in rows if r[1] == 7]
    assert own(order(features, grades)) == own(order(features, turned))


def test_equal_or_missing_grades_keep_the_order_of_similarity(judged):
    features, grades = judged
    for some in (grades.withColumn("grade", F.lit(2)), grades.limit(0)):
        assert all(r[3] == f"{r[1]}-{r[2] - 1:02d}" and r[5] == r[4] for r in order(features, some))
