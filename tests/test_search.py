"""Exact search against a brute-force ranking, in one block and in many, and with filters."""

from __future__ import annotations

import tracemalloc
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from promptlake.functions.hashing import hash_embedding, token_codes
from promptlake.operators import search as sr


def _round6(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def _brute(records, queries, filters=None):
    """{(group, key): [(id, score), ...]} ranked by rounded score desc, then id."""
    out = {}
    for g, key, qv, k, *f in queries:
        q = np.asarray(qv, dtype=np.float64)
        if not np.linalg.norm(q):
            continue
        cands = []
        for rg, rid, rv, cat, tags in records:
            v = np.asarray(rv, dtype=np.float64)
            if rg != g or not np.linalg.norm(v):
                continue
            if f:
                fc, ft = f
                if fc is not None and cat != fc:
                    continue
                if ft is not None and ft not in (tags or []):
                    continue
            cands.append((rid, _round6(float(q @ v) / (np.linalg.norm(q) * np.linalg.norm(v)))))
        cands.sort(key=lambda t: (-t[1], t[0]))
        if cands[:k]:
            out[(g, key)] = cands[:k]
    return out


def _data(spark, seed=3, n=300, nq=40, dim=8):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, dim)).astype(np.float32)
    base[5] = base[6]            # identical vectors: exact score ties broken by id
    base[7] = 0.0                # a zero vector never matches
    cats = ["a", "b", "c"]
    records = []
    for i in range(n):
        g = "g1" if i % 3 else "g2"
        records.append((g, f"r{(i * 7919) % 1000:04d}", base[i].tolist(), cats[i % 3],
                        [cats[(i + 1) % 3], "x"] if i % 4 else None))
    qs = rng.normal(size=(nq, dim)).astype(np.float32)
    qs[0] = 0.0
    queries = [("g1" if j % 2 else "g2", j, qs[j].tolist(), [1, 3, 10, 50][j % 4],
                [None, "a", "b"][j % 3], [None, "x", "c", "zz"][j % 4]) for j in range(nq)]
    rdf = spark.createDataFrame(records, "config string, id string, embedding array<float>, "
                                         "category_norm string, tags_norm array<string>")
    qdf = spark.createDataFrame(queries, "config string, query_id bigint, embedding array<float>, k int, "
                                         "filter_category string, filter_tag string")
    return records, queries, rdf.repartition(4), qdf.repartition(3)


def _asked(queries):
    return queries.withColumn("labels", sr.filter_labels(F.col("filter_category"), F.array("filter_tag")))


def _labelled(records):
    return records.withColumn("labels", sr.filter_labels(F.col("category_norm"), F.col("tags_norm")))


def _as_dict(df):
    out = {}
    for r in df.orderBy("config", "query_id", "rank").collect():
        out.setdefault((r.config, r.query_id), []).append((r.id, r.score))
        assert r.rank == len(out[(r.config, r.query_id)])
    return out


@pytest.mark.parametrize("plan", [dict(), dict(record_block_rows=50), dict(record_block_rows=23, query_block_rows=7)])
def test_top_k_matches_brute_force(spark, plan):
    records, queries, rdf, qdf = _data(spark)
    got = _as_dict(sr.search_top_k(rdf, qdf, **plan))
    assert got == _brute(records, [q[:4] for q in queries])


@pytest.mark.parametrize("plan", [dict(), dict(record_block_rows=31, query_block_rows=9)])
def test_filtered_top_k_matches_brute_force(spark, plan):
    records, queries, rdf, qdf = _data(spark, seed=5)
    got = _as_dict(sr.search_top_k(_labelled(rdf), _asked(qdf), with_filters=True, **plan))
    assert got == _brute(records, queries)


def test_small_example(spark):
    records = spark.createDataFrame(
        [("c", "a", [1.0, 0.0], "x", ["t"]), ("c", "b", [2.0, 0.0], "x", ["t"]),
         ("c", "c", [0.0, 1.0], "y", ["u"]), ("c", "z", [0.0, 0.0], "y", ["u"])],
        "config string, id string, embedding array<float>, category_norm string, tags_norm array<string>")
    q = spark.createDataFrame([("c", 1, [1.0, 0.0], 10, None, None)],
                              "config string, query_id bigint, embedding array<float>, k int, "
                              "filter_category string, filter_tag string")
    got = [(r.id, r.score) for r in sr.search_top_k(records, q).orderBy("rank").collect()]
    assert got == [("a", 1.0), ("b", 1.0), ("c", 0.0)]
    q1 = q.withColumn("k", F.lit(1)).withColumn("filter_category", F.lit("y"))
    got = [r.id for r in sr.search_top_k(_labelled(records), _asked(q1), with_filters=True).collect()]
    assert got == ["c"]


def test_rounding_matches_spark(spark):
    xs = np.array([0.1234565, -0.1234565, 0.5, 0.2500005, 1 / 3, -2 / 3, 0.0000005, 0.9999995])
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").select(F.round("x", 6).alias("r"))
    assert [r.r for r in df.collect()] == sr.round_half_up(xs).tolist()


def test_metadata_matches(spark):
    records = spark.createDataFrame([("a", "x", ["t", "t"]), ("b", "x", ["u"]), ("c", "y", ["t"]), ("d", None, None)],
                                    "id string, category_norm string, tags_norm array<string>")
    queries = spark.createDataFrame([(1, "x", None), (2, None, "t"), (3, "x", "t"), (4, None, None), (5, "q", None)],
                                    "query_id bigint, filter_category string, filter_tag string")
    got = sorted((r.query_id, r.id) for r in sr.metadata_matches(records, queries).collect())
    assert got == [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a")]


def test_records_with_nan_are_never_returned(spark):
    records = spark.createDataFrame([("c", "a", [1.0, 0.0]), ("c", "n", [float("nan"), 1.0]), ("c", "b", [0.5, 0.5])],
                                    "config string, id string, embedding array<float>")
    q = spark.createDataFrame([("c", 1, [1.0, 0.0], 3)], "config string, query_id bigint, embedding array<float>, k int")
    for plan in (dict(), dict(record_block_rows=1)):
        assert [r.id for r in sr.search_top_k(records, q, **plan).orderBy("rank").collect()] == ["a", "b"]


def test_chunked_scoring_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sr, "SCORE_CELLS", 1000)
    records, queries, rdf, qdf = _data(spark, seed=9)
    kernel = sr._block_top_k
    rec = _labelled(rdf).where("config = 'g1'").toArrow()
    asked = _asked(qdf).where("config = 'g1' and query_id > 0").toArrow()
    q, r, score = kernel(rec, asked)
    got = {}
    for key, rid, sc in zip(asked["query_id"].take(q).to_pylist(), rec["id"].take(r).to_pylist(), score.tolist()):
        got.setdefault(("g1", key), []).append((rid, sc))
    assert got == {key: hits for key, hits in _brute(records, queries).items() if key[0] == "g1"}


def test_sparse_queries_with_few_matches_and_many_ties(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.random((3000, 64)) < 0.05) * rng.integers(1, 3, (3000, 64))
    records = [("g", f"r{i * 7 % 3000:04d}", v.tolist(), None, None) for i, v in enumerate(vectors.astype(float))]
    asked = np.zeros((30, 64))
    asked[np.arange(30), np.arange(30)] = 1
    asked[np.arange(15), 40] = -1
    queries = [("g", i, v.tolist(), [1, 7, 700][i % 3]) for i, v in enumerate(asked)]
    rdf = spark.createDataFrame([r[:3] for r in records], "config string, id string, embedding array<float>")
    qdf = spark.createDataFrame(queries, "config string, query_id bigint, embedding array<float>, k int")
    assert _as_dict(sr.search_top_k(rdf, qdf, record_block_rows=1600)) == _brute(records, queries)


def test_one_row_per_query_until_the_hits_are_listed(spark):
    _, queries, rdf, qdf = _data(spark)
    lists = sr.search_lists(rdf, qdf, record_block_rows=50)
    assert lists.count() == len(queries) - 1
    assert lists.selectExpr("max(size(hits))").first()[0] == 50


def test_hashed_queries_are_found_by_their_codes(spark):
    rng = np.random.default_rng(4)
    words = np.array(["red", "green", "blue", "tall", "short", "old", "new", "warm", "cold", "soft"])
    # Made-up texts; some queries repeat a word more often than whole numbers of 16 bits allow.
    texts = [("g", f"r{i:04d}", " ".join(rng.choice(words, rng.integers(1, 30)))) for i in range(1500)]
    asked = [("g", i, " ".join(rng.choice(words, rng.integers(1, 4)))) for i in range(30)] + [("g", 30, "red " * 50), ("g", 31, "?")]
    records = spark.createDataFrame(texts, "config string, id string, text string").select(
        "config", "id", hash_embedding("text").alias("embedding"))
    queries = spark.createDataFrame(asked, "config string, query_id bigint, text string").withColumn("k", F.lit(20))
    by_codes = _as_dict(sr.search_top_k(records, queries.withColumn("codes", token_codes("text")).drop("text")))
    vectors = queries.select("config", "query_id", hash_embedding("text").alias("embedding"), "k")
    assert by_codes == _brute([(*r, None, None) for r in records.collect()], vectors.collect())
    assert ("g", 31) not in by_codes


def test_probed_cells_do_not_multiply_queries(spark):
    rng = np.random.default_rng(6)
    records = spark.createDataFrame([("g", f"r{i:03d}", i % 20, rng.normal(size=4).tolist()) for i in range(400)],
                                    "config string, id string, cell bigint, embedding array<double>")
    queries = spark.createDataFrame([("g", i, rng.normal(size=4).tolist(), 5, list(range(i % 3, 20, 3))) for i in range(30)],
                                    "config string, query_id bigint, embedding array<double>, k int, probe_cells array<bigint>")

    def watched(recs, qs):
        q, r, score = sr._block_top_k(recs, qs)
        return q, r, score + 10 * len(np.unique(recs["cell"].to_numpy()))

    # The score tells how many cells came with a query: all of them at once.
    lists = sr.search_lists(records, queries, with_cells=True, block_top_k=watched)
    met = [-h.below for r in lists.collect() for h in r.hits]
    assert len(met) == 150 and min(met) > 198
    cells, wanted = {r.id: r.cell for r in records.collect()}, {r.query_id: r for r in queries.collect()}
    got = _as_dict(sr.search_top_k(records, queries, with_cells=True))
    rows = [(*r, None, None) for r in records.select("config", "id", "embedding").collect()]
    for (_, key), hits in got.items():
        q = wanted[key]
        assert hits == _brute([r for r in rows if cells[r[1]] in q.probe_cells], [("g", key, q.embedding, 5)])["g", key]


def test_memory_stays_bounded_where_all_records_score_alike():
    # Made-up vectors: every record ties for every query, so none can be ruled out before the exact scores.
    draw = np.random.default_rng(3)
    n, n_queries, dim, k = 16_384, 120, 384, 10
    vectors = np.zeros((n_queries, dim), np.float32)
    for v in vectors:
        v[draw.choice(dim, 24, replace=False)] = draw.uniform(0.5, 1, 24)
    records = pa.table({"id": [f"r{i:05d}" for i in range(n)], "embedding": [np.ones(dim, np.float32)] * n})
    queries = pa.table({"embedding": list(vectors), "k": [k] * n_queries})
    tracemalloc.start()
    q, r, score = sr._block_top_k(records, queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
    assert np.array_equal(q, np.repeat(np.arange(n_queries), k)) and np.array_equal(r, np.tile(np.arange(k), n_queries))
    cosine = vectors.sum(axis=1, dtype=float) / np.linalg.norm(vectors.astype(float), axis=1) / np.sqrt(dim)
    assert np.allclose(score, np.repeat(cosine, k), atol=1e-6)
