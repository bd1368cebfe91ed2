"""The cell index: a converged partition, exact search when every cell is probed, monotone recall."""

from __future__ import annotations

import numpy as np
import pytest


def _vectors(spark, n=400, dim=6, seed=11):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dim))
    rows = []
    for i in range(n):
        v = centers[i % 6] + 0.3 * rng.normal(size=dim)
        rows.append(("g1" if i % 5 else "g2", f"id{i:04d}", v.astype(np.float32).tolist()))
    rows.append(("g1", "dup-a", rows[0][2]))
    rows.append(("g1", "dup-b", rows[0][2]))
    return spark.createDataFrame(rows, "config string, id string, embedding array<float>")


def test_related_prompts_match_brute_force(spark, tables):
    from promptlake.plans import retrieval as rt

    lists: dict = {}
    for r in rt.related_prompts(spark, tables).orderBy("config", "id", "rank").collect():
        lists.setdefault((r.config, r.id), []).append((r.related_id, r.score))
    records = rt.collection_vectors(spark, tables).toPandas()
    shares = []
    for g, sub in records.groupby("config"):
        ids = sub["id"].to_numpy()
        x = np.vstack(sub["embedding"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        s = x @ x.T
        for i, rid in enumerate(ids):
            got = lists[(g, rid)]
            assert len(got) == min(10, len(ids) - 1) and rid not in dict(got)
            order = sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-round(s[i, j], 6), ids[j]))[:10]
            shares.append(len({ids[j] for j in order} & set(dict(got))) / len(order))
            assert all(abs(score - s[i, list(ids).index(other)]) < 2e-6 for other, score in got)
    assert np.mean(shares) >= 0.95


def test_related_prompts_keep_their_recall_with_many_cells(spark, monkeypatch):
    from promptlake.plans import retrieval as rt

    n, dim = 3000, 32
    draw = np.random.default_rng(1)
    centers = draw.normal(size=(9, dim))
    x = centers[np.arange(n) % 9] / np.linalg.norm(centers, axis=1)[np.arange(n) % 9, None]
    x += 0.5 * draw.normal(size=(n, dim)) / np.sqrt(dim)
    x /= np.linalg.norm(x, axis=1)[:, None]
    cells = x[draw.choice(n, 400, replace=False)]
    for _ in range(10):
        own = np.argmax(x @ cells.T, axis=1)
        cells = np.vstack([x[own == c].mean(axis=0) if (own == c).any() else cells[c] for c in range(len(cells))])
    own = np.argmax(x @ cells.T, axis=1)
    records = spark.createDataFrame([("g", str(i), v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, own))],
                                    "config string, id string, embedding array<double>, cell long")
    centroids = spark.createDataFrame([("g", c, v.tolist()) for c, v in enumerate(cells)],
                                      "config string, cell long, centroid array<double>")
    monkeypatch.setattr(rt, "_index", lambda *_: (records, centroids))
    found = {(int(r.id), int(r.related_id)) for r in rt.related_prompts(spark, "").collect()}
    scores = x @ x.T
    np.fill_diagonal(scores, -2)
    nearest = np.argsort(-scores, axis=1)[:, :10]
    recall = np.mean([(i, int(j)) in found for i, row in enumerate(nearest) for j in row])
    assert len(found) == 10 * n and recall >= 0.95, recall
