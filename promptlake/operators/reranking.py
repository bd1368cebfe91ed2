"""Re-ordering of search hits: a model learned from judgments, and lists of varied results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.operators.frames import ranked_top_per_group
from promptlake.operators.search import (
    SCORE_CELLS, SCORE_DECIMALS, contenders, round_half_up, row_norms, search_top_k, unit_columns, vector_matrix)
from promptlake.runtime import materialize

SIGNALS = ["author_reputation", "likes", "upvotes", "views", "uses"]
FEATURES = ["score", *SIGNALS]
# Queries are dealt into this many folds; a query is ordered by the model that never saw its fold.
FOLDS = 5
# Pairs of hits the model learns from at most per fold, and steps of learning.
TRAINING_PAIRS = 200_000
STEPS = 300
# How strongly weights are held small; those of the engagement signals more so, unless there are many more pairs than
# this to learn from.
PENALTY = 1e-3
PRIOR_PAIRS = 20
# Share of a hit's similarity in its value; the rest is held against its likeness to earlier picks.
RELEVANCE = 0.7
# Most valuable records that a varied list is picked from at a time.
CANDIDATES = 200


def hit_features(hits: DataFrame, engagement: DataFrame) -> DataFrame:
    """Hits with the model's features: the score and, on a log scale, each engagement signal (null and below 0 as 0)."""
    signals = engagement.select("id", *[
        F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(c) for c in SIGNALS])
    return hits.select("config", "query_id", "rank", "id", "score").join(signals, "id")


def fold_of(query_id: str = "query_id") -> Column:
    """The fold of a query, by a hash of its id."""
    return F.pmod(F.xxhash64(query_id), F.lit(FOLDS)).cast("int")


def _learn_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """Logistic regression on differences between a better and a worse hit of the same query."""
    # In a fixed order, so that every run learns the same.
    x = rows.sort_values("draw")[FEATURES].to_numpy(np.float64)
    # Only the model's own fold decides the scale, so nothing of the held-out queries enters.
    spread = np.sqrt((x ** 2).mean(axis=0))
    x = np.divide(x, spread, out=np.zeros_like(x), where=spread > 0)
    weights = np.zeros(len(FEATURES))
    weights[0] = 1.0
    penalty = np.full(len(FEATURES), PENALTY + PRIOR_PAIRS / len(x))
    penalty[0] = PENALTY
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
        slope = x.T @ p / len(x) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    return pd.DataFrame({"fold": [rows["fold"].iloc[0]],
                         "weights": [np.divide(weights, spread, out=np.zeros_like(weights), where=spread > 0)]})


def learn_ranking(features: DataFrame, grades: DataFrame) -> DataFrame:
    """(fold, weights): for every fold, the feature weights learned from the queries of all other folds.

    Fold -1 has learned from all queries, for queries yet to come.  A pair is
    a judged hit and a hit of the same query and configuration with a lower
    grade; lists of hits are short, so pairs are few.  Folds without such a
    pair have no row.
    """
    judged = features.join(grades.select("query_id", "id", "grade"), ["query_id", "id"]).withColumn("own", fold_of())
    better, worse = judged.alias("b"), judged.alias("w")
    pairs = better.join(worse, (F.col("b.query_id") == F.col("w.query_id")) & (F.col("b.config") == F.col("w.config"))
                        & (F.col("b.grade") > F.col("w.grade")))
    differences = pairs.select("b.own", F.xxhash64("b.config", "b.query_id", "b.id", "w.id").alias("draw"),
                               *[(F.col(f"b.{c}") - F.col(f"w.{c}")).alias(c) for c in FEATURES])
    folds = F.filter(F.array(*[F.lit(f) for f in range(-1, FOLDS)]), lambda f: f != F.col("own"))
    dealt = differences.withColumn("fold", F.explode(folds))
    sample = ranked_top_per_group(dealt, ["fold"], [F.asc("draw")], TRAINING_PAIRS)
    return sample.select("fold", "draw", *FEATURES).groupBy("fold").applyInPandas(_learn_weights,
                                                                         "fold int, weights array<double>")


def rank_by_model(features: DataFrame, models: DataFrame, k: int) -> DataFrame:
    """(config, query_id, rank, id, score, model_score): the `k` best hits by the model that did not see the query.

    Without a model the similarity alone counts.
    """
    known = features.withColumn("fold", fold_of()).join(F.broadcast(models), "fold", "left")
    value = sum((F.col(c) * F.get("weights", F.lit(i)) for i, c in enumerate(FEATURES)), F.lit(0.0))
    scored = known.withColumn("model_score", F.coalesce(value, F.col("score")))
    ranked = ranked_top_per_group(scored.drop("rank"), ["config", "query_id"], [F.desc("model_score"), F.asc("id")], k)
    return ranked.select("config", "query_id", "rank", "id", "score", "model_score")


def _value(score: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return np.round(RELEVANCE * score - (1 - RELEVANCE) * overlap, SCORE_DECIMALS + 1)


def pick_varied(score: np.ndarray, vectors: np.ndarray, k: int,
                overlap: np.ndarray | None = None) -> Iterator[tuple[int, float, float]]:
    """`k` greedy picks as (position, overlap, value); of equal values the first position wins.

    `overlap` is that with earlier picks, if there are any.
    """
    overlap, left = np.zeros(len(score)) if overlap is None else overlap, np.ones(len(score), bool)
    for _ in range(min(k, len(score))):
        value = _value(score, overlap)
        best = int(np.argmax(np.where(left, value, -np.inf)))
        yield best, float(overlap[best]), float(value[best])
        left[best] = False
        overlap = np.maximum(overlap, round_half_up(vectors @ vectors[best]))


def _score_and_overlap(records: np.ndarray, norm: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosines of records with a query, the first row of `query`, and their greatest ones with its picks, the others."""
    length = row_norms(query)
    # Rows of zeros stand for picks yet to come.
    query = query[length > 0].astype(np.float64)
    cosine = round_half_up(records.astype(np.float64) @ query.T / (norm[:, None] * length[length > 0]))
    return cosine[:, 0], np.maximum(cosine[:, 1:].max(axis=1, initial=0.0), 0.0)


def _most_valuable(records: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k records of a block with the greatest value for every query, whose vector is followed by those of its picks."""
    mat = vector_matrix(records["embedding"])
    asked = vector_matrix(queries["embedding"]).reshape(queries.num_rows, -1, mat.shape[1])
    norm, k = row_norms(mat), queries["k"].to_numpy().astype(np.int64)
    rows = pc.sort_indices(records["id"]).to_numpy().astype(np.int64)
    rows = rows[np.isfinite(norm[rows]) & (norm[rows] > 0)]
    length = row_norms(asked[:, 0])
    valid = np.flatnonzero(np.isfinite(length) & (length > 0))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows):
        unit = unit_columns(mat, norm, rows, np.float32)
        error = (mat.shape[1] + 8) * 2.0 ** -24 + 2 * 10.0 ** -SCORE_DECIMALS
        chunk = max(1, SCORE_CELLS // len(rows))
        for start in range(0, len(valid), chunk):
            block = valid[start:start + chunk]
            rough = np.empty((len(block), len(rows)), np.float32)
            for one, out in zip(block, rough):
                size = row_norms(asked[one])[:, None]
                cosine = np.divide(asked[one], size, out=np.zeros_like(asked[one]), where=size > 0) @ unit
                out[:] = RELEVANCE * cosine[0] - (1 - RELEVANCE) * cosine[1:].max(axis=0, initial=0.0)
            q, r = contenders(rough, np.minimum(k[block], len(rows)), error)
            for i, one in enumerate(block):
                near = rows[r[np.searchsorted(q, i):np.searchsorted(q, i, "right")]]
                value = _value(*_score_and_overlap(mat[near], norm[near], asked[one]))
                best = np.argsort(-value, kind="stable")[:k[one]]
                found.append((np.full(len(best), one), near[best], value[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def varied_top_k(records: DataFrame, queries: DataFrame, k: int, candidates: int = CANDIDATES) -> DataFrame:
    """(config, query_id, rank, id, score, overlap, value): `k` picks that are similar to the query but not to each other.

    Each pick has the greatest value: RELEVANCE times its similarity, less the
    rest times its overlap, which is its greatest similarity to an earlier
    pick, at least 0.  Ties go to the smaller id.

    Values only fall as picks are added.  So with the records of greatest
    value at hand, picks among them are right as long as they are worth more
    than the last of these records.  Queries that need further picks then look
    for the most valuable records anew, given the picks made so far.  Each
    search settles one pick at least, and however many records are alike, a
    task holds `candidates` and the picks of one query at a time.
    """
    key_type = queries.schema["query_id"].dataType.simpleString()
    state = (f"config string, query_id {key_type}, embedding array<float>, ids array<string>, scores array<double>, "
             "overlaps array<double>, values array<double>, settled boolean")

    def choose(hits: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if hits.empty or asking.empty:
            return asking.iloc[:0]
        out = asking.iloc[:1].copy()
        ids, scores, overlaps, values = ([*out[c].iloc[0]] for c in ("ids", "scores", "overlaps", "values"))
        before = len(ids)
        # With fewer records than asked for, these are all.
        least = hits["score"].min() if len(hits) >= candidates + k else -np.inf
        hits = hits[~hits["id"].isin(ids)].sort_values("id", ignore_index=True)
        if len(hits):
            vectors = np.vstack(hits["embedding"])
            norm = row_norms(vectors)
            query = np.asarray(out["embedding"].iloc[0], np.float32).reshape(k, -1).copy()
            score, overlap = _score_and_overlap(vectors, norm, query)
            for place, shared, value in pick_varied(score, vectors / norm[:, None], k - len(ids), overlap):
                if value <= least + 1e-9 and len(ids) > before:
                    break
                if len(ids) + 1 < k:
                    query[len(ids) + 1] = vectors[place]
                ids.append(hits["id"][place])
                scores.append(score[place])
                overlaps.append(shared)
                values.append(value)
            out["embedding"] = [query.ravel()]
        out["ids"], out["scores"], out["overlaps"], out["values"] = [ids], [scores], [overlaps], [values]
        out["settled"] = len(ids) == k or least == -np.inf
        return out

    # A query's vector is followed by room for those of all picks but the last.
    room = F.flatten(F.array_repeat(F.transform("embedding", lambda x: F.lit(0.0).cast("float")), k - 1))
    none = F.array().cast("array<double>")
    waiting = queries.select("config", "query_id", F.concat("embedding", room).alias("embedding"),
                             F.array().cast("array<string>").alias("ids"), none.alias("scores"), none.alias("overlaps"),
                             none.alias("values"), F.lit(False).alias("settled"))
    done = None
    while True:
        # Picks made before come up again, so there is room for them.
        hits = search_top_k(records, waiting.withColumn("k", F.lit(candidates + k)), block_top_k=_most_valuable)
        with_vectors = hits.join(records.select("config", "id", "embedding"), ["config", "id"])
        keys = ["config", "query_id"]
        picked = materialize(with_vectors.groupBy(*keys).cogroup(waiting.groupBy(*keys)).applyInPandas(choose, state))
        good = picked.where("settled").select(*keys, "ids", "scores", "overlaps", "values")
        done = good if done is None else done.unionByName(good)
        waiting = picked.where("not settled")
        if waiting.isEmpty():
            break
    picks = done.select(*keys, F.posexplode(F.arrays_zip("ids", "scores", "overlaps", "values")).alias("_nth", "_pick"))
    return picks.select(*keys, (F.col("_nth") + 1).cast("bigint").alias("rank"), F.col("_pick.ids").alias("id"),
                        F.col("_pick.scores").alias("score"), F.col("_pick.overlaps").alias("overlap"),
                        F.col("_pick.values").alias("value"))
