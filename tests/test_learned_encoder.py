"""The encoder learned from a corpus, on small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from promptlake.operators import learned_encoder as le

# Two subjects without a common word; within each, "car" and "automobile" or "cat" and "kitten" never meet.
SUBJECTS = [(["car", "automobile"], "engine wheel road driver brake fuel"), (["cat", "kitten"], "fur paw meow tail whisker nap")]


@pytest.fixture(scope="module")
def corpus(spark):
    draw = np.random.default_rng(5)
    texts = [f"{names[i % 2]} {' '.join(draw.choice(company.split(), 4))}" for i in range(400) for names, company in SUBJECTS]
    return spark.createDataFrame([(t,) for t in texts], "text string")


@pytest.fixture(scope="module")
def model(corpus):
    return le.learn_encoder(corpus, "text", 4)


def encode(spark, model, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = df.select("n", le.learned_embedding(spark, "text", model).alias("v")).orderBy("n").collect()
    return np.array([r.v for r in rows])


def test_words_in_the_same_company_are_close(spark, model):
    car, automobile, cat, kitten = encode(spark, model, "car", "automobile", "cat", "kitten")
    together, apart = [car @ automobile, cat @ kitten], [car @ cat, car @ kitten, automobile @ cat, automobile @ kitten]
    assert min(together) > max(apart) + 0.3, (together, apart)


def test_vectors_depend_on_tokens_only(spark, model):
    a, b, unseen, empty, missing = encode(spark, model, "Car  engine\n", "car, ENGINE!", "zebra", " ...", None)
    assert np.array_equal(a, b)
    assert np.allclose([np.linalg.norm(v) for v in (a, unseen)], 1)
    assert not empty.any() and not missing.any()


def test_directions_are_those_of_a_full_decomposition(spark, corpus, monkeypatch):
    # The share of the matrix that the learned directions keep is that of the best 4.
    monkeypatch.setattr(le, "RANDOM_SHARE", 0)
    model = le.learn_encoder(corpus, "text", 4)
    rows = [r.codes for r in corpus.select(le.word_codes("text").alias("codes")).collect()]
    lengths = np.array([len(r) for r in rows])
    matrix = np.zeros((len(rows), len(model.weights)))
    for part, row, column, weight in model.rows(np.concatenate(rows).astype(np.int64), lengths):
        matrix[part.start + row, column] = weight
    basis = np.linalg.qr(model.vectors.astype(float))[0]
    best = np.linalg.svd(matrix, compute_uv=False)
    assert np.linalg.norm(matrix @ basis) ** 2 > 0.99 * (best[:4] ** 2).sum()


def test_corpus_without_words(spark):
    texts = spark.createDataFrame([("",), (None,)], "text string")
    for corpus in (texts, texts.limit(0)):
        assert np.isfinite(encode(spark, le.learn_encoder(corpus, "text", 4), "word", "")).all()


def test_only_the_rounds_bring_a_vector_per_column_to_the_driver(spark, corpus, monkeypatch):
    # Made-up words, one of its own per text, so that most columns are used.
    texts = corpus.selectExpr("concat(text, ' word', monotonically_increasing_id()) AS text")
    collected = []
    to_arrow = type(texts).toArrow
    monkeypatch.setattr(type(texts), "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1])
    model = le.learn_encoder(texts, "text", 4)
    directions = 4 + le.SPARE_DIRECTIONS
    assert sum(t.num_rows for t in collected) <= le.ROUNDS * len(model.weights) + directions
    assert sum(t.num_rows > directions for t in collected) == le.ROUNDS
