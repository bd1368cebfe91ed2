"""Quality classifier: random-indexing word vectors pooled per document, then a small network.

Every token has a sparse random index vector.  A word's vector is the sum of
the index vectors of its neighbours over the whole corpus, so words used alike
get similar vectors without any training.  A document is described by the mean
and spread of its word vectors, by how alike neighbouring words are, and by
its length.  A two-layer network trained on labelled documents turns that
description into a score, and a temperature fitted on labelled rows kept out
of its training makes the score a probability.

Words are hashed to a fixed number of vectors, so the table of vectors has the
same size for every corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlake.llm.columns import text_or_empty

VECTORS = 1 << 15
DIMENSIONS = 16
WINDOW = 2
# Texts are read in pieces of at most this many bytes, whatever their length.
PIECE_BYTES = 1 << 20
# Labelled documents the network learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32
STEPS = 3_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int) -> np.ndarray:
    """`base` to the powers 0, 1, 2, ..., modulo 2 to the 64."""
    factors = np.full(PIECE_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


# 0: white space and control characters, 1: letters, digits and all non-ASCII bytes, 2: punctuation.
_KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


class _Tokenizer:
    """Maps runs of word characters and runs of punctuation to vector numbers, for a whole batch at once."""

    def __init__(self) -> None:
        self.up, self.down = _powers(int(_BASE)), _powers(pow(int(_BASE), -1, 1 << 64))

    def pieces(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(text number, vector number) of every token, in order, a piece of the batch at a time."""
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
        if not len(texts):
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
            for start in range(offsets[first], offsets[last], PIECE_BYTES):
                yield self._tokens(data[start:min(start + PIECE_BYTES, offsets[last])],
                                   offsets[first:last] - start, first)
            first = last

    def _tokens(self, data: np.ndarray, starts: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        kinds = _KINDS[data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        edge[starts[(starts >= 0) & (starts < len(data))]] = True
        cuts = np.flatnonzero(edge)
        begin, end = cuts[:-1], cuts[1:]
        word = kinds[begin] > 0
        begin, end = begin[word], end[word]
        upto = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=upto[1:])
        hashes = (upto[end] - upto[begin]) * self.down[begin]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _SPREAD
        vectors = (hashes >> np.uint64(64 - VECTORS.bit_length() + 1)).astype(np.int64)
        return first + np.searchsorted(starts, begin, "right") - 1, vectors


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's share of every word's vector: the summed index vectors of the neighbours."""
    draw = np.random.default_rng(7)
    places = draw.integers(0, DIMENSIONS, (2, VECTORS))
    signs = draw.choice([-1.0, 1.0], (2, VECTORS))
    sums = np.zeros(VECTORS * DIMENSIONS)
    tokenizer = _Tokenizer()
    for batch in batches:
        for text, word in tokenizer.pieces(batch.column(0)):
            for step in range(1, WINDOW + 1):
                near = text[step:] == text[:-step]
                left, right = word[:-step][near], word[step:][near]
                for one, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        sums += np.bincount(one * DIMENSIONS + place[other], sign[other], len(sums))
    sums = sums.reshape(VECTORS, DIMENSIONS).astype(np.int64)
    seen = np.flatnonzero(sums.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(sums[seen, d]) for d in range(DIMENSIONS))],
                                     ["word", *(f"d{d}" for d in range(DIMENSIONS))])


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors learned from every row of the one-column table `texts`."""
    dims = [f"d{d}" for d in range(DIMENSIONS)]
    counted = texts.mapInArrow(_count_contexts, "word long, " + ", ".join(f"{d} long" for d in dims))
    table = counted.groupBy("word").agg(*(F.sum(d).alias(d) for d in dims)).toPandas()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    vectors[table["word"].to_numpy(int)] = table[dims].to_numpy(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def describe_texts(texts: pa.Array, vectors: np.ndarray, tokenizer: _Tokenizer) -> np.ndarray:
    """One row of features per text: mean and spread of its word vectors, likeness of neighbours, length."""
    sums = np.zeros((len(texts), 2 * DIMENSIONS + 2))
    for text, word in tokenizer.pieces(texts):
        if not len(word):
            continue
        found = vectors[word]
        alike = np.zeros(len(word))
        alike[1:] = np.einsum("ij,ij->i", found[1:], found[:-1]) * (text[1:] == text[:-1])
        first = np.flatnonzero(np.diff(text, prepend=-1))
        values = np.column_stack([found, found * found, alike, np.ones(len(word))])
        sums[text[first]] += np.add.reduceat(values, first)
    tokens = np.maximum(sums[:, -1:], 1)
    mean, square = sums[:, :DIMENSIONS] / tokens, sums[:, DIMENSIONS:2 * DIMENSIONS] / tokens
    return np.column_stack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), sums[:, -2:-1] / tokens,
                            np.log1p(sums[:, -1])])


class Network:
    """Two dense layers over standardised features, with a temperature on the output."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 1) -> None:
        """Train on rows of `features` and their 0/1 `labels`; without rows every score is 0.5."""
        draw = np.random.default_rng(seed)
        width = 2 * DIMENSIONS + 2
        self.weights = [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.centre, self.scale, self.temperature = np.zeros(width), np.ones(width), 1.0
        if not len(labels):
            return
        self.centre, self.scale = features.mean(0), features.std(0) + 1e-3
        rows = (features - self.centre) / self.scale
        self.weights[0] = draw.normal(0, (2 / width) ** 0.5, (width, HIDDEN))
        self.weights[2] = draw.normal(0, HIDDEN ** -0.5, HIDDEN)
        kept_out = np.arange(len(labels)) % 5 == 4
        self._train(rows[~kept_out], labels[~kept_out], draw)
        self._calibrate(rows[kept_out], labels[kept_out])

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.weights
        return np.maximum(rows @ first + bias, 0) @ second + offset

    def _train(self, rows: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        """Minimise the log loss with Adam on random batches, the step size falling to zero."""
        drift, power = [0 * w for w in self.weights], [0 * w for w in self.weights]
        for step in range(1, STEPS + 1):
            pick = draw.integers(0, len(labels), min(256, len(labels)))
            batch = rows[pick]
            hidden = np.maximum(batch @ self.weights[0] + self.weights[1], 0)
            error = (_sigmoid(hidden @ self.weights[2] + self.weights[3]) - labels[pick]) / len(pick)
            back = np.outer(error, self.weights[2]) * (hidden > 0)
            slopes = [batch.T @ back + 1e-3 * self.weights[0], back.sum(0),
                      hidden.T @ error + 1e-3 * self.weights[2], np.array([error.sum()])]
            rate = 3e-3 * (1 - step / STEPS)
            for i, slope in enumerate(slopes):
                drift[i] = 0.9 * drift[i] + 0.1 * slope
                power[i] = 0.999 * power[i] + 0.001 * slope * slope
                self.weights[i] = self.weights[i] - rate * (drift[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(power[i] / (1 - 0.999 ** step)) + 1e-8)

    def _calibrate(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Pick the temperature with the least log loss on rows the weights have not seen."""
        if len(labels):
            logits = self._logits(rows)
            signed = np.where(labels == 1, -logits, logits)
            choices = np.geomspace(0.25, 8, 61)
            self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, signed / t).mean()))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        return _sigmoid(self._logits((features - self.centre) / self.scale) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def train_quality_score(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_col: str,
                        *, training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """A function that maps a text column to its quality score, from 0 to 1.

    Word vectors are learned from every row of `docs`; the network from the
    rows of `docs` that `labels` (`id_col`, `label_col` of 0 or 1) covers, or from
    `training_rows` of them picked by a hash of the id if there are more.
    Other label values and null ids are passed over.  Only the text enters the
    score.  Null and empty texts are scored like any other, as texts without
    words, and without any labelled text every score is 0.5.  Rows that repeat count
    each time, and empty tables give a function that works the same.
    """
    vectors = learn_word_vectors(docs.select(text_or_empty(F.col(text_col)).alias("text")))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(training_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _Tokenizer()
        for batch in batches:
            features = describe_texts(batch.column(0), vectors, tokenizer)
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())), batch.column(1),
                                              batch.column(2)], ["features", "label", "id"])

    # At most `training_rows` pairs of numbers are broadcast.
    texts = (docs.select(F.col(id_col).alias("id"), text_or_empty(F.col(text_col)).alias("text"))
             .join(F.broadcast(known), "id").select("text", F.col("label").cast("int").alias("label"),
                                                    F.xxhash64("id", "text").alias("id")))
    # The limit only matters if ids repeat.
    described = texts.mapInArrow(describe, "features array<double>, label int, id long").limit(training_rows)
    rows = described.toPandas().sort_values("id")
    width = 2 * DIMENSIONS + 2
    network = Network(np.array(list(rows["features"]), float).reshape(-1, width), rows["label"].to_numpy(float))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _Tokenizer()
        for batch in texts:
            yield pa.array(network.scores(describe_texts(batch, vectors, tokenizer)))

    return lambda text: score(text_or_empty(text))
