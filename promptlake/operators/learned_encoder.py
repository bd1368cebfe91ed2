"""A text encoder learned from the corpus: latent semantic analysis of its words.

Every text is a row of a sparse matrix of words, weighted so that rare words
count more.  Its leading singular vectors give each word a short vector, and
words used in the same company get similar ones.  A text's vector is the
weighted sum of its words' vectors, scaled to unit length, so texts can be
close without sharing a word.

The singular vectors come from subspace iteration.  Each round sends the
current word vectors to the tasks, every task multiplies them with its share
of the matrix and returns one partial sum per word, and Spark adds those up.
The matrix itself is never gathered.  The most frequent words have a column
of their own.  All others share further columns by hash, so the model has a
bounded size for every corpus and every word counts.

A small random direction per column stays in each vector.  It keeps texts
whose words lie outside the leading directions apart and away from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.functions.text import tokens
from promptlake.operators.encoding import Encoder, python_tokens
from promptlake.runtime import fresh_dir, write_and_read

LEARNED_DIM = 384
LEARNED_MODEL = "learned-384"
# Most columns for frequent words, one each, and fewest and most for all other words together.
FREQUENT_WORDS = 1 << 14
SHARED_COLUMNS = (1 << 10, 1 << 14)
# Further directions that are carried along while iterating, and rounds.
SPARE_DIRECTIONS = 16
ROUNDS = 4
# How much more a direction counts for its strength (1 for the strongest).  Counting all alike compares shared words
# only; the extra, whose power must exceed 1, brings words together that never meet but keep the same company.
COMPANY_WEIGHT, COMPANY_POWER = 200, 1.5
RANDOM_SHARE = 0.01
# Words of a batch whose vectors are held at once.
WORDS_PER_STEP = 1 << 14
HASH_SEED = 42


def word_codes(text: Column | str) -> Column:
    """The 64-bit hash of every token of a text, in order."""
    return F.transform(tokens(text), lambda t: F.xxhash64(t))


class WordModel:
    """Word columns, their weights and vectors: ``words`` are the sorted hashes of the frequent words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, vectors: np.ndarray):
        self.words, self.weights, self.vectors = words, weights, vectors

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The model as plain arrays, to broadcast."""
        return self.words, self.weights, self.vectors

    def columns(self, codes: np.ndarray) -> np.ndarray:
        shared = len(self.words) + codes % (len(self.weights) - len(self.words))
        if not len(self.words):
            return shared
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at, shared)

    def rows(self, codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of texts with their matrix entries: (texts, text within the run, column, weight), rows of unit length."""
        ends = np.cumsum(lengths)
        start = 0
        while start < len(lengths):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + WORDS_PER_STEP, "right")))
            owner = np.repeat(np.arange(stop - start), lengths[start:stop])
            width = len(self.weights)
            entries, counts = np.unique(owner * width + self.columns(codes[done:ends[stop - 1]]), return_counts=True)
            row, column = entries // width, entries % width
            weight = (1 + np.log(counts)) * self.weights[column]
            weight /= np.sqrt(np.bincount(row, weight ** 2, stop - start))[row]
            yield slice(start, stop), row, column, weight
            start = stop

    def encode(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One unit vector per text, zero for a text without words."""
        out = np.zeros((len(lengths), self.vectors.shape[1]))
        for part, row, column, weight in self.rows(codes, lengths):
            _sum_rows(out[part], row, self.vectors[column] * weight[:, None])
        norm = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norm, out=np.zeros_like(out), where=norm > 0).astype(np.float32)


def _sum_rows(out: np.ndarray, key: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to ``out[key]``; equal keys must lie together."""
    if len(key):
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        out[key[starts]] += np.add.reduceat(rows, starts, axis=0)


def _flat(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (pc.list_flatten(codes).to_numpy(zero_copy_only=False).astype(np.int64),
            pc.list_value_length(codes).to_numpy(zero_copy_only=False).astype(np.int64))


def _vector_rows(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


# Adds to a sum what a run of texts contributes: their projections, and their matrix entries (text, column, weight).
AddTexts = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]


def _sum_over_texts(codes: DataFrame, model: WordModel, n_rows: int, add_texts: AddTexts) -> np.ndarray:
    """A matrix of `n_rows` that every task adds up over its texts, projected on the model's vectors, and Spark over tasks."""
    shared = codes.sparkSession.sparkContext.broadcast(model.arrays())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = WordModel(*shared.value)
        total = np.zeros((n_rows, model.vectors.shape[1]))
        for batch in batches:
            for part, row, column, weight in model.rows(*_flat(batch["codes"])):
                projected = np.zeros((part.stop - part.start, total.shape[1]))
                _sum_rows(projected, row, model.vectors[column] * weight[:, None])
                add_texts(total, projected, row, column, weight)
        found = np.flatnonzero(total.any(axis=1))
        for start in range(0, len(found), 1000):
            some = found[start:start + 1000]
            yield pa.RecordBatch.from_arrays([pa.array(some), _vector_rows(total[some])], names=["nth", "part"])

    sums = (codes.mapInArrow(add_up, "nth long, part array<double>").groupBy("nth")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("total"))).toArrow()
    out = np.zeros((n_rows, model.vectors.shape[1]))
    if sums.num_rows:
        out[sums["nth"].to_numpy()] = pc.list_flatten(sums["total"]).to_numpy().reshape(sums.num_rows, -1)
    return out


def _gram_product(codes: DataFrame, model: WordModel) -> np.ndarray:
    """The matrix of all texts, transposed, times itself, times the model's vectors."""
    def add_texts(total, projected, row, column, weight):
        order = np.argsort(column, kind="stable")
        _sum_rows(total, column[order], projected[row[order]] * weight[order, None])

    return _sum_over_texts(codes, model, len(model.vectors), add_texts)


def _projected_gram(codes: DataFrame, model: WordModel) -> np.ndarray:
    """The model's vectors, transposed, times their ``_gram_product``: a row per direction instead of one per column."""
    def add_texts(total, projected, row, column, weight):
        total += projected.T @ projected

    return _sum_over_texts(codes, model, model.vectors.shape[1], add_texts)


def learn_encoder(texts: DataFrame, text_col: str, dim: int = LEARNED_DIM) -> WordModel:
    """The word model of a corpus.  The same texts give the same model, up to rounding; no texts give zero vectors."""
    codes = write_and_read(texts.select(word_codes(text_col).alias("codes")), fresh_dir(texts.sparkSession, "word_codes"))
    n = codes.count()
    counts = codes.select(F.explode(F.array_distinct("codes")).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n"))
    counts = write_and_read(counts, fresh_dir(texts.sparkSession, "word_counts"))
    top = counts.where("n > 1").orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).toPandas().sort_values("code")
    words = top["code"].to_numpy(np.int64)
    # Columns for the other words grow with their number, up to a bound.
    others = min(max(counts.count() - len(words), SHARED_COLUMNS[0]), SHARED_COLUMNS[1])
    sums = counts.groupBy(F.pmod("code", F.lit(others)).alias("col")).agg(F.sum("n").alias("n")).toPandas()
    shared = np.zeros(others)
    shared[sums["col"].to_numpy(np.int64)] = sums["n"]
    np.subtract.at(shared, words % others, top["n"].to_numpy(np.float64))
    weights = np.log1p(n / np.clip(np.concatenate([top["n"], shared]), 1, max(n, 1)))

    draw = np.random.default_rng(HASH_SEED)
    vectors = draw.standard_normal((len(weights), dim + SPARE_DIRECTIONS))
    noise = draw.standard_normal((len(weights), dim)) * (RANDOM_SHARE / np.sqrt(dim))
    model = WordModel(words, weights, vectors)
    for _ in range(ROUNDS):
        model.vectors = np.linalg.qr(_gram_product(codes, model))[0]
    # The best directions within the subspace found, strongest first.
    strength, turn = np.linalg.eigh(_projected_gram(codes, model))
    order = np.argsort(-strength)[:dim]
    strength = np.maximum(strength[order], 0) / max(strength.max(), 1e-9)
    scale = np.sqrt(1 + COMPANY_WEIGHT * strength ** COMPANY_POWER) * (strength > 1e-9)
    leading = model.vectors @ turn[:, order] * scale
    model.vectors = (leading + noise).astype(np.float32)
    return model


def save_encoder(spark: SparkSession, model: WordModel, path: str) -> None:
    """Write the model as a table of columns: word hash (null if shared), weight and vector."""
    words = pa.array([*model.words.tolist(), *[None] * (len(model.weights) - len(model.words))], pa.int64())
    table = pa.table({"col": pa.array(np.arange(len(model.weights))), "word": words,
                      "weight": pa.array(model.weights), "vector": _vector_rows(model.vectors)})
    spark.createDataFrame(table).write.mode("errorifexists").parquet(path)


def load_encoder(spark: SparkSession, path: str) -> WordModel:
    """The model written by ``save_encoder``."""
    table = spark.read.parquet(path).orderBy("col").toArrow()
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
    return WordModel(table["word"].drop_null().to_numpy(), table["weight"].to_numpy(), vectors)


def learned_embedding(spark: SparkSession, text: Column | str, model: WordModel) -> Column:
    """The learned vector of a text column, as array<float>; null counts as empty."""
    shared = spark.sparkContext.broadcast(model.arrays())

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def encode(codes: pa.Array) -> pa.Array:
        return _vector_rows(WordModel(*shared.value).encode(*_flat(codes)))

    return encode(word_codes(text))


def batch_encoder(spark: SparkSession, model: WordModel) -> Callable[[], Encoder]:
    """The learned encoder for ``embed_text``, which hands over plain batches of strings."""
    shared = spark.sparkContext.broadcast(model.arrays())

    def make() -> Encoder:
        model = WordModel(*shared.value)

        def encode(texts: np.ndarray) -> np.ndarray:
            found = [python_tokens(t) for t in texts]
            codes = np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for words in found for w in words], np.uint64)
            return model.encode(codes.view(np.int64), np.array([len(words) for words in found], np.int64))

        return encode

    return make
