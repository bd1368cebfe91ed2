"""Signed feature hashing (Weinberger et al., 2009): the offline default encoder.

A text is lowercased and split into maximal runs of letters and digits.  Each
token occurrence is hashed with MD5: the first eight hex digits, read as an
unsigned integer modulo the dimension, pick a bucket, and the ninth hex digit
picks the sign (+1 for 0-7, -1 otherwise).  The bucket sums are scaled to unit
length; a text without tokens, or whose sums cancel, gives the zero vector.

Tokenising and hashing run as Spark expressions on the JVM.  Only the last
step, scattering the signed bucket codes of a whole Arrow batch into a dense
matrix, runs in Python, vectorised with NumPy over the batch.

The vectors measure word overlap, not meaning; they make search, evaluation
and collection jobs runnable without a pretrained model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlake.functions.text import tokens

HASH_DIM = 384
HASH_MODEL = "hashing-384"


def token_codes(text: Column | str, dim: int = HASH_DIM) -> Column:
    """Per token occurrence, 2 * bucket + (1 if the sign is negative), as array<int>."""

    def code(digest: Column) -> Column:
        bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(dim))
        negative = (F.substring(digest, 9, 1) >= F.lit("8")).cast("bigint")
        return (bucket * 2 + negative).cast("int")

    # Digests come first, since a lambda computes an expression anew wherever it is used.
    return F.transform(F.transform(tokens(text), lambda t: F.md5(t)), code)


def dense_from_codes(codes: pa.Array, dim: int = HASH_DIM) -> pa.Array:
    """Scatter signed bucket codes into unit-length float vectors of length `dim`."""
    n = len(codes)
    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    flat = pc.list_flatten(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    parent = pc.list_parent_indices(codes).to_numpy(zero_copy_only=False).astype(np.int64)
    signs = 1.0 - 2.0 * (flat & 1)
    # bincount returns integers for an empty input, as in a batch without any token.
    sums = np.bincount(parent * dim + (flat >> 1), weights=signs, minlength=n * dim).astype(np.float64).reshape(n, dim)
    norms = np.sqrt(np.einsum("ij,ij->i", sums, sums))[:, None]
    unit = np.divide(sums, norms, out=np.zeros_like(sums), where=norms > 0)
    values = unit.astype(np.float32).ravel()
    offsets = pa.array(np.arange(0, n * dim + 1, dim, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values, type=pa.float32()))


def _make_dense_udf(dim: int):
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def dense(codes: pa.Array) -> pa.Array:
        return dense_from_codes(codes, dim)

    return dense


_DENSE_UDFS: dict[int, object] = {}


def hash_embedding(text: Column | str, dim: int = HASH_DIM) -> Column:
    """The hashing vector of a text column, as array<float> of length `dim`."""
    if dim not in _DENSE_UDFS:
        _DENSE_UDFS[dim] = _make_dense_udf(dim)
    return _DENSE_UDFS[dim](token_codes(text, dim))
