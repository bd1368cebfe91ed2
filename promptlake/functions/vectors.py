"""Column expressions over embedding arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of every stored encoder vector.
EMBEDDING_DIM = 384


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_non_finite(c: Column | str) -> Column:
    """True when some element is null, NaN or infinite."""
    return F.exists(
        _col(c),
        lambda x: x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def is_zero_vector(c: Column | str) -> Column:
    """True when every element is 0."""
    return F.forall(_col(c), lambda x: x == F.lit(0.0))


def vector_problem(c: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """Why a vector is unusable: null, wrong_dimension, non_finite, zero, or null when valid."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != F.lit(dim), F.lit("wrong_dimension"))
        .when(has_non_finite(v), F.lit("non_finite"))
        .when(is_zero_vector(v), F.lit("zero"))
    )


def is_valid_vector(c: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """Non-null, exactly `dim` finite values, not all zero."""
    return vector_problem(c, dim).isNull()


def squared_norm(c: Column | str) -> Column:
    """Sum of squares in double."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(c: Column | str) -> Column:
    """Euclidean length in double."""
    return F.sqrt(squared_norm(c))


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double of two arrays of equal length."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def cosine(a: Column | str, b: Column | str) -> Column:
    """dot(a, b) / (|a| |b|) in double; null when either vector has zero length."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def is_valid_vector_any_length(c: Column | str) -> Column:
    """Non-null, non-empty, only finite values, not all zero."""
    v = _col(c)
    return v.isNotNull() & (F.size(v) > 0) & ~has_non_finite(v) & ~is_zero_vector(v)
