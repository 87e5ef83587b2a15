"""Array expressions for small dense vectors (logits, probabilities, pooled features)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [EPS, 1 - EPS] before taking a log.
EPS = 1e-15


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equally long numeric arrays, as a double."""
    return F.aggregate(F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def softmax(logits: str | Column) -> Column:
    """Stable softmax of an array: subtract the largest value before ``exp``."""
    z = _c(logits)
    shifted = F.transform(z, lambda x: F.exp(x - F.array_max(z)))
    return F.transform(shifted, lambda e: e / F.aggregate(shifted, F.lit(0.0), lambda a, v: a + v))


def logsumexp(logits: str | Column) -> Column:
    z = _c(logits)
    m = F.array_max(z)
    return m + F.log(F.aggregate(z, F.lit(0.0), lambda a, x: a + F.exp(x - m)))


def argmax(values: str | Column) -> Column:
    """Index of the largest element, the lowest index on ties."""
    v = _c(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def clipped_log_loss(p_true: str | Column) -> Column:
    """``-ln(p)`` with ``p`` clipped to ``[1e-15, 1 - 1e-15]``."""
    p = _c(p_true)
    return -F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS)))
