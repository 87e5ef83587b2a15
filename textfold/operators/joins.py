"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` finds the heaviest keys of the large side with a partial
aggregation, spreads each of their rows over several salt values and copies the
small side's row for that key once per salt, so no task receives all rows of a
hot key. Keys below the threshold keep salt 0 and join as usual. Every key above it
is split. Their list is broadcast, so that neither side is shuffled to learn its salts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task should receive at most, before the key is split.
DEFAULT_ROWS_PER_SPLIT = 500_000
_SALT = "_tf_salt"
_SPLITS = "_tf_splits"


def heavy_keys(df: DataFrame, keys: Sequence[str], rows_per_split: int) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_split`` rows and the number of splits for each.

    One row for each ``rows_per_split`` rows of ``df`` at most.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tf_n"))
    return (counts.filter(F.col("_tf_n") > rows_per_split)
            .select(*keys, F.ceil(F.col("_tf_n") / F.lit(rows_per_split)).cast("int").alias(_SPLITS)))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
                salt_by: Sequence[str] | None = None, key_source: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` with ``small`` on non-null ``keys``, splitting hot keys of ``big``.

    ``small`` should hold few rows per key (a lookup side); ``how`` is one of
    inner, left, left_semi or left_anti. ``salt_by`` names the columns of ``big``
    that spread a hot key's rows over its splits (all columns by default).
    ``key_source`` is a cheaper frame with at least ``big``'s rows per key (such
    as the raw input ``big`` was derived from) to find the heavy keys on.
    """
    keys = list(keys)
    source = (key_source if key_source is not None else big).select(*keys)
    # One row for each ``rows_per_split`` rows at most, so it is short beside the rows themselves.
    heavy = F.broadcast(heavy_keys(source, keys, rows_per_split))
    spread = [F.col(c) for c in (salt_by or big.columns)]
    left = (big.join(heavy, keys, "left")
            .withColumn(_SALT, F.when(F.col(_SPLITS).isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64(*spread), F.col(_SPLITS))).cast("int"))
            .drop(_SPLITS))
    right = (small.join(heavy, keys, "left")
             .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SPLITS), F.lit(1)) - 1)))
             .drop(_SPLITS))
    joined = left.join(right, keys + [_SALT], how)
    extra = [] if how in ("left_semi", "left_anti") else [c for c in small.columns if c not in keys]
    return joined.select(*big.columns, *extra)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned as they are, and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
