"""The fixed class domain of passage effectiveness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names and their indices, in index order.
LABELS = {"Ineffective": 0, "Adequate": 1, "Effective": 2}
CLASS_NAMES = list(LABELS)
PLACEHOLDER_LABEL = "Adequate"


def label_index(col: str | Column) -> Column:
    """Class index of an effectiveness name; any other value (null included) fails the job.

    The mapping is fixed, never derived from frequencies, and matching is exact.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == F.lit(CLASS_NAMES[0]), F.lit(0))
    for name, idx in list(LABELS.items())[1:]:
        expr = expr.when(c == F.lit(name), F.lit(idx))
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown effectiveness label: "),
                               F.coalesce(c, F.lit("<null>"))))).cast("int")


def is_known_label(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*CLASS_NAMES), F.lit(False))


def stratum(type_col: str | Column = "discourse_type",
            label_col: str | Column = "discourse_effectiveness") -> Column:
    """``type + '_' + label``; null when either part is null (``concat`` keeps nulls)."""
    return F.concat(F.col(type_col) if isinstance(type_col, str) else type_col, F.lit("_"),
                    F.col(label_col) if isinstance(label_col, str) else label_col)
