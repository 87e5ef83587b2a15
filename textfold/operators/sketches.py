"""One-pass approximate summaries: frequent texts and quantiles.

``frequent_values`` keeps a Misra-Gries summary of at most ``capacity`` counters
per partition (counting each Arrow batch with pandas first, then merging), and
sums the partition summaries by value. Each partition undercounts a value by at
most ``rows / (capacity + 1)``, so the summed estimate is off by at most
``N / (capacity + 1)`` in total, and only the small summaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(capacity: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, int] = {}
        rows = 0
        for batch in batches:
            values = batch[column].dropna()
            rows += len(values)
            for value, n in values.value_counts(sort=False).items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > capacity:
                counts = np.fromiter(counters.values(), dtype=np.int64, count=len(counters))
                cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
                counters = {v: n - cut for v, n in counters.items() if n > cut}
        yield pd.DataFrame({"value": list(counters), "est": list(counters.values()),
                            "rows": [0] * len(counters)})
        yield pd.DataFrame({"value": [None], "est": [0], "rows": [rows]})

    return summarize


def frequent_values(df: DataFrame, column: str, min_share: float, capacity: int) -> DataFrame:
    """Values whose estimated count reaches ``min_share`` of the non-null rows.

    ``est_count`` never exceeds the true count and falls short of it by at most
    ``N / (capacity + 1)``.
    """
    parts = df.select(column).mapInPandas(_misra_gries(capacity, column),
                                          "value string, est long, rows long")
    total = parts.agg(F.sum("rows")).scalar()
    est = parts.filter(F.col("value").isNotNull()).groupBy("value").agg(F.sum("est").alias("est_count"))
    return est.filter(F.col("est_count") >= F.lit(min_share) * total)


def approx_frequent_texts(df: DataFrame, column: str = "discourse_text", report_share: float = 0.001,
                          error_share: float = 0.0005) -> DataFrame:
    """Texts recurring in at least ``report_share`` of rows, found in one pass.

    With ``capacity + 1 > 1 / error_share`` the estimate is within ``error_share``
    of N; keeping estimates at or above ``report_share - error_share`` returns every
    text at ``report_share`` and none below ``report_share - error_share``.
    """
    capacity = int(np.ceil(1.0 / error_share))
    found = frequent_values(df, column, report_share - error_share, capacity)
    return found.select(F.col("value").alias(column), F.col("est_count").cast("bigint"))
