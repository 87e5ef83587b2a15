"""Row hygiene shared by the jobs: exact repeats once, and one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_id(df: DataFrame, id_col: str = "discourse_id") -> DataFrame:
    """Exact repeats once; two different rows with one id fail the job.

    The repeat removal aggregates map-side first, so a row stored many times costs
    one shuffled row per map task.
    """
    distinct = df.dropDuplicates()
    per_id = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return (distinct.withColumn("_tf_rows_per_id", per_id)
            .filter(F.when(F.col("_tf_rows_per_id") > 1,
                           F.raise_error(F.concat(F.lit("different rows share the id "), F.col(id_col))))
                    .otherwise(F.lit(True)))
            .drop("_tf_rows_per_id"))


def fail_on_shared_ids(distinct: DataFrame, id_col: str = "discourse_id") -> None:
    """Fail if two rows have one id. Only the ids are shuffled, so this suits stored rows."""
    shared = distinct.groupBy(id_col).agg(F.count(F.lit(1)).alias("_tf_rows_per_id")).filter("_tf_rows_per_id > 1")
    shared.select(F.raise_error(F.concat(F.lit("different rows share the id "), F.col(id_col)))).collect()


COPIES = "_tf_copies"
# Copies that one array stands for while rows are repeated.
_COPIES_AT_ONCE = 100_000


def with_copies(df: DataFrame) -> DataFrame:
    """Equal rows once, with their number in ``COPIES``; what follows then moves one row for all of them."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def repeat_copies(df: DataFrame) -> DataFrame:
    """Every row of a frame with ``COPIES`` as often as it says."""
    left = F.col(COPIES) - F.col("_tf_from")
    return (df.withColumn("_tf_from", F.explode(F.sequence(F.lit(0), F.col(COPIES) - 1, F.lit(_COPIES_AT_ONCE))))
            .withColumn("_tf_one", F.explode(F.array_repeat(F.lit(True), F.least(left, F.lit(_COPIES_AT_ONCE)).cast("int"))))
            .drop(COPIES, "_tf_from", "_tf_one"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    Heavy row-local work (tokenizing whole essays) then runs on every core even when
    the input is a few large files; a scan that is already split is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
