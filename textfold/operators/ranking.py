"""Gap-free global ranks without sending all rows to one task.

``row_number()`` over an unpartitioned window moves the whole table into a single
partition. Here the rows are range-partitioned on the full (unique) sort key,
sorted within partitions and numbered locally; each partition's offset is the
number of rows in the partitions before it. The numbered keys are materialised
first, so the counts and the local numbers come from the same range cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textfold.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: position from 0 in ascending ``order``, which must be a unique key.

    Only the columns of ``df`` travel with the rank, so pass the key columns and join
    any payload back afterwards.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = materialize(
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
        .withColumn("_tf_rowid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_tf_rowid"), _LOCAL_BITS)
    local = F.col("_tf_rowid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition, so this small table is safe to broadcast.
    sizes = numbered.groupBy(part.alias("_tf_part")).agg(F.count(F.lit(1)).alias("_tf_n"))
    before = Window.orderBy("_tf_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_tf_part", F.coalesce(F.sum("_tf_n").over(before), F.lit(0)).alias("_tf_offset"))
    return (numbered.join(F.broadcast(offsets), part == F.col("_tf_part"))
            .withColumn(rank_col, (F.col("_tf_offset") + local).cast("bigint"))
            .drop("_tf_rowid", "_tf_part", "_tf_offset"))
