"""A keyed table that streaming jobs upsert into, one folder per micro-batch.

Each micro-batch writes its rows to ``<path>/batch=<id>`` with overwrite, so a
batch that is replayed after a failure replaces its own output and nothing is
counted twice. The current table resolves each key across batches by a rule
(latest batch, first batch, or a caller's ordering), so the result does not
depend on how arrivals were cut into batches. ``compact`` writes the resolved rows
of all batches so far to a folder beside the table when the log grows long; the
batches it covers are then no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"


class KeyedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: StructType | str):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._schema = schema

    @property
    def schema(self) -> StructType:
        """The row schema (a DDL string is parsed on first use, with a session active)."""
        if isinstance(self._schema, str):
            self._schema = StructType.fromDDL(self._schema)
        return self._schema

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows; replaying the same ``batch_id`` replaces them."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/{BATCH}={batch_id}")

    def _folders(self, spark: SparkSession, pattern: str) -> list[str]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or []]

    def _compacted(self, spark: SparkSession) -> int | None:
        """The last batch that a finished compaction covers."""
        done = self._folders(spark, f"{self.path}-compacted/upto=*/_SUCCESS")
        return max((int(path.split("/upto=")[-1].split("/")[0]) for path in done), default=None)

    def stored(self, spark: SparkSession) -> DataFrame:
        """All stored rows that count, with the ``batch`` they came from; compacted ones have the last they cover."""
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        rows = spark.createDataFrame([], schema)
        if self._folders(spark, self.path):
            rows = spark.read.schema(schema).parquet(self.path)
        upto = self._compacted(spark)
        if upto is None:
            return rows
        old = spark.read.schema(self.schema).parquet(f"{self.path}-compacted/upto={upto}")
        return rows.filter(F.col(BATCH) > upto).unionByName(old.withColumn(BATCH, F.lit(upto).cast("long")))

    def current(self, spark: SparkSession, order: Column | None = None, latest: bool = True,
                upto: int | None = None) -> DataFrame:
        """One row per key: the row of the latest (or first) batch, or the one ``order`` ranks highest.

        Batches after ``upto`` are left out.
        """
        rows = self.stored(spark)
        if upto is not None:
            rows = rows.filter(F.col(BATCH) <= upto)
        rank = order if order is not None else F.col(BATCH)
        payload = F.struct(*(F.col(c) for c in self.schema.fieldNames() if c not in self.keys))
        pick = F.max_by(payload, rank) if latest else F.min_by(payload, rank)
        resolved = rows.groupBy(*self.keys).agg(pick.alias("_row"))
        return resolved.select(*self.keys, "_row.*")

    def compact(self, spark: SparkSession, batch_id: int, order: Column | None = None,
                latest: bool = True) -> None:
        """Resolve all stored batches up to ``batch_id``, which must have ended, into one folder that stands for them."""
        covered = self.stored(spark).filter(F.col(BATCH) <= batch_id).agg(F.max(BATCH)).first()[0]
        if covered is not None and covered != self._compacted(spark):
            self.current(spark, order, latest, covered).write.mode("overwrite").parquet(f"{self.path}-compacted/upto={covered}")
