"""Lloyd's k-means over vectors that are cut into column blocks.

A task never needs more than some columns of the vectors and the same columns of the
centroids. In each round the tasks of every column block compute exact partial distances, the
partial distances of a group of vectors are added up and give its nearest centroids, and each
block sums its own columns into its slice of the new centroids. The blocks stay where they are
during all rounds; only partial distances and cluster numbers move. All arithmetic is on integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.common import stored
from textfold.sources.tables import table

CLUSTERS, ROUNDS, SEED, DIMENSIONS, SCALE = 8, 10, 3, 64, 1024
BLOCK_COLUMNS = 16
# Partial distances that a column block gives for one group of vectors.
_GROUP_DISTANCES = 1 << 13
# Blocks in one partition.
_PARTITION_BLOCKS = 1000
# Components from here on could give distances beyond 64 bits.
_LIMIT = float(1 << 17)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` (double) of the rows whose vector has ``dimensions`` usable components."""
    return rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _LIMIT)))


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors).astype(np.int64)


def _column_blocks(vectors: DataFrame, dimensions: int, width: int, scale: int, group: int) -> DataFrame:
    """Groups of vectors cut by columns: ``part``, ``block``, ``ids`` (with the first block only), ``numbers``."""

    def run(batches):
        part = TaskContext.get().partitionId() << 33
        for whole in batches:
            for i in range(0, whole.num_rows, group):
                batch = whole.slice(i, group)
                numbers = _integers(batch.column(1).flatten().to_numpy().reshape(-1, dimensions), scale).astype("<i4")
                blocks = [numbers[:, c:c + width].tobytes() for c in range(0, dimensions, width)]
                ids = pa.ListArray.from_arrays(pa.array([0] + [len(batch)] * len(blocks), pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), ids, pa.array(blocks, pa.binary())],
                    names=["part", "block", "ids", "numbers"])
                part += 1

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"part bigint, block int, ids array<{kind}>, numbers binary")


def _matrices(batch: pa.RecordBatch, width: int, dimensions: int):
    """Block number and integer matrix of every row."""
    for block, numbers in zip(batch.column(1).to_pylist(), batch.column(2)):
        columns = min(width, dimensions - block * width)
        yield block, np.frombuffer(numbers.as_buffer(), "<i4").astype(np.int64).reshape(-1, columns)


def assign(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """The nearest centroid of every vector: ``part``, ``clusters`` and ``distances``, in the order of the part's vectors.

    Each block gives its columns' share of all squared distances; a part's shares are added up.
    """
    k, dimensions = centroids.shape

    def shares(batches):
        for batch in batches:
            found = []
            for block, own in _matrices(batch, width, dimensions):
                slice_ = centroids[:, block * width:(block + 1) * width]
                found.append(((own * own).sum(1)[:, None] - 2 * own @ slice_.T + (slice_ * slice_).sum(1)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["part", "share"])

    def nearest(batches):
        for batch in batches:
            clusters, distances = [], []
            for own in batch.column(1):
                total = sum(np.frombuffer(share.as_buffer(), np.int64) for share in own.values).reshape(-1, k)
                clusters.append(total.argmin(1).astype("<i4").tobytes())
                distances.append(total.min(1).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(clusters, pa.binary()), pa.array(distances, pa.binary())],
                                             names=["part", "clusters", "distances"])

    partial = blocks.select("part", "block", "numbers").mapInArrow(shares, "part bigint, share binary")
    # As many shares for each part as there are blocks.
    return partial.groupBy("part").agg(F.collect_list("share").alias("shares")).mapInArrow(
        nearest, "part bigint, clusters binary, distances binary")


def updated(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Every block's slice of the new centroids: the floor of each cluster's mean; empty clusters stay."""
    k, dimensions = centroids.shape

    def sums(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for (block, own), clusters in zip(_matrices(batch, width, dimensions), batch.column(3)):
                member = np.frombuffer(clusters.as_buffer(), "<i4") == np.arange(k)[:, None]
                found = np.column_stack([member.astype(np.int64) @ own, member.sum(1)])
                totals[block] = totals.get(block, 0) + found
        for block, total in totals.items():
            column, cluster = np.meshgrid(np.arange(total.shape[1] - 1), np.arange(k))
            yield pa.RecordBatch.from_arrays(
                [pa.array((column + block * width).ravel()), pa.array(cluster.ravel()), pa.array(total[:, :-1].ravel()),
                 pa.array(np.repeat(total[:, -1], total.shape[1] - 1))], names=["column", "cluster", "total", "n"])

    count = -(-dimensions // width)
    sent = assigned.select("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), "clusters")
    totals = blocks.join(sent, ["part", "block"]).select("part", "block", "numbers", "clusters").mapInArrow(
        sums, "column bigint, cluster bigint, total bigint, n bigint")
    means = totals.groupBy("column", "cluster").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").select(
        "column", "cluster", F.expr("(total - pmod(total, n)) div n").alias("mean"))
    out = centroids.copy()
    # One number for each column of each centroid.
    for row in means.collect():
        out[row.cluster, row.column] = row.mean
    return out


def cluster(rows: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS,
            scale: int = SCALE, block_columns: int = BLOCK_COLUMNS, id_col: str = "vec_id",
            vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster after ``rounds`` rounds, and the centroids.

    The rows hold ``id_col``, ``cluster`` and ``distance`` (squared, between the vectors'
    components as integers ``floor(scale * x)``). The centroids start as the ``k`` vectors whose
    ids hash lowest with ``seed`` (equal ids: the smaller vector first), or all if there are
    fewer. Ties go to the smaller cluster number. Vectors of another length, null ones, and
    those with a component that is null, not finite or 131,072 and more take no part. Repeated
    rows count as often as they come, null ids are kept and start no centroid while others are
    left, other columns are not read; an empty table gives no rows and no centroids.
    """
    vectors = usable_vectors(rows, id_col, vector_col, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = _integers(np.array([row.vector for row in first]).reshape(-1, dimensions), scale)
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, cluster int, distance bigint"
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], schema), centroids
    cut = stored(_column_blocks(vectors, dimensions, block_columns, scale, max(1, _GROUP_DISTANCES // k)))
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, -(-cut.count() // _PARTITION_BLOCKS))
    # Kept in place for all rounds; a lost executor's share is read again from the stored table.
    blocks = cut.select("part", "block", "numbers").repartition(partitions, "part", "block").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        centroids = updated(blocks, assign(blocks, centroids, block_columns), centroids, block_columns)
    assigned = stored(assign(blocks, centroids, block_columns))
    blocks.unpersist()

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                clusters, distances = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in ((1, "<i4"), (2, np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, pa.array(clusters), pa.array(distances)],
                                                 names=[id_col, "cluster", "distance"])

    named = cut.where("block = 0").select("part", "ids").join(assigned, "part").select("ids", "clusters", "distances")
    return named.mapInArrow(run, schema), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's cluster, its squared distance there, the clusters' inertia and a digest of the centroid."""
    found, centroids = cluster(table(spark, data_dir, "embeddings"))
    found = stored(found)
    inertia = {row.cluster: row.n for row in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, own)).encode()).hexdigest())
             for i, own in enumerate(centroids.tolist())]
    # One row for each cluster.
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
