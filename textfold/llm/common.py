"""Helpers shared by the corpus operators: stored intermediate tables, Arrow text, components."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textfold.session import checkpoint_dir

# Bytes of text that one NumPy pass works on; a longer document is a pass of its own.
PASS_BYTES = 1 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, so a lost executor costs a file read and no
    recomputation; compressed columns take a fraction of the space of checkpointed rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text or binary column and the edges of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    return data, edges - edges[0]


def passes(edges: np.ndarray, size: int = PASS_BYTES):
    """Cut rows into runs ``(first, past)`` of about ``size`` bytes, one row at least."""
    i = 0
    while i < len(edges) - 1:
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + size, "right")) - 1)
        yield i, j
        i = j


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph: ``node`` and ``root``, its smallest node.

    ``links`` has two columns of one type. Alternates large-star and small-star steps
    (each node hangs its neighbours under the smallest one) until no link changes, which
    takes about log(longest path) rounds. Every round is grouped aggregation and joins,
    and is stored, so neither the driver nor one task ever holds a whole component.
    Nodes without links are absent.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())

    def mark(df: DataFrame):
        return df.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()

    before = mark(edges)
    for _ in range(max_rounds):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct())
        edges = stored(small)
        after = mark(edges)
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = after
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
