"""Approximate nearest neighbours by cosine, with robustly pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph: a greedy search
from a central vector proposes neighbours for every vector, and pruning keeps a proposal only
if no kept neighbour is much closer to it, which leaves edges in diverse directions. A beam
search walks each shard's graph for every query, and the best of all shards are returned
with exact scores. Equal vectors share one node, so large groups of copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textfold.llm.common import stored
from textfold.sources.tables import table

SHARD_VECTORS = 8192
# Queries that search one copy of a shard's graph.
QUERY_BLOCK = 16_384
DEGREE, BEAM, RELAXATION = 32, 64, 1.2
# Queries walked together, and nodes that each expands in a step.
_TOGETHER, _EXPANDED = 256, 4


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query, nearest first, and their cosines; unused places hold -1.

    ``vectors`` and ``queries`` have length 1. ``graph`` holds each node's neighbours, padded with -1.
    """
    count, n = len(queries), len(vectors)
    beam = min(beam, n)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, n + 1), bool)
    seen[:, [start, n]] = True
    nodes = np.full((count, beam), -1)
    near = np.full((count, beam), -np.inf, np.float32)
    done = np.ones((count, beam), bool)
    nodes[:, 0], near[:, 0], done[:, 0] = start, queries @ vectors[start], False
    while not done.all():
        live = np.flatnonzero(~done.all(axis=1))
        ranked = np.argsort(done[live], axis=1, kind="stable")[:, :_EXPANDED]
        chosen = np.where(np.take_along_axis(done[live], ranked, 1), -1, np.take_along_axis(nodes[live], ranked, 1))
        done[live[:, None], ranked] = True
        found = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(live), -1)
        found[found < 0] = n
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        found[seen[live[:, None], found]] = n
        seen[live[:, None], found] = True
        scores = np.einsum("qkd,qd->qk", vectors[np.minimum(found, n - 1)], queries[live])
        scores[found == n] = -np.inf
        every = np.concatenate([near[live], scores], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        near[live] = np.take_along_axis(every, best, 1)
        nodes[live] = np.take_along_axis(np.concatenate([nodes[live], found], axis=1), best, 1)
        done[live] = np.take_along_axis(np.concatenate([done[live], found == n], axis=1), best, 1) | np.isinf(near[live])
    nodes[np.isinf(near)] = -1
    return nodes, near


def robust_prune(vectors: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each node of ``own`` among ``proposed`` (padded with -1).

    The nearest proposal is kept, and those that are ``relaxation`` times closer to it than to
    the node are dropped; then the next one is taken.
    """
    proposed = np.sort(proposed, axis=1)
    alive = (proposed >= 0) & (proposed != own[:, None])
    alive[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    held = vectors[proposed]
    distance = 2 - 2 * np.einsum("qkd,qd->qk", held, vectors[own])
    distance[~alive] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")[:, :3 * degree]
    proposed, distance, alive = (np.take_along_axis(x, order, 1) for x in (proposed, distance, alive))
    held = vectors[proposed]
    between = (2 - 2 * held @ held.transpose(0, 2, 1)) * np.float32(relaxation ** 2)
    out = np.full((len(own), degree), -1)
    rows = np.arange(len(own))
    for i in range(degree):
        pick = alive.argmax(axis=1)
        there = alive[rows, pick]
        if not there.any():
            break
        out[there, i] = proposed[rows, pick][there]
        alive &= between[rows, pick] > distance
        alive[rows, pick] = False
    return out


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION,
                seed: int = 11) -> tuple[np.ndarray, int]:
    """Each vector's neighbours (padded with -1) and the node from which searches start."""
    n = len(vectors)
    start = int((vectors @ vectors.mean(axis=0)).argmax())
    random = np.random.default_rng(seed)
    if n <= degree + 1:
        every = np.tile(np.arange(n), (n, 1))
        return np.where(every == np.arange(n)[:, None], -1, every), start
    graph = random.integers(0, n, (n, degree))
    order = random.permutation(n)
    for i in range(0, n, _TOGETHER):
        own = order[i:i + _TOGETHER]
        found, _ = beam_search(vectors, graph, start, vectors[own], beam)
        graph[own] = robust_prune(vectors, own, np.concatenate([found, graph[own]], axis=1), degree, relaxation)
        # Every new edge also leads back.
        back = np.stack([graph[own].ravel(), np.repeat(own, degree)])[:, graph[own].ravel() >= 0]
        back = back[:, np.argsort(back[0], kind="stable")]
        nodes, firsts, counts = np.unique(back[0], return_index=True, return_counts=True)
        for at in range(0, int(counts.max()), degree):
            there = counts > at
            column = firsts[there, None] + at + np.arange(degree)
            inside = column < (firsts + counts)[there, None]
            new = np.where(inside, back[1][np.minimum(column, back.shape[1] - 1)], -1)
            graph[nodes[there]] = robust_prune(vectors, nodes[there], np.concatenate([graph[nodes[there]], new], axis=1), degree, relaxation)
    return graph, start


def _matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: an id, finite components, not all zero.

    Of several rows with one id, the smallest vector counts.
    """
    vector = F.col(vector_col)
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return rows.where(F.col(id_col).isNotNull() & fine).groupBy(F.col(id_col).alias("id")).agg(F.min(vector).alias("vector"))


def nearest(rows: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest other rows by cosine of every row for which the condition ``is_query`` on ``id`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (cosine in double precision),
    nearest first and ties to the smaller id; all candidates if there are fewer. Rows whose
    vector is null, all zero or not finite take no part; vectors are compared with those of
    their own length only; repeated ids count once; other columns are not read.
    """
    vectors = stored(usable_vectors(rows, id_col, vector_col))
    kind = vectors.schema["id"].dataType.simpleString()
    # Copies of a vector share a node; beyond k + 1 of them, only the smallest ids can be in a result.
    ranked = vectors.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    nodes = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = stored(nodes.withColumn("size", F.size("vector")))
    shards = max(1, -(-nodes.count() // shard_vectors))
    nodes = nodes.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int"))

    def build(part: pa.Table) -> pa.Table:
        graph, start = build_graph(_unit(_matrix(part["vector"])))
        edges = pa.array(list(graph.astype(np.int32)), pa.list_(pa.int32()))
        return part.select(["size", "shard", "ids", "vector"]).append_column("node", pa.array(np.arange(len(graph)), pa.int32())) \
            .append_column("start", pa.array(np.full(len(graph), start), pa.int32())).append_column("edges", edges)

    element = vectors.schema["vector"].dataType.simpleString()
    index = stored(nodes.groupBy("size", "shard").applyInArrow(
        build, f"size int, shard int, ids array<{kind}>, vector {element}, node int, start int, edges array<int>"))
    queries = vectors.where(is_query).withColumn("size", F.size("vector"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    queries = queries.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pa.Table, graph: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if asked.num_rows and graph.num_rows:
            graph = graph.sort_by("node")
            exact, wanted = _matrix(graph["vector"]), _matrix(asked["vector"])
            edges, start = _matrix(graph["edges"], np.int64), graph["start"][0].as_py()
            members, ids = graph["ids"].to_pylist(), asked["id"].to_pylist()
            unit, lengths = _unit(exact), np.linalg.norm(exact, axis=1)
            for i in range(0, len(ids), _TOGETHER):
                own = wanted[i:i + _TOGETHER]
                found, _ = beam_search(unit, edges, start, _unit(own), BEAM)
                scores = np.einsum("qkd,qd->qk", exact[found], own) / (lengths[found] * np.linalg.norm(own, axis=1)[:, None])
                for query, places, near in zip(ids[i:i + _TOGETHER], found.tolist(), scores.tolist()):
                    best = sorted((-score, other) for node, score in zip(places, near) if node >= 0
                                  for other in members[node] if other != query)[:k]
                    out += [(query, other, -score) for score, other in best]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(columns[0], asked.schema.field("id").type), pa.array(columns[1], asked.schema.field("id").type),
                         pa.array(columns[2], pa.float64())], names=["query_id", id_col, "score"])

    keys = ["size", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(search, f"query_id {kind}, `{id_col}` {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)
