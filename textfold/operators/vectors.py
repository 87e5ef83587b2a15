"""Token vectors, pooling, classifier heads and losses over tables of framed ids.

Pooling looks up each row's vectors in a broadcast vocabulary, whose size is checked first.
A larger vocabulary is cut into parts, whose results for a row are merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textfold.functions.vectors import clipped_log_loss, logsumexp, softmax
from textfold.operators.joins import salted_join

# A vocabulary travels to every task only up to this size.
MAX_VOCAB_BYTES = 512 << 20
# Vectors that one task holds when a larger vocabulary is cut into parts.
PART_BYTES = 128 << 20
# Vocabulary rows up to which a sum of weights is held for each of them and each pooled row.
_COUNTED_IDS = 4096


def vector_dim(token_vectors: DataFrame, col: str = "vector") -> int:
    """Width of the vocabulary's vectors (read from the small vocabulary table)."""
    return int(token_vectors.select(F.max(F.size(col))).first()[0])


def broadcast_rows(token_vectors: DataFrame) -> int:
    """How many rows of this width ``MAX_VOCAB_BYTES`` hold, at eight bytes a number."""
    return MAX_VOCAB_BYTES // (8 * max(1, vector_dim(token_vectors)))


def _is_small(token_vectors: DataFrame) -> bool:
    most = broadcast_rows(token_vectors)
    return token_vectors.limit(most + 1).count() <= most


def _with_vectors(positions: DataFrame, vocab: DataFrame) -> DataFrame:
    """Look up each position's ``token_id``; frequent tokens of a large vocabulary are split over tasks."""
    if _is_small(vocab):
        return positions.join(F.broadcast(vocab), "token_id", "left")
    return salted_join(positions, vocab, ["token_id"], "left")


def encode_tokens(framed: DataFrame, token_vectors: DataFrame, key: str = "discourse_id",
                  ids_col: str = "ids") -> DataFrame:
    """One row per framed position: ``key, pos, token_id, vector``."""
    exploded = framed.select(key, F.posexplode(ids_col).alias("pos", "token_id"))
    return _with_vectors(exploded, token_vectors.select("token_id", "vector")).select(
        key, F.col("pos").cast("int"), F.col("token_id").cast("int"), "vector")


def _positions(df: DataFrame, keys: Sequence[str], ids_col: str) -> DataFrame:
    return df.select(*keys, F.posexplode(ids_col).alias("_pos", "token_id"))


def _weighted_sums(joined: DataFrame, keys: Sequence[str], dim: int, weight: Column) -> DataFrame:
    sums = [F.sum(F.coalesce(F.col("vector")[d].cast("double"), F.lit(0.0)) * weight).alias(f"_s{d}")
            for d in range(dim)]
    return joined.groupBy(*keys).agg(F.sum(weight).alias("_w"), *sums)


class Vocabulary(NamedTuple):
    """Token ids in order and their vectors, one row each."""
    ids: np.ndarray
    vectors: np.ndarray


def _full_vectors(token_vectors: DataFrame, *more: str) -> DataFrame:
    """The vocabulary with vectors of one width; missing components are zero."""
    dim = vector_dim(token_vectors)
    zero = F.lit(0.0).cast(token_vectors.schema["vector"].dataType.elementType)
    full = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda d: F.coalesce(F.get("vector", d), zero))
    return token_vectors.select("token_id", full.alias("vector"), *more)


def _as_vocabulary(rows: pa.Table) -> Vocabulary:
    """Rows sorted by ``token_id`` as arrays, without a Python object for each number."""
    vectors = rows["vector"].combine_chunks()
    return Vocabulary(rows["token_id"].to_numpy().astype(np.int64), vectors.flatten().to_numpy().reshape(len(rows), -1))


def vocabulary_matrix(token_vectors: DataFrame, max_rows: int | None = None) -> Vocabulary:
    """The vocabulary's ids and vectors as arrays; its size follows its rows, not its largest id.

    The table is a model parameter of bounded size: more than ``max_rows`` rows is
    refused rather than shipped to every task (by default what ``MAX_VOCAB_BYTES`` hold).
    """
    max_rows = broadcast_rows(token_vectors) if max_rows is None else max_rows
    if token_vectors.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"vocabulary has more than {max_rows} rows")
    return _as_vocabulary(_full_vectors(token_vectors).orderBy("token_id").toArrow())


def small_vocabulary(token_vectors: DataFrame) -> Vocabulary | None:
    """The vocabulary as arrays if it is small enough for every task, otherwise nothing."""
    return vocabulary_matrix(token_vectors) if _is_small(token_vectors) else None


def _lists(rows: pa.Array | list) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lists in ``rows``, and all their elements one after the other."""
    rows = pa.array(rows) if isinstance(rows, list) else rows
    return rows.value_lengths().to_numpy(zero_copy_only=False), rows.flatten().to_numpy(zero_copy_only=False)


def _as_lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _weighted(rows: pa.Array | list, vocabulary: Vocabulary, scores: np.ndarray | None,
              counted: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's weighted sum of vectors, the sum of its weights, and the score that they are relative to.

    Without ``scores`` every id weighs 1, and one without a vector counts as a zero vector. With a
    score per vocabulary row the weights are ``exp(score - top)``, and ids without a vector are left out.
    ``counted`` suits rows in which ids recur.
    """
    ids, vectors = vocabulary
    lens, flat = _lists(rows)
    out, mass, top = np.zeros((len(rows), vectors.shape[1])), np.zeros(len(rows)), np.full(len(rows), -np.inf)
    full = np.flatnonzero(lens)
    if not len(full):
        return out, mass, top
    firsts = np.cumsum(lens[full]) - lens[full]
    at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
    known = ids[at] == flat
    if scores is None:
        weight, mass[full], top[full] = known.astype(np.float64), lens[full], 0.0
    else:
        score = np.where(known, scores[at], -np.inf)
        top[full] = np.maximum.reduceat(score, firsts)
        weight = np.exp(score - np.repeat(np.where(np.isinf(top[full]), 0.0, top[full]), lens[full]))
        mass[full] = np.add.reduceat(weight, firsts)
    if not counted or len(ids) > _COUNTED_IDS:
        out[full] = np.add.reduceat(vectors[at] * weight[:, None], firsts, axis=0)
        return out, mass, top
    # Ids recur within a row, so their weights are summed first and each vector is taken once.
    cells = np.repeat(np.arange(len(full)) * len(ids), lens[full]) + at
    summed = np.bincount(cells, weights=weight, minlength=len(full) * len(ids)).reshape(len(full), -1)
    # Unlike a matrix product, this adds up in the same order for every row, so equal rows stay equal.
    out[full] = np.einsum("rv,dv->rd", summed, np.ascontiguousarray(vectors.T, dtype=np.float64))
    return out, mass, top


def _pool_udf(spark, vocabulary: Vocabulary, scores: np.ndarray | None = None):
    """Arrow-batched pooling of each row's looked-up vectors, weighted as in ``_weighted``."""
    bc = spark.sparkContext.broadcast((vocabulary.ids, vocabulary.vectors, scores))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def pool(rows: pa.Array) -> pa.Array:
        ids, vectors, own = bc.value
        pooled = np.zeros((len(rows), vectors.shape[1]))
        for i in range(0, len(rows), 128):
            out, mass, _ = _weighted(rows.slice(i, 128), Vocabulary(ids, vectors), own)
            pooled[i:i + 128] = out / np.where(mass == 0, 1.0, mass)[:, None]
        return _as_lists(pooled)

    return pool


def _pool_rest_udf(spark, vocabulary: Vocabulary):
    """Pooling of rows whose other positions are summed already: their ids, that sum and its positions."""
    bc = spark.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def pool(rows: pa.Array, summed: pa.Array, positions: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*bc.value)
        total = _lists(summed)[1].reshape(len(rows), -1).copy()
        mass = positions.to_numpy(zero_copy_only=False).astype(np.float64)
        for i in range(0, len(rows), 128):
            out, own, _ = _weighted(rows.slice(i, 128), vocabulary, None, counted=False)
            total[i:i + 128] += out
            mass[i:i + 128] += own
        return _as_lists(total / np.where(mass == 0, 1.0, mass)[:, None])

    return pool


def _padded(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a last row of zeros, which stands for ids without a vector."""
    return np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float64)


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The row in ``_padded`` vectors of each wanted id."""
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return np.where(ids[at] == wanted, at, len(ids))


def framed_sums(spark, vocabulary: Vocabulary, keep: int, frame: Sequence[int]):
    """A function of a column of ids: their number ``n`` and a sum of vectors, ``total``.

    The sum is over the first ``keep`` ids and those in ``frame``. Ids without a vector count as zero vectors.
    """
    bc = spark.sparkContext.broadcast(tuple(vocabulary))
    around = np.array(frame)

    @F.arrow_udf("struct<n: int, total: array<double>>")
    def sums(rows: pa.Array) -> pa.Array:
        ids, vectors = bc.value
        padded = _padded(vectors)
        n = pc.fill_null(rows.value_lengths(), 0).to_numpy(zero_copy_only=False)
        kept, at = np.minimum(n, keep), _places(ids, pc.list_slice(rows, 0, keep).flatten().to_numpy(zero_copy_only=False))
        total = np.tile(padded[_places(ids, around)].sum(axis=0), (len(rows), 1))
        full = np.flatnonzero(kept)
        ends = np.cumsum(kept[full])
        starts = ends - kept[full]
        for i in range(0, len(full), 128):
            some = slice(i, i + 128)
            looked_up = padded[at[starts[i]:ends[some][-1]]]
            total[full[some]] += np.add.reduceat(looked_up, starts[some] - starts[i], axis=0)
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), _as_lists(total)], ["n", "total"], mask=rows.is_null())

    return sums


def prefix_sums(spark, vocabulary: Vocabulary):
    """A function of two columns, ids and ascending lengths: the sum of the first vectors for each length.

    The sums stand as far apart as their lengths, with nulls between them, so that the one for a length is found without a search.
    Many rows that begin with the same long ids can so share one pass over them. A sum does not
    depend on the other lengths asked for. Ids without a vector count as zero vectors.
    """
    bc = spark.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def sums(rows: pa.Array, lengths: pa.Array) -> pa.Array:
        ids, vectors = bc.value
        padded = _padded(vectors)
        (lens, flat), (asked, cuts) = _lists(rows), _lists(lengths)
        at = _places(ids, flat)
        ends, cut_ends = np.cumsum(lens), np.cumsum(asked)
        found, places, spans = np.zeros((len(cuts), vectors.shape[1])), np.zeros(len(cuts), np.int64), [0]
        for end, n, cut_end, m in zip(ends, lens, cut_ends, asked):
            own = cuts[cut_end - m:cut_end]
            running = np.cumsum(padded[at[end - n:end]], axis=0)
            found[cut_end - m:cut_end][own > 0] = running[own[own > 0] - 1]
            places[cut_end - m:cut_end] = spans[-1] + own - own[:1]
            spans.append(spans[-1] + (own[-1] - own[0] + 1 if m else 0))
        widths = np.zeros(spans[-1], np.int64)
        widths[places] = vectors.shape[1]
        spaced = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32()), pa.array(found.ravel()),
                                          mask=pa.array(widths == 0))
        return pa.ListArray.from_arrays(pa.array(spans, pa.int32()), spaced)

    return sums


def _pool_by_parts(df: DataFrame, vocab: DataFrame, keys: Sequence[str], ids_col: str, out: str,
                   part_bytes: int) -> DataFrame:
    """Pooling with a vocabulary too large for one task: ``token_id, vector`` and maybe ``_score``.

    The vocabulary is cut into parts, and each row's ids go to the parts that hold them. A part
    gives one weighted sum for each row, relative to the largest score there, and these merge into
    the row's own softmax or mean. So a row moves one vector for each part, however long it is.
    """
    spark = df.sparkSession
    scored = "_score" in vocab.columns
    parts = max(1, -(-vocab.count() * 8 * vector_dim(vocab) // part_bytes))
    # Copies of a part share its rows, so that groups are about as large as other shuffle partitions.
    copies = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // parts)

    def part_of(token: Column) -> Column:
        return F.pmod(F.xxhash64(token.cast("bigint")), F.lit(parts)).cast("int")

    asked = df.select(*keys, F.col(ids_col).alias("_ids"), F.pmod(F.xxhash64(*keys), F.lit(copies)).cast("int").alias("_copy"),
                      F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    asked = asked.withColumn("_ids", F.filter("_ids", lambda i: part_of(i) == F.col("_part"))).where("_part = 0 OR size(_ids) > 0")
    held = _full_vectors(vocab, *(["_score"] if scored else [])).withColumn("_part", part_of(F.col("token_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    dim = vector_dim(vocab)

    def pool(rows: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("token_id")
        # A part may lack vectors; its ids are then looked up in vain.
        vocabulary = _as_vocabulary(own) if len(own) else Vocabulary(np.array([-1]), np.zeros((1, dim)))
        scores = (own["_score"].to_numpy() if len(own) else np.array([-np.inf])) if scored else None
        found = [_weighted(rows["_ids"].slice(i, 128).combine_chunks(), vocabulary, scores) for i in range(0, len(rows), 128)]
        sums, mass, top = (np.concatenate(x) if found else np.zeros(0) for x in (zip(*found) if found else ((), (), ())))
        return pa.table([*(rows[k] for k in keys), _as_lists(sums.reshape(len(rows), dim)), pa.array(mass),
                         pa.array(top, mask=np.isinf(top))], names=[*keys, "sums", "mass", "top"])

    types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    partial = asked.groupBy("_part", "_copy").cogroup(held.groupBy("_part", "_copy")).applyInArrow(
        pool, f"{types}, sums array<double>, mass double, top double")
    # One row for each part at most.
    merged = partial.groupBy(*keys).agg(F.collect_list(F.struct("sums", "mass", "top")).alias("_p"), F.max("top").alias("_top"))

    def scale(p: Column) -> Column:
        return F.coalesce(F.exp(p["top"] - F.col("_top")), F.lit(0.0))

    total = F.aggregate("_p", F.lit(0.0), lambda acc, p: acc + p["mass"] * scale(p))
    sums = F.aggregate("_p", F.array_repeat(F.lit(0.0), dim), lambda acc, p: F.zip_with(acc, p["sums"], lambda a, x: a + x * scale(p)))
    merged = merged.select(*keys, total.alias("_mass"), sums.alias("_sums"))
    return merged.select(*keys, F.transform("_sums", lambda x: x / F.when(F.col("_mass") == 0, 1.0).otherwise(F.col("_mass"))).alias(out))


def mean_pool(df: DataFrame, token_vectors: DataFrame | None, keys: Sequence[str] = ("discourse_id",),
              ids_col: str = "ids", out: str = "pooled", method: str = "lookup",
              matrix: Vocabulary | None = None, part_bytes: int = PART_BYTES,
              summed: tuple[str, str] | None = None) -> DataFrame:
    """Masked mean of the token vectors over all framed positions (mask 1 everywhere).

    ``pooled[d] = sum_t v[id_t][d] / max(length, 1e-9)``; pad positions are not part
    of ``ids`` and so play no part. Ids without a vector count as zero vectors.

    ``method="lookup"`` sums each row's vectors inside Arrow batches, from the broadcast
    vocabulary: a row-local map with no shuffle. A vocabulary too large for that is cut into parts
    (``method="parts"`` does so at any size), and ``keys`` must then be unique. ``method="explode"`` does
    the same with built-in functions alone. A ``matrix`` from ``vocabulary_matrix`` can be passed in
    to reuse it across many calls; ``summed`` then may name two columns for further positions of each row,
    the sum of their vectors (from ``prefix_sums``) and their number.
    """
    if summed is not None:
        if matrix is None or method != "lookup":
            raise ValueError("summed positions need a matrix and the lookup method")
        return df.select(*keys, _pool_rest_udf(df.sparkSession, matrix)(F.col(ids_col), *summed).alias(out))
    if method == "lookup" and matrix is None:
        matrix = small_vocabulary(token_vectors)
    if method == "lookup" and matrix is not None:
        pool = _pool_udf(df.sparkSession, matrix)
        return df.select(*keys, pool(F.col(ids_col)).alias(out))
    if method != "explode":
        return _pool_by_parts(df, token_vectors.select("token_id", "vector"), keys, ids_col, out, part_bytes)
    dim = vector_dim(token_vectors)
    joined = _with_vectors(_positions(df, keys, ids_col), token_vectors.select("token_id", "vector"))
    sums = _weighted_sums(joined, keys, dim, F.lit(1.0))
    denom = F.greatest(F.col("_w"), F.lit(1e-9))
    return sums.select(*keys, F.array(*(F.col(f"_s{d}") / denom for d in range(dim))).alias(out))


def masked_mean(states: str | Column, mask: str | Column) -> Column:
    """``sum(h * mask) / max(sum(mask), 1e-9)`` per dimension, for explicit state arrays."""
    s = F.col(states) if isinstance(states, str) else states
    m = F.col(mask) if isinstance(mask, str) else mask
    total = F.greatest(F.aggregate(m, F.lit(0.0), lambda a, x: a + x), F.lit(1e-9))
    dim = F.size(F.element_at(s, 1))
    summed = F.aggregate(
        F.arrays_zip(s.alias("h"), m.alias("m")),
        F.array_repeat(F.lit(0.0), F.coalesce(dim, F.lit(0))),
        lambda acc, e: F.zip_with(acc, e["h"], lambda a, h: a + h * e["m"]))
    return F.transform(summed, lambda x: x / total)


def attention_pool(df: DataFrame, token_vectors: DataFrame, attention_weights: DataFrame,
                   keys: Sequence[str] = ("essay_id", "split"), ids_col: str = "ids",
                   out: str = "pooled", method: str = "lookup", part_bytes: int = PART_BYTES) -> DataFrame:
    """Attention pooling: ``sum_t softmax_t(s_t) h_t`` with ``s = sum_u v_u tanh(w_u.h + b_u)``.

    The score depends only on the token, so it is computed once per vocabulary
    entry; each row's softmax is taken against its own largest score. ``method`` as in ``mean_pool``.
    """
    units = attention_weights.select("w", "b", "v").collect()
    if method == "lookup" and _is_small(token_vectors):
        matrix = vocabulary_matrix(token_vectors)
        w = np.array([u["w"] for u in units], dtype=np.float64)
        b = np.array([u["b"] for u in units], dtype=np.float64)
        v = np.array([u["v"] for u in units], dtype=np.float64)
        scores = np.tanh(matrix.vectors[:, : w.shape[1]] @ w.T + b) @ v
        pool = _pool_udf(df.sparkSession, matrix, scores)
        return df.select(*keys, pool(F.col(ids_col)).alias(out))
    dim = vector_dim(token_vectors)
    score = F.lit(0.0)
    for u in units:
        wu = F.array(*(F.lit(float(x)) for x in u["w"]))
        dotp = F.aggregate(F.zip_with(F.col("vector"), wu, lambda h, a: h.cast("double") * a),
                           F.lit(0.0), lambda acc, x: acc + x)
        score = score + F.lit(float(u["v"])) * F.tanh(dotp + F.lit(float(u["b"])))
    scored = _full_vectors(token_vectors).select("token_id", "vector", score.alias("_score"))
    if method != "explode":
        return _pool_by_parts(df, scored, keys, ids_col, out, part_bytes)
    # A key's rows are at most one frame long, so its largest score is found within the task.
    joined = _with_vectors(_positions(df, keys, ids_col), scored).withColumn(
        "_top", F.max("_score").over(Window.partitionBy(*keys)))
    weight = F.coalesce(F.exp(F.col("_score") - F.col("_top")), F.lit(0.0))
    sums = _weighted_sums(joined, keys, dim, weight)
    return sums.select(*keys, F.array(*(F.col(f"_s{d}") / F.col("_w") for d in range(dim))).alias(out))


def linear_logits(df: DataFrame, head: DataFrame, vec: str = "pooled", out: str = "logits") -> DataFrame:
    """``z_c = dot(weight_c, vec) + bias_c`` for each head row in ``class_idx`` order."""
    rows = sorted(head.select("class_idx", "weight", "bias").collect(), key=lambda r: r[0])
    logits = []
    for r in rows:
        w = F.array(*(F.lit(float(x)) for x in r["weight"]))
        logits.append(F.aggregate(F.zip_with(F.col(vec), w, lambda a, b: a * b), F.lit(0.0),
                                  lambda acc, x: acc + x) + F.lit(float(r["bias"])))
    return df.withColumn(out, F.array(*logits))


def average_logits(*logits: str | Column) -> Column:
    """Element-wise mean of several equally long logit arrays (one per head)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in logits]
    if len(cols) == 1:
        return cols[0]
    total = cols[0]
    for c in cols[1:]:
        total = F.zip_with(total, c, lambda a, b: a + b)
    return F.transform(total, lambda x: x / F.lit(float(len(cols))))


def class_probabilities(df: DataFrame, *logits: str, out: str = "probs") -> DataFrame:
    """Average the logit arrays of all heads, then one stable softmax."""
    return df.withColumn(out, softmax(average_logits(*(logits or ("logits",)))))


def cross_entropy(logits: str | Column, label: str | Column, *more_logits: str | Column) -> Column:
    """``logsumexp(z) - z[label]`` (natural log), averaged over heads when several are given."""
    y = F.col(label) if isinstance(label, str) else label
    heads = [logits, *more_logits]
    losses = []
    for h in heads:
        z = F.col(h) if isinstance(h, str) else h
        losses.append(logsumexp(z) - F.element_at(z, y + 1))
    total = losses[0]
    for extra in losses[1:]:
        total = total + extra
    return total / F.lit(float(len(losses)))


def encode_and_pool(df: DataFrame, encoder_factory, dim: int, key: str = "discourse_id",
                    ids_col: str = "ids", mask_col: str | None = None, out: str = "pooled") -> DataFrame:
    """Run a caller-supplied frozen encoder over framed ids and mean-pool its token states.

    ``encoder_factory()`` builds (once per Python worker) a callable that maps a
    list of id arrays to a list of ``[length, dim]`` state arrays. States are pooled
    in the task that made them, so only ``dim`` numbers per row leave it.
    """
    cache: dict = {}

    def run(batches):
        encoder = cache.get("encoder")
        if encoder is None:
            encoder = cache["encoder"] = encoder_factory()
        for pdf in batches:
            ids = [np.asarray(x, dtype=np.int64) for x in pdf[ids_col]]
            states = encoder(ids)
            pooled = []
            for i, h in enumerate(states):
                h = np.asarray(h, dtype=np.float64).reshape(len(ids[i]), dim)
                m = (np.asarray(pdf[mask_col].iloc[i], dtype=np.float64) if mask_col
                     else np.ones(len(ids[i])))
                pooled.append((h * m[:, None]).sum(axis=0) / max(m.sum(), 1e-9))
            yield pd.DataFrame({key: pdf[key], out: pooled})

    cols = [key, ids_col] + ([mask_col] if mask_col else [])
    return df.select(*cols).mapInPandas(run, f"{key} string, {out} array<double>")


def true_class_log_loss(probs: str | Column, label: str | Column) -> Column:
    """Clipped ``-ln p[label]``; averaging it gives the multiclass log loss."""
    p = F.col(probs) if isinstance(probs, str) else probs
    y = F.col(label) if isinstance(label, str) else label
    return clipped_log_loss(F.element_at(p, y + 1))


def log_loss(df: DataFrame, probs: str = "probs", label: str = "label",
             by: Sequence[str] = ()) -> DataFrame:
    """``n_samples`` and mean clipped ``-ln p[label]`` overall or per ``by`` group."""
    scored = df.select(*by, true_class_log_loss(probs, label).alias("_loss"))
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(F.count(F.lit(1)).alias("n_samples"), F.avg("_loss").alias("log_loss"))


def share_log_loss(train_labels: DataFrame, eval_labels: DataFrame, label: str = "label",
                   n_classes: int = 3) -> float:
    """Log loss of predicting every ``eval`` row with the class shares of ``train``."""
    shares = {r[0]: r[1] for r in train_labels.groupBy(label).count().collect()}
    total = sum(shares.values())
    counts = {r[0]: r[1] for r in eval_labels.groupBy(label).count().collect()}
    n = sum(counts.values())
    if n == 0 or total == 0:
        return float("nan")
    loss = 0.0
    for c in range(n_classes):
        p = min(max(shares.get(c, 0) / total, 1e-15), 1 - 1e-15)
        loss -= counts.get(c, 0) * math.log(p)
    return loss / n
