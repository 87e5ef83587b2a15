"""Cross-validation folds that never split an essay.

``group_kfold`` reproduces the fold loads of the classic greedy rule (largest
essay first, into the lightest fold, lowest index on ties). The rule only depends
on the histogram of essay sizes, which has at most ``sqrt(2N)`` entries: the
quota of every (size, fold) pair is computed from it on the driver, broadcast,
and essays are handed out by a distributed rank within their size.

``stratified_group_kfold`` places essays one at a time where the stratum balance
suffers least, side by side in hash buckets that all start from the folds of the
essays that weigh most.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textfold.functions.labels import stratum
from textfold.functions.text import portable_hash, seeded_hash
from textfold.operators.joins import DEFAULT_ROWS_PER_SPLIT, salted_join
from textfold.operators.ranking import global_rank
from textfold.session import materialize

# Essays that one task places one after the other.
BUCKET_ESSAYS = 1_000
# Balance scores this close count as equal, so rounding never decides.
SCORE_TIE = 1e-12


def hash_folds(df: DataFrame, k: int = 5, group: str = "essay_id") -> DataFrame:
    """Stand-in folds: ``kfold = h(group) mod k`` with the portable hash."""
    return df.withColumn("kfold", F.pmod(portable_hash(group), F.lit(k)).cast("int"))


def essay_sizes(rows: DataFrame, group: str = "essay_id") -> DataFrame:
    """Rows per group (map-side combined, so a hot essay costs nothing extra)."""
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))


def size_histogram(rows: DataFrame, group: str = "essay_id") -> DataFrame:
    """``group_size, n_essays``: how many essays have each size."""
    return (essay_sizes(rows, group).groupBy("group_size")
            .agg(F.count(F.lit(1)).alias("n_essays")))


def _picks_for_size(loads: list[int], w: int, n: int) -> list[int]:
    """How many of ``n`` groups of size ``w`` the greedy rule gives each fold."""
    k = len(loads)
    if n <= 4 * k:
        heap = [(load, f) for f, load in enumerate(loads)]
        heapq.heapify(heap)
        picks = [0] * k
        for _ in range(n):
            load, f = heapq.heappop(heap)
            picks[f] += 1
            heapq.heappush(heap, (load + w, f))
        return picks

    # The greedy picks are the n smallest keys (load_f + m*w) * k + f, m >= 0.
    def taken(x: int) -> list[int]:
        out = []
        for f, load in enumerate(loads):
            top = (x - f) // k
            out.append(0 if top < load else (top - load) // w + 1)
        return out

    lo, hi = 0, (max(loads) + n * w + 1) * k + k
    while lo < hi:
        mid = (lo + hi) // 2
        if sum(taken(mid)) >= n:
            hi = mid
        else:
            lo = mid + 1
    return taken(lo)


def greedy_quotas(histogram: list[tuple[int, int]], k: int, loads: list[int] | None = None
                  ) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Per (size, fold) the number of essays the greedy rule puts there, and the loads.

    ``loads`` are the rows already in each fold (none by default).
    """
    loads = list(loads or [0] * k)
    quotas = []
    for w, n in sorted(histogram, reverse=True):
        picks = _picks_for_size(loads, w, n)
        for f, q in enumerate(picks):
            loads[f] += q * w
            quotas.append((w, f, q))
    return quotas, loads


def _histogram(sizes: DataFrame, k: int) -> list[tuple[int, int]]:
    """Essays per size, of which there are at most ``sqrt(2N)``."""
    found = [(r["group_size"], r["n_essays"]) for r in
             sizes.groupBy("group_size").agg(F.count(F.lit(1)).alias("n_essays")).collect()]
    if sum(n for _, n in found) < k:
        raise ValueError(f"cannot split {sum(n for _, n in found)} groups into {k} folds")
    return found


def fold_sizes(rows: DataFrame, k: int = 5, group: str = "essay_id") -> DataFrame:
    """``kfold`` and its number of rows ``n`` as ``group_kfold`` deals them, without placing a row."""
    _, loads = greedy_quotas(_histogram(essay_sizes(rows, group), k), k)
    return rows.sparkSession.createDataFrame(list(enumerate(loads)), "kfold int, n long")


def _essay_folds(rows: DataFrame, k: int, group: str, seed: int, loads: list[int] | None = None) -> DataFrame:
    """``group, kfold`` by the greedy rule, starting from ``loads`` rows in each fold."""
    # One row per essay, written once: the histogram and the rank both read it.
    sizes = materialize(essay_sizes(rows, group))
    # Where folds exist already, any number of groups can join them.
    histogram = _histogram(sizes, k if loads is None else 0)
    quotas, _ = greedy_quotas(histogram, k, loads)
    # Rank ranges in (size ascending, fold) order; ranks below follow the same order.
    starts, total = {}, 0
    for w, n in sorted(histogram):
        starts[w] = total
        total += n
    ranges, seen = [], {}
    for w, f, q in sorted(quotas):
        lo = starts[w] + seen.get(w, 0)
        seen[w] = seen.get(w, 0) + q
        if q:
            ranges.append((w, f, lo, lo + q))
    # One row per (size, fold): bounded by the histogram, so safe to broadcast.
    table = rows.sparkSession.createDataFrame(ranges, "group_size long, kfold int, lo long, hi long")
    ranked = global_rank(
        sizes.withColumn("_h", seeded_hash(group, seed)), ["group_size", "_h", group])
    return (ranked.join(F.broadcast(table), "group_size")
            .filter((F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("hi")))
            .select(group, "kfold"))


def group_kfold(rows: DataFrame, k: int = 5, group: str = "essay_id", seed: int = 42,
                id_col: str = "discourse_id",
                rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``kfold``: every group in one fold, fold loads equal to the greedy rule's.

    Which of several equal-sized groups lands where follows a seeded hash.
    Fewer groups than folds is an error.
    """
    return salted_join(rows, _essay_folds(rows, k, group, seed), [group], "inner", rows_per_split,
                       salt_by=[id_col])


def extend_folds(folded: DataFrame, new_rows: DataFrame, k: int = 5, group: str = "essay_id", seed: int = 42,
                 id_col: str = "discourse_id",
                 rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Folds for ``new_rows``, whose groups join the folds of ``folded`` without moving any of them.

    Rows of a group that ``folded`` already holds follow it there. The other groups join by
    the rule of ``group_kfold``, starting from the rows that each fold then has.
    """
    known = folded.select(group, "kfold").distinct()
    late = salted_join(new_rows, known, [group], "inner", rows_per_split, salt_by=[id_col])
    fresh = salted_join(new_rows, known, [group], "left_anti", rows_per_split, salt_by=[id_col])
    sizes = dict(folded.select("kfold").unionByName(late.select("kfold"))
                 .groupBy("kfold").agg(F.count(F.lit(1))).collect())
    joined = _essay_folds(fresh, k, group, seed, [sizes.get(f, 0) for f in range(k)])
    return late.unionByName(salted_join(fresh, joined, [group], "inner", rows_per_split, salt_by=[id_col]))


def balance_score(folded: DataFrame, k: int = 5) -> DataFrame:
    """Mean over strata of the population std across folds of each fold's stratum share."""
    per = (folded.withColumn("_stratum", stratum()).groupBy("_stratum", "kfold")
           .agg(F.count(F.lit(1)).alias("n")))
    totals = per.groupBy("_stratum").agg(F.sum("n").alias("t"), F.collect_list(
        F.struct("kfold", "n")).alias("per_fold"))
    shares = totals.select("_stratum", F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda f: F.coalesce(F.aggregate(F.filter("per_fold", lambda x: x["kfold"] == f),
                                         F.lit(0).cast("bigint"), lambda a, x: a + x["n"]), F.lit(0))
        / F.col("t")).alias("s"))
    std = shares.select(F.sqrt(
        F.aggregate("s", F.lit(0.0), lambda a, x: a + x * x) / F.lit(k)
        - F.pow(F.aggregate("s", F.lit(0.0), lambda a, x: a + x) / F.lit(k), 2)).alias("std"))
    return std.agg(F.avg("std").alias("balance_score"))


def _place_essays(rows: pd.DataFrame, k: int, n_strata: int, weight: int, head_rows: list[int]) -> pd.DataFrame:
    """Place one bucket's essays, each into the fold where the stratum balance suffers least.

    ``rows`` holds ``_essay, _spread, _h, _stratum, n`` and, in ``_head``, the rows of that
    stratum already in each fold (``head_rows``: of all strata). A row stands for ``weight`` rows.
    """
    rows = rows.sort_values(["_spread", "_h", "_essay"], ascending=[False, True, True], kind="stable")
    strata, first_rows = np.unique(rows["_stratum"].to_numpy(dtype=str), return_index=True)
    stratum_of = np.searchsorted(strata, rows["_stratum"].to_numpy(dtype=str))
    counts = rows["n"].to_numpy(dtype=float) * weight
    placed = np.stack(rows["_head"].to_numpy()[first_rows]).astype(float).T
    totals = placed.sum(axis=0) + np.bincount(stratum_of, counts, len(strata))
    loads = np.array(head_rows, dtype=float)
    starts = np.flatnonzero(rows["_essay"].ne(rows["_essay"].shift()))
    chosen = []
    for lo, hi in zip(starts, [*starts[1:], len(rows)]):
        s, n = stratum_of[lo:hi], counts[lo:hi]
        # after[f]: shares of the essay's strata if it went to fold f; other strata don't change.
        after = (placed[:, s] + np.eye(k)[:, :, None] * n) / totals[s]
        score = after.std(axis=1).sum(axis=1) / n_strata
        tied = np.flatnonzero(score <= score.min() + SCORE_TIE)
        fold = tied[np.argmin(loads[tied])]
        placed[fold, s] += n
        loads[fold] += n.sum()
        chosen.append(fold)
    return pd.DataFrame({"_essay": rows["_essay"].to_numpy()[starts], "kfold": np.array(chosen, dtype="int32")})


def stratified_group_kfold(rows: DataFrame, k: int = 5, seed: int = 42, group: str = "essay_id",
                           id_col: str = "discourse_id", bucket_essays: int = BUCKET_ESSAYS,
                           rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Add ``kfold`` keeping groups whole and spreading each type-and-label stratum.

    Essays are taken by decreasing deviation of their rows per stratum (ties by a seeded
    hash), and each goes to the fold that leaves the strata most evenly spread. The first
    ``bucket_essays``, which weigh most, are placed first. The others fall into hash buckets
    of about that many essays. Each bucket goes on from those first folds by itself, as if all
    other buckets looked like it, so that buckets are placed side by side. Only counts per
    essay and stratum are moved, never passages.
    """
    # Rows per (essay, stratum), written once: all steps below read it instead of the passages.
    per_essay = materialize(rows.withColumn("_stratum", F.coalesce(stratum(), F.lit("")))
                            .groupBy(F.col(group).alias("_essay"), "_stratum").agg(F.count(F.lit(1)).alias("n")))
    n_strata = per_essay.select("_stratum").distinct().count()
    # strata * sum(n^2) - sum(n)^2 orders essays as their standard deviation does, but exactly.
    n, total = F.col("n").cast("decimal(18,0)"), F.sum("n").cast("decimal(18,0)")
    order = materialize(per_essay.groupBy("_essay").agg(
        (F.sum(n * n) * F.lit(n_strata).cast("decimal(10,0)") - total * total).alias("_spread"))
        .withColumn("_h", seeded_hash("_essay", seed)))
    # At most ``bucket_essays`` rows, so safe to broadcast.
    head = materialize(order.orderBy(F.desc("_spread"), "_h", "_essay").limit(bucket_essays))
    head_counts = per_essay.join(F.broadcast(head), "_essay")

    def place(counts: DataFrame, bucket: Column, weight: int, head_rows: list[int]) -> DataFrame:
        return counts.withColumn("_bucket", bucket).groupBy("_bucket").applyInPandas(
            lambda pdf: _place_essays(pdf, k, n_strata, weight, head_rows), f"_essay {essay_type}, kfold int")

    essay_type = rows.schema[group].dataType.simpleString()
    nothing = F.array_repeat(F.lit(0).cast("bigint"), k)
    placed = materialize(place(head_counts.withColumn("_head", nothing), F.lit(0), 1, [0] * k))
    n_others = order.count() - head.count()
    if n_others:
        in_fold = [F.sum(F.when(F.col("kfold") == f, F.col("n")).otherwise(0)) for f in range(k)]
        head_folds = materialize(head_counts.select("_essay", "_stratum", "n").join(F.broadcast(placed), "_essay"))
        head_rows = list(head_folds.agg(*in_fold).first())
        n_buckets = math.ceil(n_others / bucket_essays)
        others = (per_essay.join(order.join(F.broadcast(head.select("_essay")), "_essay", "left_anti"), "_essay")
                  .join(head_folds.groupBy("_stratum").agg(F.array(*in_fold).alias("_head")), "_stratum", "left")
                  .withColumn("_head", F.coalesce("_head", nothing)))
        placed = placed.unionByName(materialize(
            place(others, F.pmod(portable_hash("_essay"), F.lit(n_buckets)), n_buckets, head_rows)))
    return salted_join(rows, placed.withColumnRenamed("_essay", group), [group], "inner", rows_per_split,
                       salt_by=[id_col])


def split_fold(folded: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """``(train, valid)``: rows outside ``fold`` and rows inside it."""
    return folded.filter(F.col("kfold") != F.lit(fold)), folded.filter(F.col("kfold") == F.lit(fold))


def step_budget_of_sizes(sizes: DataFrame, batch_size: int = 8, accumulation_steps: int = 1,
                         epochs: int = 5) -> DataFrame:
    """Per held-out fold: training rows and the trainer's step budget, from each fold's rows (``kfold, n``)."""
    total = F.sum("n").over(Window.partitionBy())  # k rows only
    n_train = (total - F.col("n")).cast("bigint")
    return sizes.select(
        F.col("kfold").cast("int").alias("fold"), n_train.alias("n_train"),
        F.floor(n_train / F.lit(batch_size) / F.lit(accumulation_steps) * F.lit(epochs))
        .cast("bigint").alias("num_train_steps"),
        (n_train / F.lit(batch_size)).cast("double").alias("steps_per_epoch"))


def step_budget(folded: DataFrame, k: int = 5, batch_size: int = 8, accumulation_steps: int = 1,
                epochs: int = 5) -> DataFrame:
    """``step_budget_of_sizes`` of rows that have a ``kfold`` already."""
    return step_budget_of_sizes(folded.groupBy("kfold").agg(F.count(F.lit(1)).alias("n")), batch_size, accumulation_steps, epochs)
