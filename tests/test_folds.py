"""Fold assignment: loads of the greedy rule, whole essays, stratum balance."""

import hashlib
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from textfold.operators import folds
from textfold.operators.rows import distinct_by_id
from textfold.plans import fold_jobs
from textfold.sources.tables import train_passages


def greedy_loads(sizes, k):
    """The rule written out plainly: largest group first, into the lightest fold."""
    loads = [0] * k
    counts = [dict() for _ in range(k)]
    for w in sorted(sizes, reverse=True):
        f = min(range(k), key=lambda i: (loads[i], i))
        loads[f] += w
        counts[f][w] = counts[f].get(w, 0) + 1
    return loads, counts


def test_quotas_hand_case():
    quotas, loads = folds.greedy_quotas([(5, 1), (4, 1), (3, 1), (2, 2)], 2)
    assert loads == [9, 7]


@pytest.mark.parametrize("seed", range(30))
def test_quotas_equal_plain_greedy(seed):
    import random
    rnd = random.Random(seed)
    sizes = [rnd.choice([1, 1, 2, 3, 5, 8, 40, 41]) for _ in range(rnd.randint(5, 300))]
    k = rnd.randint(2, 7)
    hist = {}
    for w in sizes:
        hist[w] = hist.get(w, 0) + 1
    quotas, loads = folds.greedy_quotas(list(hist.items()), k)
    want_loads, want_counts = greedy_loads(sizes, k)
    assert loads == want_loads
    for w, f, q in quotas:
        assert want_counts[f].get(w, 0) == q


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_group_kfold_matches_rule(spark, scale):
    rows = distinct_by_id(train_passages(spark, data_dir(scale)))
    folded = folds.group_kfold(rows, 5)
    # every essay in exactly one fold
    assert folded.groupBy("essay_id").agg(F.count_distinct("kfold").alias("n")).filter("n > 1").count() == 0
    assert folded.count() == rows.count()
    sizes = [r[1] for r in rows.groupBy("essay_id").count().collect()]
    want_loads, want_counts = greedy_loads(sizes, 5)
    per_fold = {r[0]: r[1] for r in folded.groupBy("kfold").count().collect()}
    assert [per_fold.get(f, 0) for f in range(5)] == want_loads
    essay_sizes = folded.groupBy("kfold", "essay_id").count().groupBy("kfold", F.col("count").alias("w")).count()
    got = {(r[0], r[1]): r[2] for r in essay_sizes.collect()}
    for f in range(5):
        for w, n in want_counts[f].items():
            assert got[(f, w)] == n


def test_group_kfold_needs_enough_essays(spark):
    rows = spark.createDataFrame([("a", "e1"), ("b", "e2"), ("c", "e2")], "discourse_id string, essay_id string")
    with pytest.raises(ValueError):
        folds.group_kfold(rows, 5)


def hash_score(rows):
    return folds.balance_score(folds.hash_folds(rows, 5), 5).first()[0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stratified_folds_balance(spark, scale):
    rows = distinct_by_id(train_passages(spark, data_dir(scale)))
    folded = folds.stratified_group_kfold(rows, 5, 42)
    assert folded.count() == rows.count()
    assert folded.groupBy("essay_id").agg(F.count_distinct("kfold").alias("n")).filter("n > 1").count() == 0
    assert sorted(r[0] for r in folded.select("kfold").distinct().collect()) == [0, 1, 2, 3, 4]
    assert folds.balance_score(folded, 5).first()[0] <= hash_score(rows)


def h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def plain_stratified_folds(rows, k, bucket_essays):
    """The placement written out plainly over ``(essay, stratum)`` rows, whole score each time."""
    counts = defaultdict(Counter)
    for essay, stratum in rows:
        counts[essay][stratum] += 1
    strata = sorted({s for _, s in rows})

    def spread(e):
        n = [counts[e][s] for s in strata]
        return len(n) * sum(x * x for x in n) - sum(n) ** 2

    def place(essays, start, weight):
        folds_now = [Counter(f) for f in start]
        totals = sum(folds_now, Counter())
        for e in essays:
            for s, n in counts[e].items():
                totals[s] += n * weight
        chosen = {}
        for e in essays:
            scores = []
            for f in range(k):
                shares = [[(folds_now[g][s] + (counts[e][s] * weight if g == f else 0)) / totals[s]
                           for g in range(k)] for s in strata if totals[s]]
                scores.append(sum(statistics.pstdev(x) for x in shares) / len(strata))
            tied = [f for f in range(k) if scores[f] <= min(scores) + 1e-12]
            f = min(tied, key=lambda i: (sum(folds_now[i].values()), i))
            for s, n in counts[e].items():
                folds_now[f][s] += n * weight
            chosen[e] = f
        return chosen, folds_now

    order = sorted(counts, key=lambda e: (-spread(e), h("42:" + e), e))
    head, others = order[:bucket_essays], order[bucket_essays:]
    chosen, start = place(head, [Counter() for _ in range(k)], 1)
    n_buckets = -(-len(others) // bucket_essays)
    for b in range(n_buckets):
        chosen |= place([e for e in others if h(e) % n_buckets == b], start, n_buckets)[0]
    return chosen


@pytest.mark.parametrize("bucket_essays", [15, 1000])
def test_stratified_folds_follow_the_rule(spark, bucket_essays):
    rows = train_passages(spark, data_dir("sf0.001")).dropDuplicates()
    folded = folds.stratified_group_kfold(rows, 5, 42, bucket_essays=bucket_essays).collect()
    want = plain_stratified_folds(
        [(r["essay_id"], f"{r['discourse_type']}_{r['discourse_effectiveness']}") for r in folded], 5, bucket_essays)
    assert {r["essay_id"]: r["kfold"] for r in folded} == want


@pytest.mark.parametrize("n_essays", [5, 10, 60, 300])
def test_stratified_folds_balance_random_essays(spark, n_essays):
    every = train_passages(spark, data_dir("sf0.01")).dropDuplicates().toPandas()
    for seed in range(3):
        chosen = random.Random(seed).sample(sorted(every["essay_id"].unique()), n_essays)
        rows = spark.createDataFrame(every[every["essay_id"].isin(chosen)].dropna())
        folded = folds.stratified_group_kfold(rows, 5, 42)
        assert folded.select("kfold").distinct().count() == 5
        assert folds.balance_score(folded, 5).first()[0] <= hash_score(rows) + 1e-12


def test_stratified_folds_take_any_number_of_strata(spark):
    rows = spark.range(2400).selectExpr("cast(id as string) discourse_id", "cast(id div 8 as string) essay_id",
                                        "cast(id % 1200 as string) discourse_type", "'Adequate' discourse_effectiveness")
    folded = folds.stratified_group_kfold(rows, 5, 42, bucket_essays=100)
    assert folded.count() == 2400 and folded.select("essay_id", "kfold").distinct().count() == 300


def test_stratified_folds_of_nothing(spark):
    rows = train_passages(spark, data_dir("sf0.001")).limit(0)
    assert folds.stratified_group_kfold(rows).count() == 0


def test_new_essays_join_without_moving_old_ones(spark):
    old = [("old1", 0)] * 4 + [("old2", 1)] * 1 + [("old3", 2)] * 3
    folded = spark.createDataFrame([(f"o{i}", e, f) for i, (e, f) in enumerate(old)],
                                   "discourse_id string, essay_id string, kfold int")
    new = ["big"] * 3 + ["mid"] * 2 + ["small"] + ["old2"]
    added = folds.extend_folds(folded, spark.createDataFrame(
        [(f"n{i}", e) for i, e in enumerate(new)], "discourse_id string, essay_id string"), 3).collect()
    # Loads start at 4, 2 (with the late row of old2) and 3: big goes to 1, mid to 2, small to 0.
    assert len(added) == 7
    assert {r["essay_id"]: r["kfold"] for r in added} == {"old2": 1, "big": 1, "mid": 2, "small": 0}


def test_extend_folds_keeps_every_row(spark):
    rows = fold_jobs.extend_folds(spark, data_dir("sf0.01"))
    base = train_passages(spark, data_dir("sf0.01")).dropDuplicates()
    assert rows.count() == base.count() and rows.select("is_new").distinct().count() == 2
    assert rows.select("essay_id", "kfold").distinct().count() == base.select("essay_id").distinct().count()
    sizes = {}
    for r in rows.groupBy("is_new", "essay_id", "kfold").count().collect():
        sizes.setdefault(r["is_new"], []).append((r["count"], r["kfold"]))
    loads = [sum(n for n, f in sizes[False] if f == i) for i in range(5)]
    for n in sorted((n for n, _ in sizes[True]), reverse=True):
        loads[loads.index(min(loads))] += n
    assert [sum(n for n, f in sizes[False] + sizes[True] if f == i) for i in range(5)] == loads


def test_step_budget_example(spark):
    # 21 training rows outside fold 0; folds 1-4 hold them.
    rows = spark.createDataFrame([(f"{i}", 0 if i < 4 else 1 + i % 4) for i in range(25)],
                                 "discourse_id string, kfold int")
    got = {r["fold"]: r for r in folds.step_budget(rows, 5).collect()}
    assert got[0]["n_train"] == 21 and got[0]["num_train_steps"] == 13 and got[0]["steps_per_epoch"] == 2.625


def test_fold_balance_report_sums(spark):
    d = data_dir("sf0.01")
    rep = fold_jobs.fold_balance_report(spark, d).collect()
    rows = distinct_by_id(train_passages(spark, d))
    assert sum(r["n_rows"] for r in rep) == rows.count()
    for r in rep:
        assert r["n_ineffective"] + r["n_adequate"] + r["n_effective"] == r["n_rows"]


def test_create_folds_file_keeps_rows(spark):
    d = data_dir("sf0.01")
    out = fold_jobs.create_folds_file(spark, d)
    base = distinct_by_id(train_passages(spark, d))
    assert out.drop("kfold").exceptAll(base).count() == 0 and base.exceptAll(out.drop("kfold")).count() == 0


def test_salted_fold_join_keeps_every_row(spark):
    # Force essays with more than 5 passages through the salted join back to rows.
    rows = distinct_by_id(train_passages(spark, data_dir("sf0.01")))
    folded = folds.group_kfold(rows, 5, rows_per_split=5)
    assert folded.count() == rows.count()
    assert folded.drop("kfold").exceptAll(rows).count() == 0
    assert folded.groupBy("essay_id").agg(F.count_distinct("kfold").alias("n")).filter("n > 1").count() == 0
