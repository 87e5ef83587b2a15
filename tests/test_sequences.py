"""Framing, padding, ranks and the salted join on small rows built here."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textfold.functions import text
from textfold.operators import sequences as seq
from textfold.operators.joins import salted_join
from textfold.operators.ranking import global_rank
from textfold.operators import audit


def test_frame_examples(spark):
    df = spark.createDataFrame([([],), ([7, 8, 9],), ([7, 8, 9, 10],)], "ids array<int>")
    got = [r[0] for r in df.select(seq.frame_ids("ids", 5)).collect()]
    assert got == [[1, 2], [1, 7, 8, 9, 2], [1, 7, 8, 9, 2]]


def test_frame_rejects_short_limit():
    with pytest.raises(ValueError):
        seq.frame_ids("ids", 1)


@pytest.mark.parametrize("side,ids,mask", [("right", [1, 2, 0, 0], [1, 1, 0, 0]),
                                           ("left", [0, 0, 1, 2], [0, 0, 1, 1])])
def test_pad_example(spark, side, ids, mask):
    df = spark.createDataFrame([("a", 0, [1, 2]), ("b", 0, [1, 7, 8, 2])], "discourse_id string, batch_id long, ids array<int>")
    got = {r["discourse_id"]: r for r in seq.pad_batches(df, side=side).collect()}
    assert got["a"]["ids"] == ids and got["a"]["mask"] == mask
    assert got["b"]["ids"] == [1, 7, 8, 2]


def test_global_rank_is_a_permutation_independent_of_partitioning(spark):
    rows = [(f"id{i:03d}", (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "discourse_id string, n_tokens int")
    want = {d: i for i, (d, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    for parts in (1, 3, 8):
        got = global_rank(df.repartition(parts), ["n_tokens", "discourse_id"], num_partitions=parts + 2)
        assert {r["discourse_id"]: r["rank"] for r in got.collect()} == want


def test_salted_join_equals_plain_join(spark):
    # one hot key with most rows, a few cold keys, and a key with no lookup row
    big = spark.createDataFrame([(f"r{i}", "hot" if i % 10 else f"k{i % 7}") for i in range(500)] + [("x", "none")],
                                "rid string, key string")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(7)], "key string, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = big.join(small, "key", how)
        salted = salted_join(big, small, ["key"], how, rows_per_split=20, salt_by=["rid"])
        assert sorted(plain.collect()) == sorted(salted.select(*plain.columns).collect()), how


def test_audit_cases(spark):
    # hand-worked: three rows share text "x"; "x " differs by a trailing space
    df = spark.createDataFrame([
        ("1", "e", "x", "T0", "Adequate"), ("2", "e", "x", "T0", "Effective"),
        ("3", "e", "x", "T1", "Adequate"), ("4", "e", "x ", "T0", "Ineffective"),
        ("5", "e", None, "T1", "Adequate"), ("6", "e", None, "T1", "Effective")],
        "discourse_id string, essay_id string, discourse_text string, discourse_type string, "
        "discourse_effectiveness string")
    assert sorted(r[0] for r in audit.duplicate_rows(df, rows_per_split=1).collect()) == ["1", "2", "3", "5", "6"]
    assert [tuple(r) for r in audit.label_conflicts(df).collect()] == [("T0", "x", 2)]
    assert sorted(r[0] for r in audit.conflicting_rows(df, rows_per_split=1).collect()) == ["1", "2", "3"]


def test_unknown_label_fails(spark):
    from textfold.functions.labels import label_index
    ok = spark.createDataFrame([("Effective",)], "l string").select(label_index("l")).first()[0]
    assert ok == 2
    bad = spark.createDataFrame([("effective",)], "l string").select(label_index("l"))
    with pytest.raises(Exception, match="unknown effectiveness label"):
        bad.collect()


def test_hot_essay_split_gives_same_samples(spark):
    # Force every essay with more than 5 passages through the salted path.
    from conftest import data_dir
    from textfold.sources.tables import essays, train_passages
    d = data_dir("sf0.01")
    plain, _ = seq.prepare_samples(train_passages(spark, d), essays(spark, d), "train", True)
    salted, _ = seq.prepare_samples(train_passages(spark, d), essays(spark, d), "train", True, rows_per_split=5)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.count() == plain.count()


def test_hot_text_split_gives_same_audit(spark):
    # Force every text with more than 2 rows through the salted semi-join.
    from conftest import data_dir
    from textfold.sources.tables import train_passages
    df = train_passages(spark, data_dir("sf0.01"))
    for f in (audit.duplicate_rows, audit.conflicting_rows):
        a, b = f(df), f(df, rows_per_split=2)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("partitions, side", [(1, "right"), (3, "left"), (50, "right")])
def test_batches_follow_the_length_order(spark, partitions, side):
    rng = random.Random(3)
    # Most samples are equally long, so blocks of batches begin within one length.
    rows = [(f"id{i:04d}", rng.choice([5, 5, 5, 5, 2, 9, rng.randint(1, 30)]), i % 3) for i in range(1, 998)]
    framed = spark.createDataFrame([(i, [1] + [7] * min(n, 10) + [2], label, n) for i, n, label in rows],
                                   "discourse_id string, ids array<int>, label int, n_tokens int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.batch_id: r for r in seq.collate_batches(framed.repartition(4), 8, side=side).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows.sort(key=lambda r: (r[1], r[0]))
    assert len(got) == -(-len(rows) // 8)
    for k in range(len(got)):
        own = rows[8 * k:8 * k + 8]
        width = max(min(n, 10) + 2 for _, n, _ in own)
        pads = [[0] * (width - min(n, 10) - 2) for _, n, _ in own]
        ids = [[1] + [7] * min(n, 10) + [2] for _, n, _ in own]
        assert got[k].discourse_ids == [i for i, _, _ in own] and got[k].targets == [label for _, _, label in own]
        assert got[k].ids == [x + p if side == "right" else p + x for x, p in zip(ids, pads)]
        assert got[k].mask == [[1] * len(x) + p if side == "right" else p + [1] * len(x) for x, p in zip(ids, pads)]


def test_copies_of_a_row_travel_as_one(spark):
    schema = "discourse_id string, essay_id string, discourse_text string, discourse_type string, discourse_effectiveness string"
    rows = spark.createDataFrame([("1", "e", "x", "T", "Adequate"), ("2", "e", "x", "T", "Effective"), ("3", "e", "y", "T", "Adequate")], schema)
    many = rows.unionByName(rows.filter("discourse_id = '1'").crossJoin(spark.range(250_000)).drop("id"))
    for job in (audit.duplicate_rows, audit.conflicting_rows):
        assert {r[0]: r[1] for r in job(many).groupBy("discourse_id").count().collect()} == {"1": 250_001, "2": 1}
    assert [r.discourse_id for r in audit.top_duplicates(many, 4).collect()] == ["1"] * 4
    assert [r.discourse_id for r in audit.top_duplicates(rows, 4).collect()] == ["1", "2"]


def test_passages_of_one_essay_are_split_over_tasks(spark, shuffled_joins):
    # Made-up essay that many passages belong to.
    rows = spark.range(9000).selectExpr("cast(id as string) discourse_id", "'e' essay_id", "'some words' discourse_text",
                                        "'T' discourse_type", "'Adequate' discourse_effectiveness")
    essay = spark.createDataFrame([("e", "train", "one two three")], "essay_id string, split string, essay_text string")
    for samples in (seq.framed_samples(rows, essay)[0], seq.prepare_samples(rows, essay)[0], seq.attach_essay(rows, essay)[0]):
        per_task = [r[1] for r in samples.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 9000 and max(per_task) < 7000


def test_recurring_words_are_hashed_once(monkeypatch):
    hashed = []
    md5 = hashlib.md5
    monkeypatch.setattr(hashlib, "md5", lambda word: hashed.append(word) or md5(word))
    # Made-up texts; a no-break space is part of its word.
    texts = ["one two\tone", None, "", "two\r\n one x \x0b", " one "]
    got = text._tokenizer().func(pa.array([None if t is None else t.encode() for t in texts], pa.binary())).to_pylist()
    want = [None if t is None else [3 + int(md5(w.encode()).hexdigest()[:8], 16) % 497 for w in re.split("[ \t\r\n]+", t) if w]
            for t in texts]
    assert got == want and sorted(hashed) == sorted({b"one", b"two", "one x".encode(), b"\x0b"})


def test_no_text_is_tokenized_twice(spark, shuffled_joins):
    # Made-up passages, one without a text and one without an essay.
    schema = "discourse_id string, essay_id string, discourse_text string, discourse_type string, discourse_effectiveness string"
    rows = spark.createDataFrame([("1", "e", "x y", "T", "Adequate"), ("2", "e", None, "T", "Effective"),
                                  ("3", "none", "z", "T", "Adequate")], schema)
    essay = spark.createDataFrame([("e", "train", "one two three")], "essay_id string, split string, essay_text string")
    framed, quarantined = seq.framed_samples(rows, essay)
    # Once for the passages and once for the essays.
    assert framed._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 2
    stored = seq.framed_samples(seq.tokenized_passages(rows), essay)
    assert stored[0].collect() == framed.collect() and framed.count() == 1
    want = {("2", "null_text"), ("3", "missing_essay")}
    assert want == {(r[0], r[2]) for r in quarantined.collect()} == {(r[0], r[2]) for r in stored[1].collect()}
