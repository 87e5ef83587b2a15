"""Made-up rows with values that are easy to get wrong: null columns, NaN ties, many hot keys, lone line ends."""

import datetime as dt
import os
import sys
import tempfile

from textfold.operators import audit, scores
from textfold.operators.joins import salted_join
from textfold.plans import audit_cli, audit_jobs

PASSAGE = "discourse_id string, essay_id string, discourse_text string, discourse_type string, discourse_effectiveness string"


def test_a_column_of_nulls_is_described(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("b", None, 3)], "x string, y string, label int")
    got = {r.column_name: r for r in audit.describe_all(df).collect()}
    assert set(got) == {"x", "y", "label"}
    assert (got["x"].n_non_null, got["x"].n_unique, got["x"].top, got["x"].freq) == (3, 2, "a", 2)
    assert (got["y"].n_non_null, got["y"].n_unique, got["y"].top) == (0, 0, None)


def test_nan_loses_a_tie_in_time(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [("d", 0, float("nan"), 0.5, 0.5, at), ("d", 0, 0.2, 0.3, 0.5, at)]
    df = spark.createDataFrame(rows, "discourse_id string, fold int, Ineffective double, Adequate double, Effective double, scored_at timestamp")
    assert scores.latest_scores(df).first()["Ineffective"] == 0.2


def test_thousands_of_hot_keys_join_like_any(spark):
    big = spark.range(3000 * 4).selectExpr("id", "id % 3000 AS k")
    small = spark.range(2900).selectExpr("id AS k", "id * 2 AS twice")
    got = salted_join(big, small, ["k"], "left", rows_per_split=2)
    want = big.join(small, "k", "left").select("id", "k", "twice")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def _tables(spark, passages, essays):
    root = tempfile.mkdtemp(prefix="tf-odd-")
    train = spark.createDataFrame(passages, PASSAGE)
    train.write.parquet(f"{root}/train_discourses.parquet")
    train.drop("discourse_effectiveness").limit(0).write.parquet(f"{root}/test_discourses.parquet")
    spark.createDataFrame(essays, "essay_id string, split string, essay_text string").write.parquet(f"{root}/essays.parquet")
    return root


def test_clean_passages_keep_one_copy_and_lone_returns_are_no_lines(spark):
    twice, lost = ("1", "E", "text", "Reason", "Adequate"), ("2", "F", "text", "Reason", "Adequate")
    root = _tables(spark, [twice, twice, lost], [("E", "train", "a\r\rb"), ("G", "train", "a\r\n\r\nb")])
    found = audit_jobs.validate_discourses(spark, root, output=f"{root}/out").collect()
    assert {(r.discourse_id, r.reason) for r in found} == {("1", "repeated_row"), ("2", "missing_essay")}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/out/clean_train").collect()] == [twice]
    assert audit_jobs.essay_text_profile(spark, root).first()["n_blank_line"] == 1


def test_the_audit_command_runs_in_the_given_session(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tf-cli-")
    with open(os.path.join(root, "train.csv"), "w") as fh:
        fh.write("discourse_id,essay_id,discourse_text,discourse_type,discourse_effectiveness\n1,E,one,Reason,Adequate\n2,E,one,Reason,Effective\n")
    monkeypatch.setattr(sys, "argv", ["audit", "--input", f"{root}/train.csv", "--output", f"{root}/out"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    audit_cli.main()
    assert os.listdir(f"{root}/out") and spark.conf.get("spark.sql.shuffle.partitions") == before
