"""Readers and writers keep every character; made-up awkward rows round-trip."""

import os
import tempfile

import pytest

from textfold.sources import files
from textfold.sources.tables import PASSAGE_COLUMNS


def test_passages_round_trip(spark):
    # Made-up rows with the characters CSV handling tends to break.
    rows = [("000000000123", "1E7013131796", ' a, "quoted"\n\nline\\ ', "Reason", "Adequate"),
            ("00000000abcd", "636755267395", "NA", "Stance", "Effective"),
            ("0000000000ef", "0000000000AB", None, "Support", "Ineffective"),
            ("0000000000f0", "0000000000AB", "", "Support", "Ineffective"),
            ("0000000000f1", "0000000000AB", "no break space ", "Support", "Ineffective")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PASSAGE_COLUMNS))
    out = os.path.join(tempfile.mkdtemp(prefix="tf-csv-"), "folds")
    files.write_folds(df.selectExpr("*", "1 AS kfold"), out)
    back = files.read_folds(spark, out)
    assert sorted(back.drop("kfold").collect(), key=str) == sorted(df.collect(), key=str)
    files.write_folds(df.selectExpr("*", "2 AS kfold"), out)
    assert {r[0] for r in files.read_folds(spark, out).select("kfold").distinct().collect()} == {2}


def test_essay_files(spark):
    root = tempfile.mkdtemp(prefix="tf-essays-")
    os.makedirs(os.path.join(root, "train"))
    os.makedirs(os.path.join(root, "test"))
    texts = {("1E7013131796", "train"): "one\r\ntwo\rthree \t\n", ("000000000012", "train"): "",
             ("AB", "test"): "quote \" and nbsp"}
    for (essay_id, split), text in texts.items():
        with open(os.path.join(root, split, f"{essay_id}.txt"), "w", newline="", encoding="utf-8") as fh:
            fh.write(text)
    got = {(r[0], r[1]): r[2] for r in files.read_essays(spark, root).collect()}
    assert got == {("1E7013131796", "train"): "one\ntwo\nthree \t\n", ("000000000012", "train"): "",
                   ("AB", "test"): "quote \" and nbsp"}


def test_submission_reads_doubles_by_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tf-sub-"), "s.csv")
    with open(path, "w") as fh:
        fh.write("Effective,discourse_id,Adequate,Ineffective\n1.0,00ab,6.0,3.0\n")
    r = files.read_submission(spark, path).first()
    assert (r["discourse_id"], r["Ineffective"], r["Adequate"], r["Effective"]) == ("00ab", 3.0, 6.0, 1.0)


def test_each_file_binds_its_own_header(spark):
    root = tempfile.mkdtemp(prefix="tf-two-")
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("discourse_id,essay_id,discourse_text,discourse_type,discourse_effectiveness\n1,E,one,Reason,Adequate\n")
    with open(os.path.join(root, "b.csv"), "w") as fh:
        fh.write("discourse_effectiveness,discourse_text,discourse_id,discourse_type,essay_id\nEffective,\"two\nlines\",2,Stance,F\n")
    got = sorted(tuple(r) for r in files.read_discourses(spark, root).collect())
    assert got == [("1", "E", "one", "Reason", "Adequate"), ("2", "F", "two\nlines", "Stance", "Effective")]


def test_empty_files_and_lacking_columns(spark):
    root = tempfile.mkdtemp(prefix="tf-odd-")
    for name, text in (("a b.csv", "x,id\n1,2\n"), ("empty.csv", ""), ("header.csv", "id\n")):
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    assert [r["id"] for r in files.read_csv_text(spark, root, ["id"]).collect()] == ["2"]
    assert files.read_csv_text(spark, os.path.join(root, "empty.csv"), ["id"]).count() == 0
    with pytest.raises(ValueError, match="header.csv lacks"):
        files.read_csv_text(spark, root, ["id", "x"])


def test_each_csv_file_is_parsed_once(spark, tmp_path):
    (tmp_path / "p.csv").write_text("discourse_id,Ineffective,Adequate,Effective\na,1,2,3\n")
    plan = files.read_submission(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Exchange" not in plan


def test_essay_files_are_listed_by_tasks(spark, tmp_path):
    # Made-up names with signs that mean something in addresses.
    names = ["a b", "c+d", "e%20f", "1E70", "\u00e9"]
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        for name in names:
            (tmp_path / split / f"{name}.txt").write_text(name)
    (tmp_path / "train" / "notes.md").write_text("no essay")
    found = files.read_essays(spark, str(tmp_path))
    assert not found.inputFiles()  # the driver knows of no file
    assert sorted(map(tuple, found.collect())) == sorted((n, s, n) for n in names for s in ("train", "test"))
