"""Passages are found in their essays as a plain search finds them."""

import re

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from textfold.operators.positions import passage_positions
from textfold.plans import sample_jobs
from textfold.sources.tables import table

WHITE = re.compile("[ \t\r\n]+")
PASSAGES = "discourse_id string, essay_id string, discourse_text string, discourse_type string"


def plain_position(kind, text, essay, max_len=1024):
    words = [w for w in WHITE.split(text) if w]
    if not words:
        return 0, None, None, None
    sought = re.compile("[ \t\r\n]+".join(map(re.escape, words)))
    found = [m.start() for m in re.finditer(f"(?={sought.pattern})", essay)]
    if not found:
        return 0, None, None, None
    end = sought.match(essay, found[0]).end()
    first = [w for w in WHITE.split(f"{kind} {text}") if w]
    touched = [w for w in WHITE.split(essay[:end]) if w]
    return len(found), found[0], end, len(first) + len(touched) <= max_len - 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_passages(spark, scale):
    d = data_dir(scale)
    essays = {r.essay_id: r.essay_text for r in table(spark, d, "essays").filter("split = 'train'").collect()}
    rows = table(spark, d, "train_discourses").distinct().collect()
    want = sorted((r.discourse_id, r.essay_id, *plain_position(r.discourse_type or "", r.discourse_text, essays[r.essay_id]))
                  for r in rows if r.discourse_text is not None and r.essay_id in essays)
    found = sorted(map(tuple, sample_jobs.passage_positions(spark, d).collect()), key=str)
    assert found == sorted(want, key=str) and any(r[2] for r in want)


def test_awkward_passages(spark):
    # Made-up texts: overlaps, runs of white space, signs with a meaning in patterns, letters beyond 16 bits.
    essay = " \t🙂 aXaXa  a.b\\E(c\r\n\r\nd e 🙂🙂 end\n"
    texts = ["aXa", " aXaXa\na.b\\E(c ", "a.b", "a_b", "d e", "d e", "🙂", "🙂🙂 end", "", " \n", "end", "END", "\\E", "c d", "Xa  a"]
    rows = [(str(i), "e", t, "T") for i, t in enumerate(texts)] + [("x", "none", "end", "T"), ("y", "e", None, "T"), ("0", "e", "aXa", "T")]
    found = passage_positions(spark.createDataFrame(rows, PASSAGES), spark.createDataFrame(
        [("e", "train", essay), ("e", "test", "end")], "essay_id string, split string, essay_text string"), max_len=9, rows_per_split=2)
    got = {r.discourse_id: (r.n_matches, r.start_char, r.end_char, r.in_view) for r in found.collect()}
    assert got == {str(i): plain_position("T", t, essay, 9) for i, t in enumerate(texts)}
    assert found.count() == len(texts)


def test_many_passages_of_one_long_essay(spark, shuffled_joins):
    # Made-up essay of 6,000 words with many passages: they are split over tasks, and each finds its place.
    essay = " \n".join(f"w{i}." for i in range(6000))
    rows = spark.range(5000).selectExpr("cast(id as string) discourse_id", "'e' essay_id", "concat('w', id, '. w', id + 1, '.') discourse_text",
                                        "'T' discourse_type")
    found = passage_positions(rows, spark.createDataFrame([("e", "train", essay)], "essay_id string, split string, essay_text string"))
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in per_task) == 5000 and len(per_task) > 1
    got = {r.discourse_id: (r.n_matches, r.start_char, r.end_char, r.in_view) for r in found.collect()}
    assert all(got[str(i)] == plain_position("T", f"w{i}. w{i + 1}.", essay) for i in range(0, 5000, 97))
