"""Jobs that leave passages out write them down: with what is returned, they make up the distinct input."""

import os

import pytest
from conftest import data_dir

from textfold.operators import sequences as seq
from textfold.plans import model_jobs, sample_jobs
from textfold.sources import tables


def batch_ids(found):
    return [i for row in found.select("discourse_ids").collect() for i in row[0]]


def row_ids(found):
    return [row[0] for row in found.select("discourse_id").collect()]


JOBS = {
    "attach_essay": (sample_jobs.attach_essay, tables.train_passages, row_ids),
    "prepare_training_samples": (sample_jobs.prepare_training_samples, tables.train_passages, row_ids),
    "tokenize_pairs": (sample_jobs.tokenize_pairs, tables.test_passages, row_ids),
    "build_padded_batches": (sample_jobs.build_padded_batches, tables.test_passages, batch_ids),
    "predict_proba": (model_jobs.predict_proba, tables.test_passages, row_ids),
}


@pytest.mark.parametrize("name", JOBS)
def test_returned_and_quarantined_rows_are_the_distinct_input(spark, tmp_path, name):
    job, read, ids = JOBS[name]
    d, folder = data_dir("sf0.01"), str(tmp_path)
    returned = ids(job(spark, d, quarantine=folder))
    aside = spark.read.parquet(os.path.join(folder, "passages"))
    passages = read(spark, d)
    assert sorted(returned + row_ids(aside)) == sorted(row_ids(passages.distinct()))
    # The rows are whole, so they can be mended and run again.
    assert aside.count() > 0 and aside.select(*passages.columns).exceptAll(passages.distinct()).count() == 0


def test_reasons_on_made_up_passages(spark):
    essay_table = spark.createDataFrame([("e1", "train", "text"), ("e2", "test", "text"), ("hot", "train", "text")],
                                        "essay_id string, split string, essay_text string")
    rows = [("a", "e1", "x"), ("a", "e1", "x"), ("b", "e1", None), ("c", "e2", "x"), ("d", "none", None), ("e", None, "x"), ("f", "e1", "")]
    rows += [(f"h{i}", "hot", "x") for i in range(50)]
    passages = spark.createDataFrame([(*r, "T") for r in rows], "discourse_id string, essay_id string, discourse_text string, discourse_type string")
    for need_text, extra in ((True, {"b": "null_text", "d": "null_text"}), (False, {"d": "missing_essay"})):
        usable, aside = seq.check_passages(passages, essay_table, "train", need_text, rows_per_split=7)
        want = {"c": "missing_essay", "e": "missing_essay"} | extra
        assert {r.discourse_id: r.reason for r in aside.collect()} == want
        assert sorted(row_ids(usable)) == sorted({r[0] for r in rows} - set(want))


def test_one_id_with_two_rows_is_refused(spark):
    essay_table = spark.createDataFrame([("e", "train", "text")], "essay_id string, split string, essay_text string")
    passages = spark.createDataFrame([("a", "e", "x"), ("a", "e", "y")], "discourse_id string, essay_id string, discourse_text string")
    with pytest.raises(Exception, match="different rows share the id"):
        seq.check_passages(passages, essay_table)
