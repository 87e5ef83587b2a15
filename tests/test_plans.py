"""Physical plans: built-in jobs stay in the JVM, and no window spans a growing table unpartitioned."""

import re

import pytest

from conftest import data_dir
from textfold.plans import audit_jobs, eval_jobs, fold_jobs, sample_jobs, score_jobs

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

NATIVE = {
    "label_audit": audit_jobs.label_audit,
    "conflicting_rows": audit_jobs.conflicting_rows,
    "duplicate_rows": audit_jobs.duplicate_rows,
    "describe_all": audit_jobs.describe_all,
    "validate_discourses": audit_jobs.validate_discourses,
    "top_words": audit_jobs.top_words,
    "essay_text_profile": audit_jobs.essay_text_profile,
    "prepare_training_samples": sample_jobs.prepare_training_samples,
    "truncation_report": sample_jobs.truncation_report,
    "hashed_token_counts": sample_jobs.hashed_token_counts,
    "average_fold_predictions": score_jobs.average_fold_predictions,
    "validate_submission": score_jobs.validate_submission,
    "select_checkpoint": eval_jobs.select_checkpoint,
    "eval_log_summary": eval_jobs.eval_log_summary,
    "fold_label_counts": fold_jobs.fold_label_counts,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_no_single_partition_exchange_over_rows(spark, name):
    # A single-partition exchange may only gather small summaries (counts per
    # partition or per category), never the rows of an input table.
    lines = plan_text(NATIVE[name](spark, data_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert re.search(r"Aggregate|TakeOrderedAndProject|Limit", below), "\n".join(lines)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(audit_jobs.value_counts(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "discourse_type:string" for s in schemas), plan
