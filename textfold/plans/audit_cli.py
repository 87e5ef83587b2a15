"""Entry point: the label audit of a labelled passages CSV, written as tables.

    python -m textfold.plans.audit_cli --input train.csv --output audit/

Writes ``column_info``, ``describe``, ``type_counts``, ``duplicate_rows``,
``label_conflicts``, ``conflicting_rows`` and the per-type ``label_audit`` as
Parquet folders under ``--output``. An effectiveness label other than the three
class names fails the job before anything is written.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from textfold.operators import audit
from textfold.session import materialize
from textfold.sources import files


def audit_tables(passages: DataFrame) -> dict[str, DataFrame]:
    """Every table of the label audit, from passages read as text."""
    labelled = materialize(audit.with_label(passages))
    return {
        "column_info": audit.column_info(labelled),
        "describe": audit.describe_all(labelled),
        "type_counts": audit.value_counts(passages, "discourse_type"),
        "duplicate_rows": audit.duplicate_rows(passages),
        "label_conflicts": audit.label_conflicts(passages),
        "conflicting_rows": audit.conflicting_rows(passages),
        "label_audit": audit.label_audit(passages),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Label audit of a labelled passages CSV")
    parser.add_argument("--input", required=True, help="labelled passages CSV (file or folder)")
    parser.add_argument("--output", required=True, help="folder for the audit tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    for name, df in audit_tables(files.read_discourses(spark, args.input)).items():
        df.write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/{name}")


if __name__ == "__main__":
    main()
