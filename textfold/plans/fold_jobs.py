"""Fold assignment jobs: grouped folds, stratified folds and their reports."""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.functions.text import portable_hash, seeded_hash
from textfold.operators import audit, folds
from textfold.operators.ranking import global_rank
from textfold.operators.models import workspace
from textfold.operators.rows import distinct_by_id
from textfold.session import materialize
from textfold.sources import files
from textfold.sources.tables import PASSAGE_COLUMNS, test_passages, train_passages

K = 5
SEED = 42
CLASS_COUNTS = [("Ineffective", "n_ineffective"), ("Adequate", "n_adequate"), ("Effective", "n_effective")]


def training_folds(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct labelled passages with the grouped folds training uses; of their columns only the named ones."""
    # Written once: the essays' sizes, the hot essays and the result all read it.
    rows = materialize(distinct_by_id(train_passages(spark, data_dir)).select("discourse_id", "essay_id", *columns))
    return folds.group_kfold(rows, K)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, repeatable order of the distinct passage ids."""
    ids = train_passages(spark, data_dir).select("discourse_id").distinct()
    ranked = global_rank(ids.withColumn("_h", seeded_hash("discourse_id", SEED)),
                         ["_h", "discourse_id"], "shuffled_pos")
    return ranked.select("discourse_id", "shuffled_pos")


def essay_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many essays have each number of distinct passages."""
    hist = folds.size_histogram(train_passages(spark, data_dir).dropDuplicates())
    return hist.select(F.col("group_size").cast("bigint"), F.col("n_essays").cast("bigint"))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every essay wholly in one of five folds with the greedy rule's fold loads."""
    return training_folds(spark, data_dir).select("discourse_id", "essay_id", "kfold")


def fold_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels per stand-in hash fold, to check class balance across folds."""
    rows = folds.hash_folds(train_passages(spark, data_dir).dropDuplicates(), K)
    return (rows.filter(F.col("discourse_effectiveness").isNotNull())
            .groupBy("kfold", "discourse_effectiveness").agg(F.count(F.lit(1)).alias("n")))


def split_fold(spark: SparkSession, data_dir: str, fold: int = 2) -> DataFrame:
    """Which side of fold ``fold`` each passage falls on, with stand-in hash folds."""
    rows = folds.hash_folds(train_passages(spark, data_dir).dropDuplicates(), K)
    return rows.select("discourse_id", "kfold", F.when(F.col("kfold") == F.lit(fold), F.lit("valid"))
                       .otherwise(F.lit("train")).alias("side"))


def step_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and optimiser steps per held-out fold."""
    return folds.step_budget_of_sizes(folds.fold_sizes(distinct_by_id(train_passages(spark, data_dir)), K))


def fold_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, essays and label counts per training fold."""
    folded = training_folds(spark, data_dir, "discourse_effectiveness")
    label = F.col("discourse_effectiveness")
    return folded.groupBy("kfold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("essay_id").alias("n_essays"),
        *(F.count_if(label == F.lit(name)).alias(alias) for name, alias in CLASS_COUNTS))


def stratified_folds(rows: DataFrame) -> DataFrame:
    """Distinct passages (null texts and missing essays kept) with stratified grouped folds."""
    return folds.stratified_group_kfold(materialize(distinct_by_id(rows)), K, SEED)


def stratified_group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds that keep essays whole and spread every type-and-label stratum."""
    return stratified_folds(train_passages(spark, data_dir)).select("discourse_id", "essay_id", "kfold")


def stratified_group_kfold_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same folds for passages whose ids may repeat: every distinct row counts on its own."""
    rows = materialize(train_passages(spark, data_dir).dropDuplicates())
    return folds.stratified_group_kfold(rows, K, SEED).select("discourse_id", "essay_id", "kfold")


def extend_folds(spark: SparkSession, data_dir: str, folded: DataFrame | None = None) -> DataFrame:
    """Let newly labelled essays join existing folds, so that saved fold models stay honest.

    ``folded`` is the existing folded table (``essay_id, kfold`` and one row per passage).
    Without it, about a tenth of the essays, chosen by hash, count as new, and the others
    are in the hash fold of their id.
    """
    rows = train_passages(spark, data_dir).dropDuplicates().select("discourse_id", "essay_id")
    if folded is None:
        is_new = F.pmod(portable_hash(F.concat(F.lit("new:"), "essay_id")), F.lit(10)) == 0
        folded, rows = folds.hash_folds(rows.filter(~is_new), K), rows.filter(is_new)
    added = folds.extend_folds(folded, rows, K, seed=SEED)
    columns = ["discourse_id", "essay_id", "is_new", "kfold"]
    return (folded.withColumn("is_new", F.lit(False)).select(*columns)
            .unionByName(added.withColumn("is_new", F.lit(True)).select(*columns)))


def repeated_text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out and test passages repeat a text the model was trained on (hash folds)."""
    folded = folds.hash_folds(train_passages(spark, data_dir).dropDuplicates(), K)
    return audit.repeated_text_leakage(folded, test_passages(spark, data_dir).dropDuplicates())


def create_folds_file(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The folded passages file: every distinct passage with a stratified fold.

    With ``output`` the table is also written there as CSV with a header.
    """
    folded = stratified_folds(train_passages(spark, data_dir)).select(*PASSAGE_COLUMNS, "kfold")
    if output:
        files.write_folds(folded, output)
    return folded


def write_folds_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the folded passages as CSV (header, no index, nothing trimmed) and read them back.

    A rerun replaces the earlier file. Without ``output`` a fresh folder under the
    checkpoint folder is used.
    """
    path = output or os.path.join(workspace(spark, "folds"), "train_folds")
    folded = materialize(create_folds_file(spark, data_dir))
    files.write_folds(folded, path)
    return files.read_folds(spark, path)


def main(argv: list[str] | None = None) -> None:
    """Entry point: read a passages CSV, assign stratified folds, write the folded CSV."""
    parser = argparse.ArgumentParser(description="Assign stratified grouped folds to passages")
    parser.add_argument("--input", required=True, help="labelled passages CSV (file or folder)")
    parser.add_argument("--output", required=True, help="folder for the folded CSV")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    folded = stratified_folds(files.read_discourses(spark, args.input)).select(*PASSAGE_COLUMNS, "kfold")
    files.write_folds(folded, args.output)


if __name__ == "__main__":
    main()
