"""Jobs over the validation-loss log of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textfold.operators import checkpoints as ck
from textfold.sources.tables import table


def eval_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "eval_log")


def select_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early stopping per run: best step, best loss and where training stopped."""
    return ck.select_checkpoint(eval_log(spark, data_dir))


def best_run_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out fold, the run whose kept checkpoint has the lowest loss."""
    return ck.best_run_per_fold(select_checkpoint(spark, data_dir))


def eval_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: evaluations, repeats, broken losses, lowest loss and time span."""
    return ck.log_summary(eval_log(spark, data_dir))


def loss_curve_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean and minimum validation loss per fold and step across runs."""
    return ck.loss_curve(eval_log(spark, data_dir))
