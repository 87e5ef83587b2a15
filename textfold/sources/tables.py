"""Loading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PASSAGE_COLUMNS = ["discourse_id", "essay_id", "discourse_text", "discourse_type",
                   "discourse_effectiveness"]
TEST_PASSAGE_COLUMNS = PASSAGE_COLUMNS[:4]
CLASS_COLUMNS = ["Ineffective", "Adequate", "Effective"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def train_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "train_discourses").select(*PASSAGE_COLUMNS)


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "test_discourses").select(*TEST_PASSAGE_COLUMNS)


def essays(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "essays").select("essay_id", "split", "essay_text")
