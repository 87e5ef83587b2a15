"""Jobs over the per-fold test scores and the submission template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.operators import scores as sc
from textfold.operators.models import workspace
from textfold.operators.positions import passage_positions
from textfold.session import materialize
from textfold.sources import files
from textfold.sources.tables import essays, table, test_passages, train_passages

CLASSES = sc.CLASSES


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "fold_scores")


def template(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "submission_template")


def merge_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of latest usable scores per (passage, fold) after all rows arrived."""
    return sc.latest_scores(fold_scores(spark, data_dir))


def build_submission(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    """One fold's latest usable probabilities lined up with the template by id."""
    kept = sc.latest_scores(fold_scores(spark, data_dir).filter(F.col("fold") == F.lit(fold)))
    return sc.match_template(kept, template(spark, data_dir))


def average_fold_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The five fold models' latest usable probabilities averaged per template id.

    With ``output`` the averaged table is also written there as CSV with a header.
    """
    avg = sc.average_folds(sc.latest_scores(fold_scores(spark, data_dir)))
    result = template(spark, data_dir).select("discourse_id").join(avg, "discourse_id")
    if output:
        files.write_csv(result, output)
    return result


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold scores combined by averaging log-probabilities and applying softmax once."""
    return sc.geometric_ensemble(sc.latest_scores(fold_scores(spark, data_dir)))


def validate_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: row, id, null, range and sum problems, and ids missing from or extra to the template."""
    return sc.validate_fold_scores(fold_scores(spark, data_dir), template(spark, data_dir))


def write_fold_predictions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each fold's latest usable scores written to its own ``preds_<fold>`` folder, read back."""
    out = root or workspace(spark, "predictions")
    return write_folds_of(sc.latest_scores(fold_scores(spark, data_dir)), out)


def write_folds_of(kept: DataFrame, root: str) -> DataFrame:
    """Write each fold's kept scores to ``<root>/preds_<fold>`` and read all folders back.

    Each fold is its own write, so rewriting one fold replaces only its folder.
    """
    kept = kept.persist()
    folds = [r[0] for r in kept.select("fold").distinct().orderBy("fold").collect()]
    for f in folds:
        files.write_predictions(kept.filter(F.col("fold") == F.lit(f)), root, f)
    kept.unpersist()
    return read_fold_predictions(kept.sparkSession, root)


def read_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All ``preds_<fold>`` folders under ``root``: ``discourse_id, fold`` and the class columns."""
    df = files.read_csv_text(spark, f"{root.rstrip('/')}/preds_*", ["discourse_id", *CLASSES])
    fold = F.regexp_extract(F.col("file"), r"/preds_(\d+)/", 1).cast("int")
    return df.select("discourse_id", fold.alias("fold"), *(F.col(c).cast("double").alias(c) for c in CLASSES))


def essay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test essay: its passages in reading order, where each stands, and how the fold models together rate it."""
    found = passage_positions(test_passages(spark, data_dir), essays(spark, data_dir), "test")
    means = sc.average_folds(sc.latest_scores(fold_scores(spark, data_dir)))
    rated = found.join(means.select("discourse_id", sc.rating([F.col(c) for c in CLASSES]).alias("rating")), "discourse_id", "left")
    # Passages without a match come last; the rest of the struct breaks ties.
    entry = F.struct(F.col("start_char").isNull(), "start_char", "discourse_id", "discourse_type", "discourse_text", "end_char", "rating")
    lists = rated.groupBy("essay_id").agg(F.sort_array(F.collect_list(entry)).alias("p"))
    return lists.select("essay_id", *(F.col(f"p.{c}").alias(f"{c}s") for c in (
        "discourse_id", "discourse_type", "start_char", "end_char", "rating")))


def essays_to_label_next(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Unlabelled test essays by how far the fold models disagree on their passages.

    The list is also written to ``output`` as a CSV with the largest disagreement first, by default
    in a new folder in the session's checkpoint folder.
    """
    passages = test_passages(spark, data_dir).dropDuplicates().filter(F.col("discourse_text").isNotNull())
    scored = passages.join(sc.disagreement(sc.latest_scores(fold_scores(spark, data_dir))), "discourse_id", "left")
    mean = F.avg("disagreement")
    per_essay = scored.groupBy("essay_id").agg(
        F.count(F.lit(1)).alias("n_passages"), F.count("disagreement").alias("n_scored"),
        F.when(mean < 1e-9, 0.0).otherwise(mean).alias("disagreement")).filter("n_scored > 0")
    filed = essays(spark, data_dir).filter("split = 'test'").select("essay_id").distinct()
    found = materialize(per_essay.join(filed, "essay_id").join(train_passages(spark, data_dir).select("essay_id").distinct(), "essay_id", "left_anti"))
    files.write_csv(found.orderBy(F.desc("disagreement"), "essay_id"), output or f"{workspace(spark, 'label_next')}/essays")
    return found
