"""Classifier jobs: train, cross-validate with early stopping, and score test passages.

Features are mean-pooled frozen token vectors of the framed (type + text, essay)
pair, or hashed token counts of type + text. They are computed once and
materialised in the checkpoint folder, so every fold reuses them.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.operators import folds, models
from textfold.operators import sequences as seq
from textfold.operators.checkpoints import DELTA, PATIENCE
from textfold.operators.rows import distinct_by_id
from textfold.operators.scores import average_folds
from textfold.plans.sample_jobs import bag_of_tokens, unlabelled_bag_of_tokens, usable_passages
from textfold.plans.score_jobs import read_fold_predictions
from textfold.plans.vector_jobs import sample_features, stored_passages
from textfold.session import materialize
from textfold.sources import files
from textfold.sources.tables import essays, table, test_passages, train_passages

K = 5
PROBS = models.PROBS
CLASS_COLUMNS = ["Ineffective", "Adequate", "Effective"]
# Held-out evaluations happen every EVAL_EVERY solver iterations.
EVAL_EVERY = 10
MAX_ITER = 100
# Samples up to which one task reads all, and most samples of a task.
LEAST_PER_TASK, MOST_PER_TASK = 10_000, 500_000


def labelled_features(passages: DataFrame, essay_table: DataFrame, vectors: DataFrame,
                      checked: bool = False) -> DataFrame:
    """``discourse_id, label, features`` for every usable labelled passage; ``checked`` ones are distinct already."""
    stored, matrix = stored_passages(passages, vectors, checked)
    return sample_features(stored, essay_table, vectors, matrix=matrix)[0]


def unlabelled_features(passages: DataFrame, essay_table: DataFrame, vectors: DataFrame,
                        checked: bool = False) -> tuple[DataFrame, DataFrame]:
    """Features of every usable test passage, and the quarantined passages.

    ``checked`` passages come from ``usable_passages``, which has quarantined the others.
    """
    stored, matrix = stored_passages(passages, vectors, checked)
    return sample_features(stored, essay_table, vectors, False, matrix=matrix)


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_features(train_passages(spark, data_dir), essays(spark, data_dir),
                             table(spark, data_dir, "token_vectors"))


def train_and_save(feats: DataFrame, path: str) -> PipelineModel:
    """Fit a classifier on ``dense_features`` and save it."""
    model = models.fit(feats, MAX_ITER)
    model.write().overwrite().save(path)
    return model


def train_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the softmax classifier on all labelled passages, save it and score the training rows."""
    path = model_path or os.path.join(models.workspace(spark, "classifier"), "model")
    # Stored as vectors, as the solver and the scoring read them again.
    feats = materialize(models.dense_features(_train_features(spark, data_dir)).drop("features"))
    model = train_and_save(feats, path)
    return models.probabilities(model, feats, ("discourse_id", "label"))


def predict_proba(spark: SparkSession, data_dir: str, model_path: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """Load a saved classifier and score every usable test passage's pooled features.

    Without ``model_path`` a classifier is first trained and saved by
    ``train_classifier``, then loaded back from disk. Passages without a text or an essay are
    written to ``quarantine``, see ``sample_jobs.usable_passages``.
    """
    if model_path is None:
        model_path = os.path.join(models.workspace(spark, "classifier"), "model")
        train_classifier(spark, data_dir, model_path)
    model = PipelineModel.load(model_path)
    essay_table = essays(spark, data_dir)
    usable = usable_passages(test_passages(spark, data_dir), essay_table, "test", quarantine)
    feats, _ = unlabelled_features(usable, essay_table, table(spark, data_dir, "token_vectors"), checked=True)
    return models.probabilities(model, models.dense_features(feats), ("discourse_id",))


def even_tasks(samples: int, cores: int) -> int:
    """Into how many tasks samples are dealt that many passes read: few for few samples, else whole rounds of all cores."""
    if samples < cores * LEAST_PER_TASK:
        return max(1, samples // LEAST_PER_TASK)
    return cores * -(-samples // (cores * MOST_PER_TASK))


def _folded_features(spark: SparkSession, passages: DataFrame, essay_table: DataFrame,
                     vectors: DataFrame) -> DataFrame:
    """Features with their fold, dealt evenly over the cores and sorted by fold, as every fit reads some folds only."""
    stored, matrix = stored_passages(passages, vectors)
    feats = sample_features(folds.group_kfold(stored, K), essay_table, vectors, carry=["kfold"], matrix=matrix)[0]
    tasks = even_tasks(passages.count(), spark.sparkContext.defaultParallelism)
    return materialize(feats.repartition(tasks, "discourse_id").sortWithinPartitions("kfold"))


def out_of_fold(folded: DataFrame, k: int = K) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Score every sample with the model trained without its fold; per-fold log loss beside."""
    parts, losses = [], []
    data = models.dense_features(folded).drop("features").persist()
    for f in range(k):
        model = models.fit(data.filter(F.col("kfold").isin([g for g in range(k) if g != f])), MAX_ITER)
        scored = models.probabilities(model, data.filter(F.col("kfold") == f),
                                      ("discourse_id", "kfold", "label"))
        scored = materialize(scored)
        losses.append((f, models.mean_log_loss(scored)))
        parts.append(scored)
    data.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, losses


def _scored_out_of_fold(spark: SparkSession, data_dir: str, output: str | None) -> DataFrame:
    folded = _folded_features(spark, train_passages(spark, data_dir), essays(spark, data_dir),
                              table(spark, data_dir, "token_vectors"))
    rows, losses = out_of_fold(folded)
    if output:
        sizes = rows.groupBy(F.col("kfold").alias("fold")).agg(F.count(F.lit(1)).alias("n_samples"))
        found = spark.createDataFrame(losses, "fold int, log_loss double")
        files.add_to_report(sizes.join(found, "fold"), output, "fold_losses", uuid.uuid4().hex)
    return rows


def out_of_fold_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each labelled sample scored by the classifier trained without its fold.

    With ``output`` each fold's sample count and log loss are added to ``<output>/fold_losses``.
    """
    return _scored_out_of_fold(spark, data_dir, output)


def out_of_fold_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per passage type and true label: what the held-out models predict, and their mean loss.

    ``output`` as in ``out_of_fold_predictions``.
    """
    scored = _scored_out_of_fold(spark, data_dir, output)
    named = distinct_by_id(train_passages(spark, data_dir)).select(
        "discourse_id", "discourse_type", "discourse_effectiveness")
    probs = F.array(*PROBS)
    predicted = F.array_position(probs, F.array_max(probs)) - 1
    return (scored.join(named, "discourse_id").groupBy("discourse_type", "discourse_effectiveness").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *(F.count_if(predicted == i).alias(f"pred_{c.lower()}") for i, c in enumerate(CLASS_COLUMNS)),
        F.avg(models.sample_loss("label")).alias("mean_loss")))


def hashed_bow_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A softmax classifier on hashed token counts of type + text, applied to test passages."""
    train_rows = seq.passage_rows(train_passages(spark, data_dir), True).filter(
        F.col("discourse_text").isNotNull())
    train = models.token_count_features(materialize(bag_of_tokens(train_rows)))
    model = models.fit(train, MAX_ITER)
    path = model_path or os.path.join(models.workspace(spark, "bow"), "model")
    model.write().overwrite().save(path)
    test = models.token_count_features(unlabelled_bag_of_tokens(spark, data_dir).drop("label"))
    return models.probabilities(model, test, ("discourse_id",))


HISTORY_SCHEMA = "run_id string, fold int, step long, valid_loss double, model string"


def saved_model(spark: SparkSession, output: str, fold: int) -> str | None:
    """Path of the fold's finished model under ``output``, or None.

    A model counts only once the loss history names it, and the history is written last, as one
    file. What a stopped run left half-written is therefore never loaded.
    """
    path = os.path.join(output, "history")
    if not _exists(spark, path):
        return None
    found = (spark.read.schema(HISTORY_SCHEMA).parquet(path).filter(F.col("fold") == F.lit(fold))
             .agg(F.min("model")).first()[0])
    return found and os.path.join(output, found)


def cross_validate(spark: SparkSession, passages: DataFrame, essay_table: DataFrame, vectors: DataFrame,
                   output: str, k: int = K, eval_every: int = EVAL_EVERY,
                   max_iter: int = MAX_ITER) -> DataFrame:
    """Per held-out fold: fit on the other folds with early stopping, save, report log loss.

    The held-out fold has no part in its model: the number of solver iterations is chosen on the
    next fold with a model of the remaining ones, then the model is fitted on all but the
    held-out fold. Models and the table ``history`` of those validation losses go to ``output``. A
    rerun fits only folds without a finished model. The tables ``fold_losses`` and ``left_out``
    there receive the result and the passages without a text or an essay.
    """
    run_id = uuid.uuid4().hex
    files.add_to_report(seq.left_out(passages, essay_table, "train"), output, "left_out", run_id)
    folded = _folded_features(spark, passages, essay_table, vectors)
    # Every fit and evaluation reads the samples again, so they are kept as vectors near the tasks.
    data = models.dense_features(folded).select("kfold", "label", "fv", "label_idx").persist()
    results = []
    for f in range(k):
        # Folds are named, not excluded: Spark then passes over cached batches that hold none of them.
        others = [g for g in range(k) if g != f]
        train, valid = data.filter(F.col("kfold").isin(others)), data.filter(F.col("kfold") == f)
        path = saved_model(spark, output, f)
        if path is None:
            inner = (f + 1) % k
            tried = models.fit_early_stopping(data.filter(F.col("kfold").isin([g for g in others if g != inner])),
                                              data.filter(F.col("kfold") == inner), eval_every, max_iter, PATIENCE, DELTA)
            name = f"model_f{f}-{run_id}"
            path = os.path.join(output, name)
            models.fit_in_steps(train, tried.best_step or max_iter, eval_every).write().save(path)
            history = spark.createDataFrame([(run_id, f, step, loss, name) for step, loss in tried.history],
                                            HISTORY_SCHEMA)
            history.coalesce(1).write.mode("append").parquet(os.path.join(output, "history"))
        loss = models.mean_log_loss(models.probabilities(PipelineModel.load(path), valid, ("label",)))
        results.append((f, train.count(), valid.count(), loss))
    data.unpersist()
    found = spark.createDataFrame(results, "fold int, n_train long, n_valid long, valid_log_loss double")
    files.add_to_report(found, output, "fold_losses", run_id)
    return found


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def cross_validated_training(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold training with early stopping over the labelled passages; held-out loss per fold."""
    out = output or models.workspace(spark, "cv")
    return cross_validate(spark, train_passages(spark, data_dir), essays(spark, data_dir),
                          table(spark, data_dir, "token_vectors"), out)


def predict_fold(spark: SparkSession, passages: DataFrame, essay_table: DataFrame, template: DataFrame,
                 vectors: DataFrame, models_dir: str, output: str | None, fold: int
                 ) -> tuple[DataFrame, DataFrame]:
    """Score test passages with one fold's model, matched to the template by id.

    Returns ``(predictions, unmatched template ids)``; with ``output`` the
    predictions are written to ``<output>/preds_<fold>``, replacing only that fold.
    """
    feats, _ = unlabelled_features(passages, essay_table, vectors)
    return _predict_features(feats, template, models_dir, output, fold)


def _predict_features(feats: DataFrame, template: DataFrame, models_dir: str, output: str | None, fold: int
                      ) -> tuple[DataFrame, DataFrame]:
    path = saved_model(feats.sparkSession, models_dir, fold)
    if path is None:
        raise ValueError(f"{models_dir} holds no finished model of fold {fold}")
    probs = models.probabilities(PipelineModel.load(path), models.dense_features(feats), ("discourse_id",))
    scores = probs.select("discourse_id", *(F.col(p).alias(c) for p, c in zip(PROBS, CLASS_COLUMNS)))
    ids = template.select("discourse_id")
    preds = ids.join(scores, "discourse_id")
    unmatched = ids.join(feats.select("discourse_id"), "discourse_id", "left_anti")
    if output:
        files.write_predictions(preds, output, fold)
    return preds, unmatched


def predict_test_set(spark: SparkSession, data_dir: str, fold: int = 0, output: str | None = None,
                     models_dir: str | None = None) -> DataFrame:
    """Score every test passage with fold ``fold``'s saved model and write its prediction table.

    Without ``models_dir`` the fold models are first produced by five-fold training. The template ids
    without a usable passage are added to the table ``unmatched_ids`` beside the predictions.
    """
    if models_dir is None:
        models_dir = models.workspace(spark, "cv")
        cross_validated_training(spark, data_dir, models_dir)
    out = output or models_dir
    preds, unmatched = predict_fold(spark, test_passages(spark, data_dir), essays(spark, data_dir),
                                    table(spark, data_dir, "submission_template"),
                                    table(spark, data_dir, "token_vectors"), models_dir, out, fold)
    files.add_to_report(unmatched, out, "unmatched_ids", uuid.uuid4().hex)
    return preds


def submit(spark: SparkSession, labelled: DataFrame, test: DataFrame, essay_table: DataFrame,
           template: DataFrame, vectors: DataFrame, output: str) -> DataFrame:
    """Train the fold models, score the test passages with each and average them per template id.

    ``output`` receives what ``cross_validate`` writes, each model's ``preds_<fold>`` and the tables
    ``left_out_test`` and ``unmatched_ids``: test passages without a text or an essay, and template ids
    without a usable passage.
    """
    run_id = uuid.uuid4().hex
    cross_validate(spark, labelled, essay_table, vectors, output)
    feats = materialize(unlabelled_features(test, essay_table, vectors)[0])
    for f in range(K):
        _, unmatched = _predict_features(feats, template, output, output, f)
    files.add_to_report(unmatched, output, "unmatched_ids", run_id)
    files.add_to_report(seq.left_out(test, essay_table, "test"), output, "left_out_test", run_id)
    return average_folds(read_fold_predictions(spark, output)).drop("n_folds")


def train_and_submit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """From labelled passages to the finished submission: five fold models, averaged."""
    return submit(spark, train_passages(spark, data_dir), test_passages(spark, data_dir),
                  essays(spark, data_dir), table(spark, data_dir, "submission_template"),
                  table(spark, data_dir, "token_vectors"), output or models.workspace(spark, "submission"))


def main_train(argv: list[str] | None = None) -> None:
    """Entry point: five-fold training from a labelled passages CSV and an essay folder."""
    p = argparse.ArgumentParser(description="Cross-validated passage classifier training")
    p.add_argument("--passages", required=True, help="labelled passages CSV")
    p.add_argument("--essays", required=True, help="folder holding train/ and test/ essay files")
    p.add_argument("--vectors", required=True, help="token vector table (Parquet)")
    p.add_argument("--output", required=True, help="folder for fold models and loss histories")
    args = p.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    result = cross_validate(spark, files.read_discourses(spark, args.passages),
                            files.read_essays(spark, args.essays, ("train",)),
                            spark.read.parquet(args.vectors), args.output)
    result.show(truncate=False)


def main_predict(argv: list[str] | None = None) -> None:
    """Entry point: score the test passages with one fold's model and write ``preds_<fold>``."""
    p = argparse.ArgumentParser(description="Score test passages with a saved fold model")
    p.add_argument("--fold", type=int, required=True)
    p.add_argument("--passages", required=True, help="test passages CSV")
    p.add_argument("--essays", required=True, help="folder holding the test/ essay files")
    p.add_argument("--template", required=True, help="submission template CSV")
    p.add_argument("--vectors", required=True, help="token vector table (Parquet)")
    p.add_argument("--models", required=True, help="output folder of the training")
    p.add_argument("--output", required=True, help="folder for preds_<fold>")
    args = p.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    _, unmatched = predict_fold(
        spark, files.read_discourses(spark, args.passages, labelled=False),
        files.read_essays(spark, args.essays, ("test",)), files.read_submission(spark, args.template),
        spark.read.parquet(args.vectors), args.models, args.output, args.fold)
    print(f"template ids without a usable passage: {unmatched.count()}")


def main_submit(argv: list[str] | None = None) -> None:
    """Entry point: train on the labelled CSV, score the test CSV, write the submission CSV."""
    p = argparse.ArgumentParser(description="Train fold models and write the averaged submission")
    p.add_argument("--passages", required=True, help="labelled passages CSV")
    p.add_argument("--test-passages", required=True, help="test passages CSV")
    p.add_argument("--essays", required=True, help="folder holding train/ and test/ essay files")
    p.add_argument("--template", required=True, help="submission template CSV")
    p.add_argument("--vectors", required=True, help="token vector table (Parquet)")
    p.add_argument("--output", required=True, help="folder for models, reports, preds_<fold> and submission")
    args = p.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    result = submit(spark, files.read_discourses(spark, args.passages),
                    files.read_discourses(spark, args.test_passages, labelled=False),
                    files.read_essays(spark, args.essays), files.read_submission(spark, args.template),
                    spark.read.parquet(args.vectors), args.output)
    files.write_csv(result, os.path.join(args.output, "submission"))


COMMANDS = {"train": main_train, "predict": main_predict, "submit": main_submit}


def main(argv: list[str] | None = None) -> None:
    """``python -m textfold.plans.model_jobs train|predict|submit ...``"""
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in COMMANDS:
        raise SystemExit(f"usage: python -m textfold.plans.model_jobs {'|'.join(COMMANDS)} [options]")
    COMMANDS[args[0]](args[1:])


if __name__ == "__main__":
    main()
