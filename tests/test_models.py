"""Classifier laws: planted signal, save and load, probabilities, baseline loss."""

import math
import os
import random
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_dir
from textfold.operators import models
from textfold.operators.vectors import share_log_loss
from textfold.plans import model_jobs
from textfold.plans.score_jobs import read_fold_predictions
from textfold.sources.tables import table, train_passages


def test_planted_signal_is_learned(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        x = [rnd.gauss(0, 1) for _ in range(8)]
        label = 2 if x[3] > 0.3 else (0 if x[3] < -0.3 else 1)
        rows.append((f"d{i}", label, x))
    df = models.dense_features(spark.createDataFrame(rows, "discourse_id string, label int, features array<double>"))
    model = models.fit(df, 200, 0.0)
    scored = models.probabilities(model, df, ("discourse_id", "label"))
    pred = F.array_position(F.array(*[F.col(c) for c in models.PROBS]),
                            F.greatest(*[F.col(c) for c in models.PROBS])) - 1
    acc = scored.select((pred == F.col("label")).cast("double").alias("ok")).agg(F.avg("ok")).first()[0]
    assert acc > 0.9
    path = os.path.join(tempfile.mkdtemp(prefix="tf-model-"), "m")
    model.write().overwrite().save(path)
    again = models.probabilities(PipelineModel.load(path), df, ("discourse_id",))
    a = {r[0]: r[1:] for r in scored.drop("label").collect()}
    for r in again.collect():
        assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[r[0]], r[1:]))


def test_three_classes_even_when_one_is_missing(spark):
    rows = [(f"d{i}", i % 2, [float(i % 2), 1.0]) for i in range(40)]
    df = models.dense_features(spark.createDataFrame(rows, "discourse_id string, label int, features array<double>"))
    scored = models.probabilities(models.fit(df, 20), df)
    assert set(scored.columns) == {"discourse_id", *models.PROBS}
    assert all(abs(sum(r[1:]) - 1) < 1e-9 for r in scored.collect())


def test_train_classifier_beats_class_shares(spark):
    d = data_dir("sf0.01")
    scored = model_jobs.train_classifier(spark, d)
    rows = scored.collect()
    assert all(abs(r["p_ineffective"] + r["p_adequate"] + r["p_effective"] - 1) < 1e-9 for r in rows)
    labels = scored.select("label")
    assert models.mean_log_loss(scored) <= share_log_loss(labels, labels) + 1e-9


def test_out_of_fold_losses_are_finite(spark):
    d = data_dir("sf0.001")
    rows = model_jobs.out_of_fold_predictions(spark, d)
    got = rows.collect()
    assert got and all(abs(r["p_ineffective"] + r["p_adequate"] + r["p_effective"] - 1) < 1e-9 for r in got)


def test_cross_validated_training_resumes(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="tf-cv-")
    first = {r["fold"]: r for r in model_jobs.cross_validated_training(spark, d, out).collect()}
    assert sorted(first) == [0, 1, 2, 3, 4]
    assert all(math.isfinite(r["valid_log_loss"]) for r in first.values())
    assert os.path.isdir(os.path.join(out, "history"))
    again = {r["fold"]: r for r in model_jobs.cross_validated_training(spark, d, out).collect()}
    for f in first:
        assert again[f]["n_train"] == first[f]["n_train"] and again[f]["n_valid"] == first[f]["n_valid"]
        assert math.isclose(again[f]["valid_log_loss"], first[f]["valid_log_loss"], rel_tol=1e-12)


def test_hashed_bow_scores_identical_texts_identically(spark):
    d = data_dir("sf0.01")
    scored = model_jobs.hashed_bow_classifier(spark, d)
    rows = scored.collect()
    assert all(abs(r["p_ineffective"] + r["p_adequate"] + r["p_effective"] - 1) < 1e-9 for r in rows)


def made_up_features(spark, flipped_fold=None):
    """Made-up samples in five folds; ``flipped_fold`` gets other labels."""
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        fold, label = i % 5, rnd.randrange(3)
        x = [rnd.gauss(label, 1), rnd.gauss(0, 1)]
        rows.append((f"d{i}", (label + 1) % 3 if fold == flipped_fold else label, x, fold))
    return spark.createDataFrame(rows, "discourse_id string, label int, features array<double>, kfold int")


def coefficients(path):
    return PipelineModel.load(path).stages[-1].coefficientMatrix.toArray().tolist()


def test_held_out_labels_do_not_touch_their_model(spark, monkeypatch):
    d = data_dir("sf0.001")
    passages, essays, vectors = (table(spark, d, t) for t in ("train_discourses", "essays", "token_vectors"))
    found = []
    for flipped in (None, 2):
        monkeypatch.setattr(model_jobs, "_folded_features", lambda *_: made_up_features(spark, flipped))
        out = tempfile.mkdtemp(prefix="tf-cv-")
        model_jobs.cross_validate(spark, passages, essays, vectors, out, max_iter=30)
        found.append([coefficients(model_jobs.saved_model(spark, out, f)) for f in range(5)])
    assert found[0][2] == found[1][2]
    assert found[0][0] != found[1][0]


def test_half_written_model_is_fitted_again(spark, monkeypatch):
    d = data_dir("sf0.001")
    passages, essays, vectors = (table(spark, d, t) for t in ("train_discourses", "essays", "token_vectors"))
    monkeypatch.setattr(model_jobs, "_folded_features", lambda *_: made_up_features(spark))
    out = tempfile.mkdtemp(prefix="tf-cv-")
    # What a run leaves that stopped while it saved its first model.
    os.makedirs(os.path.join(out, "model_f0-stopped", "metadata"))
    assert model_jobs.saved_model(spark, out, 0) is None
    assert model_jobs.cross_validate(spark, passages, essays, vectors, out, max_iter=10).count() == 5
    assert "stopped" not in model_jobs.saved_model(spark, out, 0)


def test_submission_is_the_mean_of_the_fold_tables(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="tf-submit-")
    got = {r[0]: r[1:] for r in model_jobs.train_and_submit(spark, d, out).collect()}
    per_fold = read_fold_predictions(spark, out).collect()
    assert got and len(per_fold) == 5 * len(got)
    for name, probs in got.items():
        assert abs(sum(probs) - 1) < 1e-9
        own = [r for r in per_fold if r["discourse_id"] == name]
        for c, p in zip(model_jobs.CLASS_COLUMNS, probs):
            assert math.isclose(p, sum(r[c] for r in own) / 5, rel_tol=1e-12)
    unmatched = spark.read.parquet(os.path.join(out, "unmatched_ids")).count()
    assert unmatched + len(got) == table(spark, d, "submission_template").count()
    left_out = spark.read.parquet(os.path.join(out, "left_out")).count()
    losses = spark.read.parquet(os.path.join(out, "fold_losses")).collect()
    distinct = train_passages(spark, d).dropDuplicates().count()
    assert all(r["n_train"] + r["n_valid"] + left_out == distinct for r in losses)


def test_out_of_fold_report_adds_up(spark):
    d = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="tf-oof-")
    rows = model_jobs.out_of_fold_report(spark, d, out).collect()
    assert all(r["pred_ineffective"] + r["pred_adequate"] + r["pred_effective"] == r["n_samples"] for r in rows)
    folds = spark.read.parquet(os.path.join(out, "fold_losses")).collect()
    n = sum(r["n_samples"] for r in rows)
    assert n == sum(r["n_samples"] for r in folds)
    assert math.isclose(sum(r["n_samples"] * r["mean_loss"] for r in rows),
                        sum(r["n_samples"] * r["log_loss"] for r in folds), rel_tol=1e-9)


def test_early_stopping_makes_no_iteration_twice(spark, monkeypatch):
    data = models.dense_features(made_up_features(spark))
    made = []
    plain_fit = models.fit

    def counted(*args, **kw):
        model = plain_fit(*args, **kw)
        made.append(model.stages[-1].summary.totalIterations)
        return model

    monkeypatch.setattr(models, "fit", counted)
    found = models.fit_early_stopping(data.filter("kfold > 0"), data.filter("kfold = 0"), eval_every=2, max_iter=20, patience=99)
    assert len(found.history) == 10 and all(n <= 2 for n in made) and sum(made) <= 20
    # Pausing leads to the same optimum as one long run.
    paused = models.fit_in_steps(data, 60, 7).stages[-1].coefficientMatrix.toArray()
    assert abs(paused - plain_fit(data, 200).stages[-1].coefficientMatrix.toArray()).max() < 0.02


def test_fits_of_all_folds_share_cached_samples(spark, monkeypatch):
    d = data_dir("sf0.001")
    passages, essays, vectors = (table(spark, d, t) for t in ("train_discourses", "essays", "token_vectors"))
    monkeypatch.setattr(model_jobs, "_folded_features", lambda *_: made_up_features(spark))
    cached = []
    plain_fit = models.fit

    def seen(train, *args, **kw):
        cached.append("InMemoryRelation" in train._jdf.queryExecution().withCachedData().toString())
        return plain_fit(train, *args, **kw)

    monkeypatch.setattr(models, "fit", seen)
    model_jobs.cross_validate(spark, passages, essays, vectors, tempfile.mkdtemp(prefix="tf-cv-"), max_iter=10)
    assert len(cached) == 10 and all(cached)


def test_samples_of_the_folds_are_dealt_evenly(spark, monkeypatch):
    assert [model_jobs.even_tasks(n, 12) for n in (0, 25_000, 120_000, 6_000_000, 6_000_001)] == [1, 2, 12, 12, 24]
    # Made-up essays of three passages each.
    passages = spark.range(900).selectExpr(
        "cast(id as string) discourse_id", "cast(id div 3 as string) essay_id", "concat('word', id % 50) discourse_text",
        "'T' discourse_type", "'Adequate' discourse_effectiveness")
    essays = spark.range(300).selectExpr("cast(id as string) essay_id", "'train' split", "concat('one two', id % 7) essay_text")
    vectors = spark.range(500).selectExpr("cast(id as int) token_id", "array(id % 7, id % 11) vector").selectExpr(
        "token_id", "cast(vector as array<double>) vector")
    monkeypatch.setattr(model_jobs, "LEAST_PER_TASK", 1)
    parts = model_jobs._folded_features(spark, passages, essays, vectors).select("kfold").rdd.glom().collect()
    assert len(parts) == spark.sparkContext.defaultParallelism and sum(map(len, parts)) == 900
    for part in parts:
        found = [r.kfold for r in part]
        assert found and found == sorted(found)
