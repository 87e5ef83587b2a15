"""Three-class softmax classifiers on pooled or bag-of-token features (MLlib).

The class count is fixed at three through the label's metadata, so a training
split that lacks a class still yields a three-class model. Training with early
stopping pauses after every few iterations to score the held-out rows, and keeps
the model the early-stopping rule selects.
"""

from __future__ import annotations

import math
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.functions.text import VOCAB_SIZE
from textfold.functions.vectors import EPS
from textfold.session import checkpoint_dir

N_CLASSES = 3
PROBS = ["p_ineffective", "p_adequate", "p_effective"]
# The label is nominal with exactly three values, whatever a split contains.
LABEL_META = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0", "1", "2"]}}


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the session's (shared) checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "textfold-work", f"{name}-{uuid.uuid4().hex[:12]}")


def _classifier(max_iter: int, reg: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="fv", labelCol="label_idx", family="multinomial",
                              maxIter=max_iter, regParam=reg, elasticNetParam=0.0, tol=1e-7,
                              standardization=True)


def dense_features(df: DataFrame, col: str = "features") -> DataFrame:
    """Array features as an MLlib vector column ``fv`` and the label as three-class metadata."""
    out = df.withColumn("fv", array_to_vector(F.col(col)))
    if "label" in df.columns:
        out = out.withColumn("label_idx", F.col("label").cast("double").alias("label_idx", metadata=LABEL_META))
    return out


def token_count_features(df: DataFrame) -> DataFrame:
    """Sparse token-count vectors over the hashed vocabulary from ``token_ids``/``counts``."""
    tokens = df.withColumn("_tok", F.flatten(F.transform(
        F.arrays_zip("token_ids", "counts"),
        lambda e: F.array_repeat(e["token_ids"].cast("string"), e["counts"]))))
    vocab = CountVectorizerModel.from_vocabulary([str(i) for i in range(VOCAB_SIZE)], inputCol="_tok",
                                                 outputCol="fv")
    out = vocab.transform(tokens).drop("_tok")
    if "label" in df.columns:
        out = out.withColumn("label_idx", F.col("label").cast("double").alias("label_idx", metadata=LABEL_META))
    return out


def fit(train: DataFrame, max_iter: int = 100, reg: float = 1e-4, start: PipelineModel | None = None) -> PipelineModel:
    """Fit a multinomial logistic regression on ``fv``/``label_idx``, going on from the coefficients of ``start``."""
    estimator = _classifier(max_iter, reg)
    if start is not None:
        # MLlib's solver takes a model to start from, but its Python class has no setter for it.
        estimator._java_obj.setInitialModel(start.stages[-1]._java_obj)
    return Pipeline(stages=[estimator]).fit(train)


def fit_in_steps(train: DataFrame, steps: int, every: int, reg: float = 1e-4) -> PipelineModel:
    """``steps`` iterations in runs of ``every``, as ``fit_early_stopping`` makes them."""
    model = fit(train, min(every, steps), reg)
    for done in range(every, steps, every):
        model = fit(train, min(every, steps - done), reg, model)
    return model


def probabilities(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ("discourse_id",)) -> DataFrame:
    """``keep`` columns and the three class probabilities."""
    scored = model.transform(df).withColumn("_p", vector_to_array("probability"))
    return scored.select(*keep, *(F.col("_p")[i].alias(c) for i, c in enumerate(PROBS)))


def sample_loss(label: str = "label") -> Column:
    """Clipped ``-ln p[label]`` of a row carrying ``p_*`` columns."""
    p = F.element_at(F.array(*(F.col(c) for c in PROBS)), F.col(label) + 1)
    return -F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS)))


def mean_log_loss(scored: DataFrame, label: str = "label") -> float:
    """Mean of ``sample_loss`` over all rows; NaN without rows."""
    value = scored.agg(F.avg(sample_loss(label))).first()[0]
    return float("nan") if value is None else float(value)


@dataclass
class FitResult:
    model: PipelineModel
    history: list[tuple[int, float]]
    best_step: int | None
    best_loss: float | None
    stop_step: int | None


def fit_early_stopping(train: DataFrame, valid: DataFrame, eval_every: int = 10, max_iter: int = 100,
                       patience: int = 5, delta: float = 0.001, reg: float = 1e-4) -> FitResult:
    """Evaluate after every ``eval_every`` iterations and keep the early-stopping choice.

    Each run goes on from the coefficients of the last one, so no iteration is made twice. An evaluation improves when its held-out loss is at most ``best - delta``;
    ``patience`` evaluations in a row without improvement stop training.
    """
    history: list[tuple[int, float]] = []
    best = None
    best_step = stop = None
    best_model = model = None
    misses = 0
    for step in range(eval_every, max_iter + 1, eval_every):
        model = fit(train, eval_every, reg, model)
        loss = mean_log_loss(probabilities(model, valid, ("label",)))
        history.append((step, loss))
        if not math.isnan(loss) and (best is None or loss <= best - delta):
            best, best_step, best_model, misses = loss, step, model, 0
        else:
            misses += 1
            if misses >= patience:
                stop = step
                break
    if best_model is None:
        best_model = model
    return FitResult(best_model, history, best_step, best, stop)
