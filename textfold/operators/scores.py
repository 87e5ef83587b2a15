"""Per-fold test scores: picking the usable score of each (passage, fold) and combining folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textfold.functions.vectors import EPS, softmax

CLASSES = ["Ineffective", "Adequate", "Effective"]


def usable(scores: DataFrame) -> DataFrame:
    """Rows with all three class probabilities present."""
    cond = F.lit(True)
    for c in CLASSES:
        cond = cond & F.col(c).isNotNull()
    return scores.filter(cond)


def latest_rank() -> Column:
    """The order in which scores of one (passage, fold) count: the latest, and of ties the smallest probabilities."""
    # NaN is Spark's largest double, negated or not; as minus infinity it loses a tie.
    return F.struct(F.col("scored_at"), *(F.when(F.isnan(c), F.lit(float("-inf"))).otherwise(-F.col(c)) for c in CLASSES))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One usable row per (discourse_id, fold): the latest ``scored_at``.

    Rows tying on ``scored_at`` keep the smallest (Ineffective, Adequate, Effective);
    exact repeats are the same row. Groups are (passage, fold) pairs, which are tiny.
    """
    payload = F.struct(*(F.col(c) for c in CLASSES), F.col("scored_at"))
    kept = usable(scores).groupBy("discourse_id", "fold").agg(F.max_by(payload, latest_rank()).alias("k"))
    return kept.select("discourse_id", "fold", *(F.col(f"k.{c}").alias(c) for c in CLASSES),
                       F.col("k.scored_at").alias("scored_at"))


def average_folds(kept: DataFrame) -> DataFrame:
    """Plain mean of each class over a passage's kept folds, and how many folds there were."""
    return kept.groupBy("discourse_id").agg(*(F.avg(c).alias(c) for c in CLASSES),
                                            F.count(F.lit(1)).cast("int").alias("n_folds"))


def rating(probs: list[Column]) -> Column:
    """The class with the largest probability; within 1e-9 of it, the one named first."""
    top = F.greatest(*probs)
    return F.coalesce(*(F.when(p >= top - 1e-9, F.lit(c)) for p, c in zip(probs, CLASSES)))


def disagreement(kept: DataFrame) -> DataFrame:
    """Per passage: how far its folds disagree, as the entropy of their mean less their mean entropy."""
    def entropy(probs: list[Column]) -> Column:
        return -sum((F.when(p > 0, p * F.log(p)).otherwise(0.0) for p in probs), F.lit(0.0))

    means = kept.groupBy("discourse_id").agg(*(F.avg(c).alias(c) for c in CLASSES),
                                             F.avg(entropy([F.col(c) for c in CLASSES])).alias("_own"))
    return means.select("discourse_id", (entropy([F.col(c) for c in CLASSES]) - F.col("_own")).alias("disagreement"))


def geometric_ensemble(kept: DataFrame) -> DataFrame:
    """Mean of clipped log-probabilities per class, then one stable softmax."""
    logs = kept.groupBy("discourse_id").agg(
        *(F.avg(F.log(F.greatest(F.col(c), F.lit(EPS)))).alias(f"z{i}") for i, c in enumerate(CLASSES)),
        F.count(F.lit(1)).cast("int").alias("n_folds"))
    probs = logs.select("discourse_id", "n_folds",
                        softmax(F.array(*(F.col(f"z{i}") for i in range(len(CLASSES))))).alias("p"))
    return probs.select("discourse_id", *(F.col("p")[i].alias(c) for i, c in enumerate(CLASSES)), "n_folds")


def match_template(kept_fold: DataFrame, template: DataFrame) -> DataFrame:
    """Every template id with the fold's kept probabilities (null when none) and ``matched``."""
    ids = template.select("discourse_id")
    joined = ids.join(kept_fold.select("discourse_id", *CLASSES).withColumn("matched", F.lit(True)),
                      "discourse_id", "left")
    return joined.select("discourse_id", *CLASSES, F.coalesce("matched", F.lit(False)).alias("matched"))


def validate_fold_scores(scores: DataFrame, template: DataFrame) -> DataFrame:
    """Per fold: stored rows, repeated ids, nulls, out-of-range values, bad sums, missing and extra ids."""
    any_null = F.lit(False)
    out_of_range = F.lit(False)
    for c in CLASSES:
        any_null = any_null | F.col(c).isNull()
        out_of_range = out_of_range | F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False))
    total = F.col(CLASSES[0]) + F.col(CLASSES[1]) + F.col(CLASSES[2])
    bad_sum = (~any_null) & (F.abs(total - F.lit(1.0)) > F.lit(1e-5))
    per_id = scores.groupBy("fold", "discourse_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("nulls"),
        F.count_if(out_of_range).alias("oor"), F.count_if(bad_sum).alias("bad"))
    ids = template.select("discourse_id").withColumn("_in_template", F.lit(True))
    flagged = per_id.join(ids, "discourse_id", "left")
    n_template = template.agg(F.count(F.lit(1))).scalar()
    in_t = F.coalesce(F.col("_in_template"), F.lit(False))
    return flagged.groupBy("fold").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count_if(F.col("rows") > 1).alias("n_repeated_ids"),
        F.sum("nulls").cast("bigint").alias("n_null_rows"),
        F.sum("oor").cast("bigint").alias("n_out_of_range"),
        F.sum("bad").cast("bigint").alias("n_bad_sum"),
        (n_template - F.count_if(in_t)).cast("bigint").alias("n_missing_ids"),
        F.count_if(~in_t).alias("n_extra_ids"))
