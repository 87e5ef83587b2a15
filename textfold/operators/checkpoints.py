"""Early stopping and validation-log summaries as queries over many runs' loss logs.

A run's evaluations are bounded by its step budget (one per validation interval),
so after removing repeated deliveries a run's list of (step, loss) pairs is small
and is folded in step order with a state struct, entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATIENCE = 5
DELTA = 0.001


def broken(loss: Column) -> Column:
    """Null or NaN loss."""
    return loss.isNull() | F.isnan(loss)


def one_per_step(log: DataFrame) -> DataFrame:
    """One evaluation per (run_id, step): earliest ``logged_at``, then smaller loss, broken last."""
    loss = F.col("valid_loss")
    rank = F.struct(F.col("logged_at"), broken(loss).alias("b"),
                    F.when(broken(loss), F.lit(None)).otherwise(loss).alias("l"))
    payload = F.struct(loss.alias("valid_loss"), F.col("fold"), F.col("logged_at"))
    kept = log.groupBy("run_id", "step").agg(F.min_by(payload, rank).alias("k"))
    return kept.select("run_id", "step", "k.valid_loss", "k.fold", "k.logged_at")


def run_fold(log: DataFrame) -> DataFrame:
    """Each run's fold: its most frequent value, ties to the smallest."""
    counts = log.groupBy("run_id", "fold").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("run_id").agg(
        F.min_by(F.col("fold"), F.struct((-F.col("n")).alias("n"), F.col("fold"))).alias("fold"))


def early_stopping(evals: DataFrame, patience: int = PATIENCE, delta: float = DELTA) -> DataFrame:
    """Fold each run's evaluations in step order through the early-stopping rule.

    The first usable loss sets ``best``; a later loss improves when
    ``loss <= best - delta``, which sets ``best`` and resets the miss counter;
    everything else (null and NaN included) is a miss, and ``patience`` misses in
    a row stop the run. Returns ``run_id, n_evals, best_step, best_loss, stop_step``.
    """
    lists = evals.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "valid_loss"))).alias("e"))
    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(None).cast("bigint").alias("best_step"),
                    F.lit(0).alias("misses"), F.lit(0).alias("n"), F.lit(None).cast("bigint").alias("stop"))

    def step(acc: Column, e: Column) -> Column:
        loss, at = e["valid_loss"], e["step"]
        ok = ~broken(loss)
        better = ok & (acc["best"].isNull() | (loss <= acc["best"] - F.lit(delta)))
        misses = F.when(better, F.lit(0)).otherwise(acc["misses"] + 1)
        moved = F.struct(
            F.when(better, loss).otherwise(acc["best"]).alias("best"),
            F.when(better, at).otherwise(acc["best_step"]).alias("best_step"),
            misses.alias("misses"), (acc["n"] + 1).alias("n"),
            F.when(misses >= F.lit(patience), at).otherwise(F.lit(None).cast("bigint")).alias("stop"))
        return F.when(acc["stop"].isNotNull(), acc).otherwise(moved)

    folded = lists.select("run_id", F.aggregate("e", init, step).alias("s"))
    return folded.select("run_id", F.col("s.n").cast("int").alias("n_evals"),
                         F.col("s.best_step").alias("best_step"), F.col("s.best").alias("best_loss"),
                         F.col("s.stop").alias("stop_step"))


def select_checkpoint(log: DataFrame, patience: int = PATIENCE, delta: float = DELTA) -> DataFrame:
    """Per run: fold, evaluations seen through the stop, best step and loss, stop step."""
    stopped = early_stopping(one_per_step(log), patience, delta)
    return run_fold(log).join(stopped, "run_id").select(
        "run_id", "fold", "n_evals", "best_step", "best_loss", "stop_step")


def best_run_per_fold(checkpoints: DataFrame) -> DataFrame:
    """Per fold: the run with the lowest best loss (ties to the smallest run id) and the run count."""
    rank = F.struct(F.col("best_loss"), F.col("run_id"))
    pick = F.struct("run_id", "best_step", "best_loss")
    per_fold = checkpoints.groupBy("fold").agg(
        F.min_by(F.when(F.col("best_loss").isNotNull(), pick), F.when(F.col("best_loss").isNotNull(), rank))
        .alias("b"), F.count(F.lit(1)).alias("n_runs"))
    return per_fold.filter(F.col("b").isNotNull()).select(
        "fold", "b.run_id", "b.best_step", "b.best_loss", F.col("n_runs").cast("bigint"))


def log_summary(log: DataFrame) -> DataFrame:
    """Per run: fold, rows, distinct steps, repeats, null and NaN losses, lowest loss, time span."""
    loss = F.col("valid_loss")
    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("step").alias("n_steps"),
        F.count_if(loss.isNull()).alias("n_null"), F.count_if(F.isnan(loss)).alias("n_nan"),
        F.min(F.when(~broken(loss), loss)).alias("min_loss"), F.max("step").alias("last_step"),
        F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"))
    return run_fold(log).join(per_run, "run_id").select(
        "run_id", "fold", "n_rows", "n_steps", (F.col("n_rows") - F.col("n_steps")).alias("n_repeated"),
        "n_null", "n_nan", "min_loss", "last_step", "first_logged_at", "last_logged_at")


def loss_curve(log: DataFrame) -> DataFrame:
    """Per (fold, step): runs with a usable loss, their mean and minimum loss."""
    evals = one_per_step(log).filter(~broken(F.col("valid_loss")))
    return evals.groupBy("fold", "step").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("valid_loss").alias("mean_loss"),
        F.min("valid_loss").alias("min_loss"))
