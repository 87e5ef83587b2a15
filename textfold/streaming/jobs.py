"""Structured Streaming jobs: each keeps a keyed result table current as rows arrive.

All of them write through ``foreachBatch`` into a ``KeyedTable`` and keep their
progress (and any operator state) in a checkpoint location, so a stopped job
restarts where it left off without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from textfold.operators import scores as sc
from textfold.operators.sequences import tokenized_essays
from textfold.operators.vectors import small_vocabulary
from textfold.plans.vector_jobs import score_passages
from textfold.streaming import state_functions as sf
from textfold.streaming.keyed_table import KeyedTable

CONFLICT_SCHEMA = "discourse_type string, discourse_text string, labels array<string>"
SCORE_SCHEMA = "discourse_id string, Ineffective double, Adequate double, Effective double"
QUARANTINE_SCHEMA = "discourse_id string, essay_id string, reason string"
FOLD_SCORE_SCHEMA = ("discourse_id string, fold int, Ineffective double, Adequate double, Effective double, "
                     "scored_at timestamp")


def _start(stream: DataFrame, handler, checkpoint: str, mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Label conflicts -------------------------------------------------------------------------------

def conflict_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["discourse_type", "discourse_text"], CONFLICT_SCHEMA)


def label_conflicts_stream(passages: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the set of labels seen per (type, text) current; repeats count each time they arrive.

    The aggregation combines map-side, so a stock phrase shared by many rows is
    cheap; the state holds at most three labels per (type, text).
    """
    sets = (passages.filter(F.col("discourse_text").isNotNull() & F.col("discourse_type").isNotNull())
            .groupBy("discourse_type", "discourse_text")
            .agg(F.collect_set("discourse_effectiveness").alias("labels")))
    table = conflict_table(target)
    return _start(sets, lambda df, batch_id: table.write_batch(df, batch_id), checkpoint, "update",
                  available_now)


def current_label_conflicts(spark: SparkSession, target: str) -> DataFrame:
    """Groups with more than one distinct label, from the stream's keyed table."""
    cur = conflict_table(target).current(spark)
    return cur.filter(F.size("labels") > 1).select(
        "discourse_type", "discourse_text", F.size("labels").cast("bigint").alias("nunique_discourse_effectiveness"))


# Validation-log monitors -----------------------------------------------------------------------

def _log_with_null_flag(log: DataFrame) -> DataFrame:
    return log.select("run_id", "step", "valid_loss", F.col("valid_loss").isNull().alias("is_null"),
                      "logged_at", "fold")


def _run_monitor(log: DataFrame, func, out_schema: str, target: str, checkpoint: str,
                 available_now: bool) -> StreamingQuery:
    updates = _log_with_null_flag(log).groupBy("run_id").applyInPandasWithState(
        func, out_schema, sf.STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    table = KeyedTable(target, ["run_id"], out_schema)
    return _start(updates, lambda df, batch_id: table.write_batch(df, batch_id), checkpoint, "update",
                  available_now)


def checkpoint_monitor_stream(log: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep every run's early-stopping choice current; late and repeated rows still count."""
    return _run_monitor(log, sf.checkpoint_updates, sf.CHECKPOINT_SCHEMA, target, checkpoint, available_now)


def eval_log_summary_stream(log: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep every run's log summary current as validation rows arrive."""
    return _run_monitor(log, sf.summary_updates, sf.SUMMARY_SCHEMA, target, checkpoint, available_now)


def current_runs(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The latest row per run written by a monitor stream."""
    return KeyedTable(target, ["run_id"], schema).current(spark)


# Scoring ---------------------------------------------------------------------------------------

def score_stream(passages: DataFrame, essays: DataFrame, vectors: DataFrame, head: DataFrame,
                 target: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score test passages as they arrive; unusable ones go to the quarantine table.

    Each micro-batch runs the batch scoring plan against the static essays, which are
    tokenized once at the start, vectors and head. The score table resolves a passage to its first write, so
    a passage that arrives twice is kept once.
    """
    scores_t = KeyedTable(target, ["discourse_id"], SCORE_SCHEMA)
    quarantine_t = KeyedTable(quarantine, ["discourse_id"], QUARANTINE_SCHEMA)
    essays = tokenized_essays(essays, "test")
    matrix = small_vocabulary(vectors)  # read once, reused by every micro-batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored, bad = score_passages(batch, essays, vectors, head, matrix)
        scores_t.write_batch(scored, batch_id)
        quarantine_t.write_batch(bad, batch_id)

    return _start(passages, handle, checkpoint, "append", available_now)


def current_scores(spark: SparkSession, target: str) -> DataFrame:
    return KeyedTable(target, ["discourse_id"], SCORE_SCHEMA).current(spark, latest=False)


# Fold-score upserts ----------------------------------------------------------------------------

def fold_score_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["discourse_id", "fold"], FOLD_SCORE_SCHEMA)


def merge_fold_scores_stream(scores: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Upsert arriving per-fold scores, keyed by (passage, fold), keeping the latest usable one.

    Each batch stores only its own winner per key; the table resolves keys across
    batches by ``scored_at``, so a late arrival with an older score never replaces
    a newer one and replaying a batch changes nothing.
    """
    table = fold_score_table(target)
    return _start(scores, lambda df, batch_id: table.write_batch(sc.latest_scores(df), batch_id),
                  checkpoint, "append", available_now)


def current_fold_scores(spark: SparkSession, target: str) -> DataFrame:
    return fold_score_table(target).current(spark, order=sc.latest_rank())
