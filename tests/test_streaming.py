"""Streaming jobs end where the batch jobs are, whatever the micro-batch cut, across a restart."""

import datetime as dt
import os
from datetime import datetime
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from textfold.operators import audit, checkpoints as ck, scores as sc
from textfold.sources.tables import table
from textfold.streaming import jobs
from textfold.streaming import state_functions as sf
from textfold.streaming.keyed_table import KeyedTable


def _land_and_run(spark, df, chunks, start):
    """Land ``df`` in ``chunks`` folders; run the job on the first half, stop, land the rest, rerun."""
    root = tempfile.mkdtemp(prefix="tf-stream-")
    ordered = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    size = -(-n // chunks)
    ordered = ordered.withColumn("_c", F.floor(F.col("_pos") / size)).drop("_pos").persist()
    for part in (range(0, chunks // 2), range(chunks // 2, chunks)):
        for i in part:
            ordered.filter(F.col("_c") == i).drop("_c").write.parquet(f"{root}/landing/{i:04d}")
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing/*")
        q = start(stream, root)
        q.awaitTermination()
    return root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checkpoint_monitor_equals_batch(spark):
    log = table(spark, data_dir("sf0.01"), "eval_log")
    root = _land_and_run(spark, log, 5, lambda s, r: jobs.checkpoint_monitor_stream(s, f"{r}/t", f"{r}/c"))
    got = jobs.current_runs(spark, f"{root}/t", sf.CHECKPOINT_SCHEMA)
    assert _same(got, ck.select_checkpoint(log).select(*got.columns))


def test_log_summary_equals_batch_with_made_up_nulls(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("r1", 0, 1500, 0.9, t), ("r1", 0, 3000, None, t), ("r1", 0, 3000, float("nan"), t),
            ("r1", 0, 1500, 0.9, t), ("r2", 1, 1500, 0.5, t), ("r2", 2, 3000, 0.4, t)]
    log = spark.createDataFrame(rows, "run_id string, fold int, step long, valid_loss double, logged_at timestamp")
    root = _land_and_run(spark, log, 3, lambda s, r: jobs.eval_log_summary_stream(s, f"{r}/t", f"{r}/c"))
    got = jobs.current_runs(spark, f"{root}/t", sf.SUMMARY_SCHEMA)
    want = ck.log_summary(log)
    assert _same(got.select(*want.columns), want)


def test_label_conflicts_equals_batch(spark):
    passages = table(spark, data_dir("sf0.01"), "train_discourses")
    root = _land_and_run(spark, passages, 4, lambda s, r: jobs.label_conflicts_stream(s, f"{r}/t", f"{r}/c"))
    got = jobs.current_label_conflicts(spark, f"{root}/t")
    assert _same(got, audit.label_conflicts(passages).select(*got.columns))


def test_fold_score_upserts_ignore_order_and_replays(spark):
    scores = table(spark, data_dir("sf0.01"), "fold_scores")
    shuffled = scores.orderBy(F.xxhash64("discourse_id", "fold", "scored_at"))
    root = _land_and_run(spark, shuffled, 6, lambda s, r: jobs.merge_fold_scores_stream(s, f"{r}/t", f"{r}/c"))
    want = sc.latest_scores(scores)
    got = jobs.current_fold_scores(spark, f"{root}/t")
    assert _same(got.select(*want.columns), want)
    # replaying batch 0 rewrites exactly its own rows
    t = jobs.fold_score_table(f"{root}/t")
    stored0 = t.stored(spark).filter("batch = 0").drop("batch")
    batch0 = spark.createDataFrame(stored0.collect(), stored0.schema)
    t.write_batch(batch0, 0)
    assert _same(jobs.current_fold_scores(spark, f"{root}/t").select(*want.columns), want)


def test_keyed_table_first_write_wins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tf-keyed-"), "t")
    t = KeyedTable(path, ["k"], "k string, v int")
    t.write_batch(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    t.write_batch(spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int"), 1)
    assert sorted(map(tuple, t.current(spark, latest=False).collect())) == [("a", 1), ("b", 3)]
    assert sorted(map(tuple, t.current(spark).collect())) == [("a", 2), ("b", 3)]


def test_keyed_table_compaction_keeps_the_current_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tf-keyed-"), "t")
    t = KeyedTable(path, ["k"], "k string, v int")
    t.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    t.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    before = sorted(map(tuple, t.current(spark).collect()))
    t.compact(spark, 2)
    assert sorted(map(tuple, t.current(spark).collect())) == before == [("a", 2), ("b", 1)]
    # Later batches go on from there, with any free number, and what was compacted may be written again.
    t.write_batch(spark.createDataFrame([("b", 5), ("c", 5)], "k string, v int"), 2)
    after = [("a", 2), ("b", 5), ("c", 5)]
    assert sorted(map(tuple, t.current(spark).collect())) == after
    t.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    t.compact(spark, 2)
    assert sorted(map(tuple, t.current(spark).collect())) == after
    assert sorted(map(tuple, t.current(spark, latest=False).collect())) == after


def test_not_a_number_loses_a_tie_across_batches(spark):
    now, nan = datetime(2026, 3, 1), float("nan")
    t = jobs.fold_score_table(os.path.join(tempfile.mkdtemp(prefix="tf-keyed-"), "t"))
    for batch, score in enumerate((0.5, nan)):
        t.write_batch(spark.createDataFrame([("a", 0, score, 0.2, 0.3, now)], jobs.FOLD_SCORE_SCHEMA), batch)
    assert jobs.current_fold_scores(spark, t.path).first().Ineffective == 0.5
