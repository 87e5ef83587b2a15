"""Early stopping as a query, on the worked example and on made-up runs."""

import datetime as dt
import math
import random

import pytest

from textfold.operators import checkpoints as ck
from textfold.streaming.state_functions import early_stopping_row



def _log(spark, runs):
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for run, losses in runs.items():
        for i, loss in enumerate(losses):
            rows.append((run, 0, (i + 1) * 1500, None if loss is None else float(loss), t0 + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, "run_id string, fold int, step long, valid_loss double, logged_at timestamp")


def test_worked_example(spark):
    log = _log(spark, {"r": [1, .9994, .9988, .9985, .9984, .9983, .9982, .9981, .5]})
    r = ck.select_checkpoint(log).first()
    assert r["best_loss"] == .9988 and r["best_step"] == 4500 and r["stop_step"] == 12000 and r["n_evals"] == 8


@pytest.mark.parametrize("seed", range(5))
def test_agrees_with_plain_python(spark, seed):
    rnd = random.Random(seed)
    runs = {}
    for i in range(20):
        losses = []
        x = 1.0
        for _ in range(rnd.randint(2, 30)):
            x -= rnd.choice([0.0, 0.0005, 0.002, 0.01, -0.003])
            losses.append(rnd.choice([x, x, x, x, None, float("nan")]))
        runs[f"r{i}"] = losses
    got = {r["run_id"]: r for r in ck.select_checkpoint(_log(spark, runs)).collect()}
    for run, losses in runs.items():
        t0 = dt.datetime(2026, 3, 1)
        plain = [((i + 1) * 1500, float("nan") if v is None else v, v is None, t0 + dt.timedelta(minutes=i), 0)
                 for i, v in enumerate(losses)]
        want = early_stopping_row(run, plain)
        g = got[run]
        assert g["n_evals"] == want["n_evals"] and g["stop_step"] == want["stop_step"]
        assert g["best_step"] == want["best_step"]
        assert (g["best_loss"] is None and want["best_loss"] is None) or math.isclose(g["best_loss"], want["best_loss"])


def test_repeated_and_late_rows(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("r", 1, 1500, 0.9, t), ("r", 1, 3000, 0.8, t + dt.timedelta(hours=5)),
            ("r", 1, 3000, 0.7, t + dt.timedelta(hours=1)), ("r", 1, 1500, 0.9, t)]
    log = spark.createDataFrame(rows, "run_id string, fold int, step long, valid_loss double, logged_at timestamp")
    r = ck.select_checkpoint(log).first()
    assert r["best_loss"] == 0.7 and r["n_evals"] == 2
    s = ck.log_summary(log).first()
    assert s["n_rows"] == 4 and s["n_steps"] == 2 and s["n_repeated"] == 2
