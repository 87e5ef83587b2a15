"""Per-run state for the validation-log streams (small pandas helpers).

A run's state holds every log row delivered so far (late and repeated ones
included); a run produces one row per validation interval, so the state is
bounded by its step budget. From that state the current early-stopping choice
and the log summary are recomputed whenever new rows arrive for the run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd

PATIENCE = 5
DELTA = 0.001
STATE_SCHEMA = ("steps array<long>, losses array<double>, nulls array<boolean>, "
                "logged array<timestamp>, folds array<int>")
CHECKPOINT_SCHEMA = ("run_id string, fold int, n_evals int, best_step long, best_loss double, "
                     "stop_step long")
SUMMARY_SCHEMA = ("run_id string, fold int, n_rows long, n_steps long, n_repeated long, n_null long, "
                  "n_nan long, min_loss double, last_step long, first_logged_at timestamp, "
                  "last_logged_at timestamp")


def _merge_state(pdfs: Iterator[pd.DataFrame], state) -> list[tuple]:
    """Append newly arrived rows to the run's stored rows and save them back.

    Rows are ``(step, loss, is_null, logged_at, fold)``; ``is_null`` travels beside
    the loss because pandas shows both a null and a NaN loss as NaN.
    """
    if state.exists:
        steps, losses, nulls, logged, folds = state.get
        rows = list(zip(steps, losses, nulls, logged, folds))
    else:
        rows = []
    for p in pdfs:
        stamps = [t.to_pydatetime() for t in pd.to_datetime(p["logged_at"])]
        losses = [float(x) for x in p["valid_loss"].astype("float64")]
        rows.extend(zip(p["step"].astype("int64").tolist(), losses, p["is_null"].astype(bool).tolist(),
                        stamps, p["fold"].astype("int64").tolist()))
    state.update(tuple(list(col) for col in zip(*rows)) if rows else ([], [], [], [], []))
    return rows


def _fold_mode(rows: list[tuple]) -> int:
    counts: dict[int, int] = {}
    for r in rows:
        counts[r[4]] = counts.get(r[4], 0) + 1
    best = max(counts.values())
    return min(f for f, n in counts.items() if n == best)


def early_stopping_row(run_id: str, rows: list[tuple], patience: int = PATIENCE,
                       delta: float = DELTA) -> dict:
    """The early-stopping choice over a run's rows (one evaluation per step, in step order).

    Per step the earliest row wins, then a usable loss before a broken one, then
    the smaller loss.
    """
    kept: dict[int, tuple] = {}
    for step, loss, _, logged, _ in rows:
        broken = math.isnan(loss)
        rank = (logged, broken, 0.0 if broken else loss)
        if step not in kept or rank < kept[step][0]:
            kept[step] = (rank, loss)
    best = best_step = stop = None
    misses = n = 0
    for step in sorted(kept):
        value = kept[step][1]
        n += 1
        if not math.isnan(value) and (best is None or value <= best - delta):
            best, best_step, misses = value, step, 0
        else:
            misses += 1
            if misses >= patience:
                stop = step
                break
    return {"run_id": run_id, "fold": _fold_mode(rows), "n_evals": n, "best_step": best_step,
            "best_loss": best, "stop_step": stop}


def summary_row(run_id: str, rows: list[tuple]) -> dict:
    """The log summary of a run's rows, repeats included."""
    steps = {r[0] for r in rows}
    usable = [r[1] for r in rows if not math.isnan(r[1])]
    n_null = sum(1 for r in rows if r[2])
    n_broken = sum(1 for r in rows if math.isnan(r[1]))
    return {
        "run_id": run_id, "fold": _fold_mode(rows), "n_rows": len(rows), "n_steps": len(steps),
        "n_repeated": len(rows) - len(steps), "n_null": n_null, "n_nan": n_broken - n_null,
        "min_loss": min(usable) if usable else None, "last_step": max(steps),
        "first_logged_at": min(r[3] for r in rows), "last_logged_at": max(r[3] for r in rows)}


def checkpoint_updates(key, pdfs, state):
    rows = _merge_state(pdfs, state)
    yield pd.DataFrame([early_stopping_row(key[0], rows)])


def summary_updates(key, pdfs, state):
    rows = _merge_state(pdfs, state)
    yield pd.DataFrame([summary_row(key[0], rows)])
