"""Settled labels, essay reports and the list of essays to label next, against plain Python on the stored tables."""

import math
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from textfold.plans import audit_jobs, sample_jobs, score_jobs
from textfold.sources import files, tables

CLASSES = score_jobs.CLASSES
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def kept_scores(spark, d):
    """Per passage and fold the latest usable probabilities."""
    best = {}
    for r in tables.table(spark, d, "fold_scores").collect():
        probs = tuple(r[c] for c in CLASSES)
        if None not in probs:
            key, rank = (r.discourse_id, r.fold), (r.scored_at, tuple(-p for p in probs))
            if key not in best or rank > best[key]:
                best[key] = rank
    found = defaultdict(list)
    for (name, _), (_, probs) in best.items():
        found[name].append([-p for p in probs])
    return found


def means(folds):
    return [sum(p) / len(folds) for p in zip(*folds)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_are_settled_by_majority(spark, tmp_path, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in tables.train_passages(spark, d).distinct().collect()]
    votes = defaultdict(Counter)
    for *_, text, kind, label in rows:
        if text is not None:
            votes[kind, text][label] += 1
    want = []
    for *own, text, kind, label in rows:
        lead = [c for c, n in votes[kind, text].items() if n == max(votes[kind, text].values())]
        want.append((*own, text, kind, lead[0] if len(lead) == 1 else label, label, len(lead) > 1))
    got = audit_jobs.settle_label_conflicts(spark, d, str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and any(r[5] != r[4] for r in want)
    read = files.read_discourses(spark, f"{tmp_path}/passages")
    assert sorted(map(tuple, read.collect()), key=str) == sorted((r[:5] for r in want), key=str)
    assert files.read_discourses(spark, f"{tmp_path}/tied").count() == sum(r[6] for r in want)


@SCALES
def test_essay_report(spark, scale):
    d = data_dir(scale)
    scores = kept_scores(spark, d)
    places = sample_jobs.positions.passage_positions(tables.test_passages(spark, d), tables.essays(spark, d), "test").collect()
    want = defaultdict(list)
    for r in places:
        rating = None
        if r.discourse_id in scores:
            probs = means(scores[r.discourse_id])
            rating = next(c for c, p in zip(CLASSES, probs) if p >= max(probs) - 1e-9)
        order = (r.start_char is None, r.start_char or 0, r.discourse_id, r.discourse_type, r.discourse_text)
        want[r.essay_id].append((order, (r.discourse_id, r.discourse_type, r.start_char, r.end_char, rating)))
    got = {r[0]: list(zip(*r[1:])) for r in score_jobs.essay_report(spark, d).collect()}
    assert got == {essay: [entry for _, entry in sorted(own, key=lambda x: x[0])] for essay, own in want.items()}


@SCALES
def test_essays_to_label_next(spark, tmp_path, scale):
    def entropy(probs):
        return -sum(p * math.log(p) for p in probs if p > 0)

    d = data_dir(scale)
    scores = {name: entropy(means(folds)) - sum(map(entropy, folds)) / len(folds) for name, folds in kept_scores(spark, d).items()}
    filed = {r.essay_id for r in tables.essays(spark, d).filter("split = 'test'").collect()}
    filed -= {r.essay_id for r in tables.train_passages(spark, d).collect()}
    want = defaultdict(list)
    for r in tables.test_passages(spark, d).distinct().collect():
        if r.discourse_text is not None and r.essay_id in filed:
            want[r.essay_id].append(scores.get(r.discourse_id))
    want = {e: own for e, own in want.items() if any(x is not None for x in own)}
    got = score_jobs.essays_to_label_next(spark, d, str(tmp_path / "next")).collect()
    assert {r.essay_id for r in got} == want.keys()
    for r in got:
        known = [x for x in want[r.essay_id] if x is not None]
        assert (r.n_passages, r.n_scored) == (len(want[r.essay_id]), len(known))
        assert math.isclose(r.disagreement, sum(known) / len(known), abs_tol=2e-9)
    listed = [float(r.disagreement) for r in files.read_csv_text(spark, str(tmp_path / "next"), ["disagreement"]).collect()]
    assert listed == sorted(listed, reverse=True)
