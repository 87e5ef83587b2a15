"""Pooling, heads and losses against the worked examples and NumPy."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from textfold.functions import vectors as fv
from textfold.operators import sequences as seq
from textfold.operators import vectors as vec
from textfold.plans import vector_jobs
from textfold.sources.tables import table


def test_masked_mean_examples(spark):
    df = spark.createDataFrame([([[1.0, 2.0], [3.0, 6.0], [9.0, 9.0]], [1, 1, 0]),
                                ([[1.0, 2.0], [3.0, 6.0], [9.0, 9.0]], [0, 0, 0])], "h array<array<double>>, m array<int>")
    got = [r[0] for r in df.select(vec.masked_mean("h", "m")).collect()]
    assert got == [[2.0, 4.0], [0.0, 0.0]]


def _toy_vocab(spark):
    return spark.createDataFrame([(0, [0.0, 0.0]), (1, [1.0, 2.0]), (2, [3.0, 6.0]), (3, [9.0, 9.0])],
                                 "token_id int, vector array<float>")


def test_attention_with_zero_v_is_plain_mean(spark):
    vocab = _toy_vocab(spark)
    heads = spark.createDataFrame([(0, [0.5, -0.2], 0.1, 0.0), (1, [0.3, 0.9], -0.4, 0.0)],
                                  "unit int, w array<double>, b double, v double")
    df = spark.createDataFrame([("e", "train", [1, 2, 3])], "essay_id string, split string, ids array<int>")
    for method in ("lookup", "explode"):
        got = vec.attention_pool(df, vocab, heads, method=method).first()["pooled"]
        assert np.allclose(got, [4.333333, 5.666667], atol=1e-6)


def test_mean_pool_methods_agree_and_ignore_padding(spark):
    vocab = _toy_vocab(spark)
    df = spark.createDataFrame([("a", [1, 2, 3]), ("b", [3]), ("c", [1, 1, 2, 3, 3, 3])],
                               "discourse_id string, ids array<int>")
    a = {r[0]: r[1] for r in vec.mean_pool(df, vocab, method="lookup").collect()}
    b = {r[0]: r[1] for r in vec.mean_pool(df, vocab, method="explode").collect()}
    for k in a:
        assert np.allclose(a[k], b[k])
    assert np.allclose(a["a"], [13 / 3, 17 / 3])


@pytest.mark.parametrize("part_bytes", [1 << 20, 2000])
@pytest.mark.parametrize("v", [0.0, 1.0, 900.0])
def test_parts_of_a_vocabulary_pool_like_the_whole(spark, part_bytes, v):
    rng = np.random.default_rng(4)
    vocab = spark.createDataFrame([(i, rng.normal(size=5).tolist()) for i in range(0, 300, 3)] + [(900, [1.0, None])],
                                  "token_id int, vector array<double>")
    # With v = 900 the scores lie so far apart that weights relative to another part's top vanish.
    heads = spark.createDataFrame([(0, [0.5, -0.2, 1.0, 0.3, 0.1], 0.1, v)], "unit int, w array<double>, b double, v double")
    rows = [(f"d{i}", "train", [int(x) for x in rng.integers(0, 320, n)]) for i, n in enumerate([0, 1, 1, 2, 5, 50, 900, 900])]
    df = spark.createDataFrame(rows + [("x", "test", [900, 900, 1])], "essay_id string, split string, ids array<int>")
    for pool in (lambda **kw: vec.mean_pool(df, vocab, ("essay_id", "split"), **kw), lambda **kw: vec.attention_pool(df, vocab, heads, **kw)):
        whole = {tuple(r[:2]): r.pooled for r in pool(method="lookup").collect()}
        parts = {tuple(r[:2]): r.pooled for r in pool(method="parts", part_bytes=part_bytes).collect()}
        assert whole.keys() == parts.keys() and all(np.allclose(whole[k], parts[k]) for k in whole)


def test_softmax_and_cross_entropy_examples(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 2)], "z array<double>, y int")
    r = df.select(fv.softmax("z").alias("p"), vec.cross_entropy("z", "y").alias("l")).first()
    assert np.allclose(r["p"], [0.090031, 0.244728, 0.665241], atol=1e-6)
    assert abs(r["l"] - 0.407606) < 1e-6


def test_log_loss_example(spark):
    df = spark.createDataFrame([([0.6, 0.2, 0.2], 0), ([0.45, 0.1, 0.45], 1), ([0.5, 1 / 3, 1 / 6], 2)],
                               "probs array<double>, label int")
    assert abs(vec.log_loss(df).first()["log_loss"] - 1.535057) < 1e-6


def test_softmax_is_stable(spark):
    df = spark.createDataFrame([([1000.0, 0.0, -1000.0],)], "z array<double>")
    p = df.select(fv.softmax("z")).first()[0]
    assert math.isclose(sum(p), 1.0) and p[0] == 1.0


def test_head_probabilities_sum_to_one(spark):
    rows = vector_jobs.head_probabilities(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert abs(r["p_ineffective"] + r["p_adequate"] + r["p_effective"] - 1) < 1e-9
        probs = [r["p_ineffective"], r["p_adequate"], r["p_effective"]]
        assert r["predicted"] == probs.index(max(probs))


def test_vocabulary_matrix_is_size_checked(spark):
    with pytest.raises(ValueError):
        vec.vocabulary_matrix(table(spark, data_dir("sf0.001"), "token_vectors"), max_rows=10)


def test_heads_are_averaged(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [3.0, 2.0, 1.0], 2)],
                               "a array<double>, b array<double>, c array<double>, y int")
    r = vec.class_probabilities(df, "a", "b").first()["probs"]
    assert np.allclose(r, [0.090031, 0.244728, 0.665241], atol=1e-6)
    two = df.select(vec.cross_entropy("a", "y", "c").alias("l")).first()["l"]
    assert abs(two - (0.407606 + 2.407606) / 2) < 1e-6


def test_callable_encoder_pools_like_the_vector_table(spark):
    def _lookup_encoder():
        table = np.array([[0.0, 0.0], [1.0, 2.0], [3.0, 6.0], [9.0, 9.0]])
        return lambda ids: [table[x] for x in ids]

    vocab = _toy_vocab(spark)
    df = spark.createDataFrame([("a", [1, 2, 3]), ("b", [3]), ("c", [1, 1, 2, 3, 3, 3])],
                               "discourse_id string, ids array<int>")
    want = {r[0]: r[1] for r in vec.mean_pool(df, vocab).collect()}
    got = {r[0]: r[1] for r in vec.encode_and_pool(df, _lookup_encoder, 2).collect()}
    assert want.keys() == got.keys()
    for k in want:
        assert np.allclose(want[k], got[k])


def test_attention_weights_are_relative_to_the_row(spark):
    # Token 9 scores 40 above the others; a row without it must still get a full softmax.
    vocab = spark.createDataFrame([(1, [-0.5, 1.0]), (2, [-0.5, 3.0]), (2_000_000_000, [50.0, 0.0])],
                                  "token_id int, vector array<float>")
    head = spark.createDataFrame([([1.0, 0.0], 0.0, 40.0)], "w array<double>, b double, v double")
    df = spark.createDataFrame([("a", [1, 2, 7]), ("b", [1, 2_000_000_000]), ("c", [7]), ("d", [])], "essay_id string, ids array<int>")
    got = {r[0]: r[1] for r in vec.attention_pool(df, vocab, head, keys=("essay_id",)).collect()}
    assert np.allclose(got["a"], [-0.5, 2.0]) and np.allclose(got["b"], [50.0, 0.0])
    assert got["c"] == got["d"] == [0.0, 0.0]


def test_large_vocabulary_gives_the_same_pools(spark, monkeypatch):
    d = data_dir("sf0.001")
    framed = vector_jobs.essay_framed(spark, d).limit(20).persist()
    words, attention = (table(spark, d, t) for t in ("token_vectors", "attention_weights"))

    def pools():
        found = (vec.mean_pool(framed, words, ("essay_id", "split")).collect()
                 + vec.attention_pool(framed, words, attention).collect())
        return {(i // 20, r["essay_id"], r["split"]): r["pooled"] for i, r in enumerate(found)}

    small = pools()
    n_positions = vec.encode_tokens(framed, words, "essay_id").count()
    monkeypatch.setattr(vec, "MAX_VOCAB_BYTES", 1000)
    large = pools()
    assert small.keys() == large.keys() and len(small) == 40
    for key, vector in small.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(vector, large[key], strict=True))
    assert vec.encode_tokens(framed, words, "essay_id").count() == n_positions


@pytest.mark.parametrize("scored", [False, True])
def test_sums_of_recurring_ids(monkeypatch, scored):
    # Made-up rows with unknown ids, an empty row and two equal ones.
    draw = np.random.default_rng(1)
    vocabulary = vec.Vocabulary(np.arange(0, 100, 2), draw.normal(size=(50, 8)))
    rows = [draw.integers(0, 110, n) for n in (300, 0, 1, 40, 7)]
    rows.append(rows[0])
    scores = draw.normal(size=50) if scored else None
    counted = vec._weighted(rows, vocabulary, scores)
    monkeypatch.setattr(vec, "_COUNTED_IDS", 0)
    for one, other in zip(counted, vec._weighted(rows, vocabulary, scores)):
        np.testing.assert_allclose(one, other, rtol=1e-12, atol=1e-12)
    assert (counted[0][0] == counted[0][5]).all()


def test_essays_are_summed_once_for_their_passages(spark):
    # Made-up essays, one longer than the frame; passages of several lengths, without text and without essay.
    essays = spark.createDataFrame([("long", "train", "a b c d e " * 300), ("short", "train", "f g h"), ("empty", "train", "")],
                                   "essay_id string, split string, essay_text string")
    rows = [(f"{e}{n}", e, None if n is None else "w x " * n, "T", "Adequate")
            for e in ("long", "short", "empty", "none") for n in (0, 1, 1, 7, 600, None)]
    passages = spark.createDataFrame(rows, "discourse_id string, essay_id string, discourse_text string, "
                                           "discourse_type string, discourse_effectiveness string")
    vocab = spark.createDataFrame([(i, np.random.default_rng(i).normal(size=4).tolist()) for i in range(0, 500, 3)],
                                  "token_id int, vector array<double>")
    sums = vec.prefix_sums(spark, vec.vocabulary_matrix(vocab))
    apart = seq.framed_samples(passages, essays, essay_sums=sums)[0]
    whole = seq.framed_samples(passages, essays)[0]
    sizes = {r[0]: r[1:] for r in whole.select("discourse_id", F.size("ids"), "n_tokens").collect()}
    assert len(sizes) == 12
    assert sizes == {r[0]: r[1:] for r in apart.select("discourse_id", F.size("ids") + F.col("essay_kept"), "n_tokens").collect()}
    got = {r.discourse_id: r.features for r in vector_jobs.sample_features(passages, essays, vocab)[0].collect()}
    want = {r.discourse_id: r.pooled for r in vec.mean_pool(whole, vocab).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-12, atol=1e-12) for k in want)


def test_types_travel_with_the_losses(spark):
    plan = vector_jobs.cross_entropy(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


@pytest.mark.parametrize("checked", [False, True])
def test_stored_sums_give_the_same_features(spark, shuffled_joins, checked):
    # Made-up essays, one longer than the frame; passages of several lengths, without text and without essay.
    essays = spark.createDataFrame([("long", "train", "a b c d e " * 300), ("short", "train", "f g h"), ("empty", "train", "")],
                                   "essay_id string, split string, essay_text string")
    rows = [(f"{e}{n}", e, None if n is None else "w x " * n, "T", "Adequate")
            for e in ("long", "short", "empty", "none") for n in (0, 1, 7, 300, 600, None)]
    passages = spark.createDataFrame(rows, "discourse_id string, essay_id string, discourse_text string, "
                                           "discourse_type string, discourse_effectiveness string")
    vocab = spark.createDataFrame([(i, np.random.default_rng(i).normal(size=4).tolist()) for i in range(0, 500, 3)],
                                  "token_id int, vector array<double>")
    stored, matrix = vector_jobs.stored_passages(passages, vocab, checked)
    assert "discourse_text" not in stored.columns and stored.count() == len(rows)
    found, quarantined = vector_jobs.sample_features(stored, essays, vocab, matrix=matrix)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Essays are tokenized and summed; no passage travels to Python again, and no list is searched for its sum.
    assert plan.count("ArrowEvalPython") == 2 and "array_position" not in plan
    got = {r.discourse_id: r.features for r in found.collect()}
    want = {r.discourse_id: r.pooled for r in vec.mean_pool(seq.framed_samples(passages, essays)[0], vocab).collect()}
    assert len(want) == 15 and got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], rtol=1e-12, atol=1e-12) for k in want)
    assert {r.discourse_id for r in quarantined.collect()} == {r[0] for r in rows} - want.keys()


def test_stored_passages_refuse_different_rows_with_one_id(spark):
    schema = "discourse_id string, essay_id string, discourse_text string, discourse_type string, discourse_effectiveness string"
    vocab = _toy_vocab(spark)
    # Texts with the same words still differ.
    rows = [("1", "e", "x y", "T", "Adequate"), ("1", "e", "x y", "T", "Adequate"), ("1", "e", "x  y", "T", "Adequate")]
    assert vector_jobs.stored_passages(spark.createDataFrame(rows[:2], schema), vocab)[0].count() == 1
    with pytest.raises(Exception, match="different rows share the id 1"):
        vector_jobs.stored_passages(spark.createDataFrame(rows, schema), vocab)
