"""Approximate answers stay within their stated error bounds."""

from pyspark.sql import functions as F

from conftest import data_dir
from textfold.plans import audit_jobs, sample_jobs
from textfold.sources.tables import train_passages


def test_frequent_texts_bounds(spark):
    d = data_dir("sf0.01")
    df = train_passages(spark, d).filter(F.col("discourse_text").isNotNull())
    n = df.count()
    exact = {r[0]: r[1] for r in df.groupBy("discourse_text").count().collect()}
    got = {r[0]: r[1] for r in audit_jobs.approx_frequent_texts(spark, d).collect()}
    for text, c in exact.items():
        if c >= 0.001 * n:
            assert text in got
    for text, est in got.items():
        assert exact[text] >= 0.0005 * n
        assert abs(est - exact[text]) <= 0.0005 * n


def test_distinct_texts_within_five_percent(spark):
    d = data_dir("sf0.01")
    df = train_passages(spark, d)
    exact = {r[0]: r[1] for r in df.groupBy("discourse_type").agg(F.count_distinct("discourse_text")).collect()}
    for r in audit_jobs.approx_distinct_texts_by_type(spark, d).collect():
        assert abs(r["approx_distinct_texts"] - exact[r["discourse_type"]]) <= 0.05 * exact[r["discourse_type"]]


def test_token_quantiles_within_one_percent(spark):
    d = data_dir("sf0.01")
    lengths = {}
    train, _ = sample_jobs.train_framed(spark, d)
    test, _ = sample_jobs.test_framed(spark, d)
    lengths["train"] = sorted(r[0] for r in train.select("n_tokens").collect())
    lengths["test"] = sorted(r[0] for r in test.select("n_tokens").collect())
    for r in sample_jobs.token_length_quantiles_approx(spark, d).collect():
        vals = lengths[r["split"]]
        n = len(vals)
        assert r["n_samples"] == n and r["max_n_tokens"] == vals[-1]
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
