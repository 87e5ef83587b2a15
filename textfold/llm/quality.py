"""Document quality by hierarchical empirical Bayes.

A document's own evidence is the summed log odds of the features it holds (words, and the
shapes of their ends, such as ``!!`` or ``|``, and how often it repeats a word at once), learned from labelled documents. It is combined
with what is known about where the document comes from: each host's share of bad documents is
shrunk toward the share of the whole corpus, and each path's share toward its host's, the more
so the fewer documents there are. Both levels are grouped sums over all documents.

Two traits are learned apart, low quality and toxicity; a document is rejected for either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.common import flat_text, passes, stored
from textfold.llm.windows import mix, word_values, words
from textfold.sources.tables import table

TRAITS = ("poor", "toxic")
# Features are counted in this many bins, which also bounds the model's size.
WORD_BINS, SHAPE_BINS = 1 << 16, 1 << 12
# Labelled documents that the evidence is learned from, at most (chosen by a hash of their ids).
TRAINING_DOCUMENTS = 20_000
# Weight of the penalty on the evidence's size.
PENALTY = 0.002
# Documents that a site must have for its own share to weigh as much as the level above.
SITE_WEIGHT = 50.0

_REPEATED = (0.02, 0.1, 0.25, 0.5)
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 97, 65, 48, 97
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[48:58] = _LETTER[128:] = True


def features(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as pairs of arrays: text number and bin.

    Words count without upper case and punctuation at their ends; shapes are the kinds
    of a word's last three characters. One more feature is the share of words that
    repeat the word before, in five steps.
    """
    starts, ends = words(data, edges)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts = np.searchsorted(edges, starts, "right") - 1
    shape = np.zeros(len(starts), np.uint64)
    for back in (1, 2, 3):
        there = ends - back >= starts
        shape = shape * np.uint64(256) + np.where(there, _CLASS[data[np.maximum(ends - back, 0)]], np.uint64(0))
    lower = _LOWER[data]
    letters = _LETTER[lower]
    core = ends.copy()
    for _ in range(4):
        core -= (core > starts + 1) & ~letters[core - 1]
    values = word_values(lower, starts, core)
    again = np.append(False, (values[1:] == values[:-1]) & (texts[1:] == texts[:-1]))
    held = np.unique(texts)
    share = np.bincount(texts, again)[held] / np.bincount(texts)[held]
    bins = np.concatenate([mix(values) % np.uint64(WORD_BINS), mix(shape) % np.uint64(SHAPE_BINS - 5) + np.uint64(WORD_BINS),
                           (WORD_BINS + SHAPE_BINS - 1 - np.searchsorted(_REPEATED, share)).astype(np.uint64)]).astype(np.int64)
    pairs = np.unique(np.concatenate([texts, texts, held]) * (WORD_BINS + SHAPE_BINS) + bins)
    return pairs // (WORD_BINS + SHAPE_BINS), pairs % (WORD_BINS + SHAPE_BINS)


def train_evidence(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that each feature bin adds for each trait, and the log odds without any feature.

    ``labels`` has ``doc_id``, ``quality`` (0: poor) and ``toxic`` (1: toxic); rows with a
    null are left out, and at most ``most`` documents are used. Their number is bounded, so the
    labels travel to the documents and no text is moved. Both models are logistic
    regressions whose penalty leaves most features at zero.
    """
    known = labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(known), "doc_id").select(
        "text", (F.col("quality") == 0).cast("double").alias("poor"), (F.col("toxic") == 1).cast("double").alias("toxic"))

    def run(batches):
        for batch in batches:
            data, edges = flat_text(batch.column(0))
            for i, j in passes(edges):
                text, bins = features(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(j - i + 1)), pa.int32()),
                                                 pa.array(bins, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1)[i:j], batch.column(2)[i:j], lists], names=[*TRAITS, "bins"])

    size = WORD_BINS + SHAPE_BINS
    vector = F.udf(lambda bins: Vectors.sparse(size, bins, [1.0] * len(bins)), VectorUDT())
    rows = stored(chosen.mapInArrow(run, "poor double, toxic double, bins array<int>"))
    rows = rows.select(*TRAITS, vector("bins").alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    weights, prior = np.zeros((size, len(TRAITS))), np.full(len(TRAITS), -30.0)
    for t, trait in enumerate(TRAITS):
        if rows.select(trait).distinct().count() == 2:
            model = LogisticRegression(labelCol=trait, regParam=PENALTY, elasticNetParam=1.0, maxIter=30).fit(rows)
            weights[:, t], prior[t] = model.coefficients.toArray(), model.intercept
    rows.unpersist()
    return weights, prior


def evidence(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and each trait's summed log odds for every row."""
    weights = weights.astype(np.float32)

    def run(batches):
        for batch in batches:
            data, edges = flat_text(batch.column(3))
            sums = np.zeros((len(edges) - 1, len(TRAITS)))
            for i, j in passes(edges):
                text, bins = features(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i])
                for t in range(len(TRAITS)):
                    sums[i:j, t] = np.bincount(text, weights[bins, t], j - i)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), *(pa.array(sums[:, t]) for t in range(len(TRAITS)))],
                                             names=["doc_id", "host", "path", *TRAITS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "host", "path", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, host string, path string, poor double, toxic double")


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))


def classify(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None,
             site_weight: float = SITE_WEIGHT) -> DataFrame:
    """Chance of each trait for every row, and whether to keep the document.

    Returns ``doc_id``, ``host``, ``path``, ``poor``, ``toxic`` (chances from 0 to 1) and ``keep``.
    ``host`` and ``path`` default to the columns ``source`` and ``lang``: a source's section in one language.
    A null host or path is a site of its own, a null text is empty and judged by its site alone, and
    repeated rows are scored alike. Without usable labels every document is kept.
    """
    placed = docs.select("doc_id", "text", (F.col("source") if host is None else host).cast("string").alias("host"),
                         (F.col("lang") if path is None else path).cast("string").alias("path"))
    weights, prior = train_evidence(docs, labels)
    own = stored(evidence(placed, weights))
    bad = [_chance(F.col(t) + float(prior[i])) for i, t in enumerate(TRAITS)]
    paths = own.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(b).alias(t) for b, t in zip(bad, TRAITS)))
    paths = stored(paths)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(f"host_{c}") for c in ("n", *TRAITS)))
    whole = paths.agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", *TRAITS))).first()
    sites = paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"])

    def log_odds(share: Column) -> Column:
        share = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(share / (1 - share))

    for i, t in enumerate(TRAITS):
        top = float((whole[f"all_{t}"] or 0.0) / max(whole["all_n"] or 0, 1))
        at_host = (F.col(f"host_{t}") + site_weight * top) / (F.col("host_n") + site_weight)
        at_path = (F.col(t) + site_weight * at_host) / (F.col("n") + site_weight)
        sites = sites.withColumn(f"shift_{t}", log_odds(at_path) - log_odds(F.lit(top)))
    sites = sites.select(F.col("host").alias("h"), F.col("path").alias("p"), *(f"shift_{t}" for t in TRAITS))
    scored = own.join(sites, own["host"].eqNullSafe(sites["h"]) & own["path"].eqNullSafe(sites["p"]))
    chances = [_chance(F.col(t) + float(prior[i]) + F.col(f"shift_{t}")).alias(t)
               for i, t in enumerate(TRAITS)]
    return scored.select("doc_id", "host", "path", *chances).withColumn("keep", (F.col("poor") < 0.5) & (F.col("toxic") < 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is poor or toxic, and whether it is kept."""
    return classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).withColumnsRenamed(
        {"host": "source", "path": "lang"})


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those rejected as poor or toxic; all columns stay, and so do rows with a null id."""
    rejected = classify(docs, table(spark, data_dir, "labels")).where(~F.col("keep")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
