"""Sample preparation jobs: essay lookup, tokenization, framing, batching and padding."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.functions.text import first_segment, hashed_tokens
from textfold.operators import models, positions
from textfold.operators import sequences as seq
from textfold.operators.rows import distinct_by_id
from textfold.session import materialize
from textfold.sources import files
from textfold.sources.tables import essays, test_passages, train_passages

log = logging.getLogger(__name__)

MAX_LEN = seq.MAX_LEN
BATCH_SIZE = 8
# Approximate quantiles: rank error at most 1 / ACCURACY of the sample count.
QUANTILE_ACCURACY = 10_000


def train_framed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return seq.framed_samples(train_passages(spark, data_dir), essays(spark, data_dir), "train", True, MAX_LEN)


def test_framed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return seq.framed_samples(test_passages(spark, data_dir), essays(spark, data_dir), "test", False, MAX_LEN)


def usable_passages(passages: DataFrame, essay_table: DataFrame, split: str, quarantine: str | None,
                    need_text: bool = True) -> DataFrame:
    """The distinct passages that samples can be made of; the others are written to ``<quarantine>/passages``.

    They are added there whole, with the ``reason`` and a ``run_id``. Without a folder they go to a
    new one in the session's checkpoint folder, and the log names it.
    """
    usable, aside = seq.check_passages(passages, essay_table, split, need_text)
    folder = quarantine or models.workspace(passages.sparkSession, "quarantine")
    files.add_to_report(aside, folder, "passages", uuid.uuid4().hex)
    log.info("passages left out are listed in %s/passages", folder)
    return usable


def attach_essay(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Each distinct labelled passage with its train-folder essay text.

    Passages without such an essay are written to ``quarantine``, see ``usable_passages``.
    """
    e = essays(spark, data_dir)
    usable = usable_passages(train_passages(spark, data_dir), e, "train", quarantine, need_text=False)
    attached, _ = seq.attach_essay(usable, e, "train", checked=True)
    return attached.select("discourse_id", "essay_id", "essay_text")


def text_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two model inputs of each labelled passage: ``type + ' ' + text`` and its essay."""
    attached, _ = seq.attach_essay(train_passages(spark, data_dir), essays(spark, data_dir), "train")
    return attached.select("discourse_id", first_segment().alias("first_text"), "essay_text")


def left_out_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled and test passage that sample preparation leaves out, and what it lacks."""
    e = essays(spark, data_dir)
    train = seq.left_out(train_passages(spark, data_dir), e, "train")
    test = seq.left_out(test_passages(spark, data_dir), e, "test")
    return (train.select(F.lit("train").alias("file"), "*")
            .unionByName(test.select(F.lit("test").alias("file"), "*",
                                     F.lit(None).cast("string").alias("discourse_effectiveness"))))


def passage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each labelled passage stands in its essay, and whether the framed sample still shows it there."""
    found = positions.passage_positions(train_passages(spark, data_dir), essays(spark, data_dir), "train", MAX_LEN)
    return found.select("discourse_id", "essay_id", "n_matches", "start_char", "end_char", "in_view")


def prepare_training_samples(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """One model sample per usable labelled passage (ids, segment ids, label, length).

    Passages without a text or an essay are written to ``quarantine``, see ``usable_passages``.
    """
    e = essays(spark, data_dir)
    usable = usable_passages(train_passages(spark, data_dir), e, "train", quarantine)
    return seq.prepare_samples(usable, e, "train", True, checked=True)[0]


def tokenize_pairs(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Hashed token ids and segment ids of each usable test passage and its essay.

    Passages without a text or an essay are written to ``quarantine``, see ``usable_passages``.
    """
    e = essays(spark, data_dir)
    usable = usable_passages(test_passages(spark, data_dir), e, "test", quarantine)
    return seq.prepare_samples(usable, e, "test", False, checked=True)[0].drop("label")


def tokenize_pairs_subword(spark: SparkSession, data_dir: str, factory=None) -> DataFrame:
    """Subword token ids of every usable passage pair, labelled and test, with segment ids.

    ``factory`` builds the tokenizer (default: the public 50k byte-level BPE);
    ``split`` tells which file and essay folder a sample came from.
    """
    from textfold.functions.subword import byte_level_bpe
    factory = factory or byte_level_bpe()
    e = essays(spark, data_dir)
    train, _ = seq.subword_samples(train_passages(spark, data_dir), e, factory, "train", True)
    test, _ = seq.subword_samples(test_passages(spark, data_dir), e, factory, "test", False)
    return (train.select(F.lit("train").alias("split"), "*")
            .unionByName(test.select(F.lit("test").alias("split"), "*")))


def frame_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples framed to 1,024 ids with an all-ones mask."""
    framed, _ = train_framed(spark, data_dir)
    return framed.select("discourse_id", "ids", seq.ones_like("ids").alias("mask"),
                         F.col("label").alias("targets"))


def sort_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples ranked by untruncated token count, then id."""
    framed, _ = train_framed(spark, data_dir)
    return seq.sort_by_length(framed)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-sorted training samples cut into consecutive batches of eight."""
    framed, _ = train_framed(spark, data_dir)
    return seq.assign_batches(seq.sort_by_length(framed), BATCH_SIZE).select("discourse_id", "rank", "batch_id")


def collate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per training batch: padded ids, masks and targets in rank order."""
    framed, _ = train_framed(spark, data_dir)
    return seq.collate_batches(framed, BATCH_SIZE)


def pad_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples padded on the right to the longest row of their batch."""
    return seq.batch_rows(collate_batches(spark, data_dir))


def build_padded_batches(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The prediction path's batches: test samples framed, length-sorted, cut and padded.

    Passages without a text or an essay are written to ``quarantine``, see ``usable_passages``.
    """
    e = essays(spark, data_dir)
    usable = usable_passages(test_passages(spark, data_dir), e, "test", quarantine)
    framed, _ = seq.framed_samples(usable, e, "test", False, MAX_LEN, checked=True)
    return seq.collate_batches(framed, BATCH_SIZE)


def padding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding of length-sorted batches of eight against batches in id order."""
    framed, _ = train_framed(spark, data_dir)
    lengths = materialize(framed.select("discourse_id", "n_tokens", "ids"))
    return seq.padding_overhead(lengths, BATCH_SIZE)


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = train_framed(spark, data_dir)
    test, _ = test_framed(spark, data_dir)
    return (train.select(F.lit("train").alias("split"), "n_tokens")
            .unionByName(test.select(F.lit("test").alias("split"), "n_tokens")))


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: samples over the 1,024-id frame and the essay tokens framing cuts off."""
    limit = MAX_LEN - 2
    over = F.col("n_tokens") > F.lit(limit)
    return _lengths(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(over).alias("n_truncated"),
        F.coalesce(F.sum(F.when(over, F.col("n_tokens") - F.lit(limit))), F.lit(0)).cast("bigint")
        .alias("tokens_dropped"),
        F.max("n_tokens").cast("int").alias("max_n_tokens"))


def token_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sample lengths per split."""
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = _lengths(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_samples"), F.max("n_tokens").cast("int").alias("max_n_tokens"),
        q.alias("q"))
    return agg.select("split", "n_samples", "max_n_tokens",
                      *(F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q50", "q90", "q99"])))


def hashed_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of hashed tokens of ``type + ' ' + text`` per distinct labelled passage."""
    rows = seq.passage_rows(train_passages(spark, data_dir), True).filter(
        F.col("discourse_text").isNotNull())
    return bag_of_tokens(rows)


def bag_of_tokens(rows: DataFrame) -> DataFrame:
    """Sorted distinct token ids of the first segment and aligned counts."""
    toks = rows.select("discourse_id", "label", F.array_sort(hashed_tokens(first_segment())).alias("t"))
    distinct = toks.withColumn("token_ids", F.array_distinct("t"))
    counts = F.transform("token_ids", lambda u: F.size(F.filter("t", lambda x: x == u)).cast("int"))
    return distinct.select("discourse_id", "token_ids", counts.alias("counts"), "label")


def unlabelled_bag_of_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_by_id(test_passages(spark, data_dir)).filter(F.col("discourse_text").isNotNull())
    return bag_of_tokens(rows.withColumn("label", F.lit(None).cast("int")))
