"""Jobs over token vectors: encoding, pooling and scoring with fixed heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.functions.text import CLS_ID, SEP_ID, hashed_tokens
from textfold.functions.vectors import argmax
from textfold.operators import sequences as seq
from textfold.operators import vectors as vec
from textfold.operators.rows import spread
from textfold.plans.sample_jobs import MAX_LEN, train_framed
from textfold.sources import files
from textfold.sources.tables import essays, table, test_passages, train_passages

PROBS = ["p_ineffective", "p_adequate", "p_effective"]
CLASS_COLUMNS = ["Ineffective", "Adequate", "Effective"]


def token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "token_vectors")


def head_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "head_weights")


def essay_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every essays row framed on its own: ``[1] + first 1,022 ids + [2]``."""
    e = spread(essays(spark, data_dir))
    return e.select("essay_id", "split", seq.frame_ids(hashed_tokens("essay_text"), MAX_LEN).alias("ids"))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per framed position of every training sample: the token id and its frozen vector."""
    framed, _ = train_framed(spark, data_dir)
    return vec.encode_tokens(framed, token_vectors(spark, data_dir))


def mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per essay: the mean of its framed token vectors."""
    return vec.mean_pool(essay_framed(spark, data_dir), token_vectors(spark, data_dir),
                         keys=("essay_id", "split"))


def attention_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per essay, weighted by the given attention head's scores."""
    return vec.attention_pool(essay_framed(spark, data_dir), token_vectors(spark, data_dir),
                              table(spark, data_dir, "attention_weights"), keys=("essay_id", "split"))


def linear_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class logits per essay from its mean-pooled vector and the given head."""
    pooled = mean_pool(spark, data_dir)
    return vec.linear_logits(pooled, head_weights(spark, data_dir)).select("essay_id", "split", "logits")


def stored_passages(passages: DataFrame, vectors: DataFrame, checked: bool = False
                    ) -> tuple[DataFrame, vec.Vocabulary | None]:
    """Distinct passages stored for ``sample_features``, and the ``matrix`` to pass with them.

    Their texts are tokenized and summed in one pass, unless the vocabulary is too large for every task;
    then only their token ids are stored. ``checked`` as in ``tokenized_passages``.
    """
    matrix = vec.small_vocabulary(vectors)
    sums = matrix and vec.framed_sums(passages.sparkSession, matrix, MAX_LEN - 2, (CLS_ID, SEP_ID))
    return seq.tokenized_passages(passages, checked, sums), matrix


def sample_features(passages: DataFrame, essay_table: DataFrame, vectors: DataFrame, labelled: bool = True,
                    carry: Sequence[str] = (), out: str = "features", checked: bool = False,
                    matrix: vec.Vocabulary | None = None) -> tuple[DataFrame, DataFrame]:
    """``discourse_id``, ``label`` if there is one, and the mean framed token vector of each sample.

    Each essay's vectors are summed once for all its passages, unless the vocabulary is too large for
    every task. Also returns the quarantined passages. ``carry`` and ``checked`` as in ``framed_samples``.
    """
    matrix = matrix or vec.small_vocabulary(vectors)
    sums = matrix and vec.prefix_sums(passages.sparkSession, matrix)
    framed, quarantined = seq.framed_samples(passages, essay_table, "train" if labelled else "test", labelled, MAX_LEN,
                                             checked=checked, essay_sums=sums, carry=carry)
    keys = ("discourse_id", *(["label"] if labelled else []), *carry)
    if "first_sum" in framed.columns:
        # Bound to a struct, so that the number of positions is worked out once for a sample and not for each component.
        sample = F.struct("first_sum", "essay_sum", (F.col("first_kept") + F.col("essay_kept")).cast("double").alias("n"))
        mean = F.transform(F.array(sample), lambda s: F.zip_with(s["first_sum"], s["essay_sum"], lambda a, b: (a + b) / s["n"]))
        return framed.select(*keys, mean[0].alias(out)), quarantined
    return vec.mean_pool(framed, vectors, keys=keys, out=out, matrix=matrix,
                         summed=("essay_sum", "essay_kept") if sums else None), quarantined


def pooled_features(spark: SparkSession, data_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """A fixed-length feature vector per labelled passage, the classifier's input."""
    return sample_features(train_passages(spark, data_dir), essays(spark, data_dir), token_vectors(spark, data_dir),
                           carry=carry)[0]


def _head_scores(spark: SparkSession, data_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    feats = pooled_features(spark, data_dir, carry)
    logits = vec.linear_logits(feats, head_weights(spark, data_dir), vec="features")
    return vec.class_probabilities(logits)


def head_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted class of each labelled passage under the given head."""
    scored = _head_scores(spark, data_dir)
    return scored.select("discourse_id", "label", *(F.col("probs")[i].alias(c) for i, c in enumerate(PROBS)),
                         argmax("probs").alias("predicted"))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the head's logits against the labels, per passage type."""
    scored = _head_scores(spark, data_dir, ["discourse_type"]).select(
        "discourse_type", vec.cross_entropy("logits", "label").alias("loss"))
    return (scored.groupBy("discourse_type")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.avg("loss").alias("mean_loss")))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass log loss of the given head over all labelled samples."""
    return vec.log_loss(_head_scores(spark, data_dir))


def score_passages(passages: DataFrame, essay_table: DataFrame, vectors: DataFrame, head: DataFrame,
                   matrix=None) -> tuple[DataFrame, DataFrame]:
    """Head probabilities of every usable test passage, and the quarantined passages.

    Framing, mean pooling of the framed token vectors, head logits and softmax;
    ``matrix`` is the vocabulary matrix when the caller already holds it.
    """
    pooled, quarantined = sample_features(passages, essay_table, vectors, False, out="pooled", matrix=matrix)
    probs = vec.class_probabilities(vec.linear_logits(pooled, head))
    scores = probs.select("discourse_id", *(F.col("probs")[i].alias(c) for i, c in enumerate(CLASS_COLUMNS)))
    return scores, quarantined


def score_test_passages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Head probabilities of every usable test passage, and the quarantined passages."""
    return score_passages(test_passages(spark, data_dir), essays(spark, data_dir),
                          token_vectors(spark, data_dir), head_weights(spark, data_dir))


def fill_template(scores: DataFrame, template: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Template ids with scores (placeholders discarded), and template ids without any."""
    ids = template.select("discourse_id")
    filled = ids.join(scores, "discourse_id")
    unmatched = ids.join(scores.select("discourse_id"), "discourse_id", "left_anti")
    return filled, unmatched


def score_with_fixed_head(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every test passage scored end to end with the fixed vectors and head, by template id.

    With ``output`` the prediction table is written to ``<output>/predictions`` as CSV
    with a header, and the template ids without a usable passage to
    ``<output>/unmatched``.
    """
    scores, _ = score_test_passages(spark, data_dir)
    filled, unmatched = fill_template(scores, table(spark, data_dir, "submission_template"))
    if output:
        files.write_csv(filled, f"{output.rstrip('/')}/predictions")
        files.write_csv(unmatched, f"{output.rstrip('/')}/unmatched")
    return filled

