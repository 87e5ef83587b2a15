"""Label-audit and data-quality jobs over a folder of tables.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.functions.labels import LABELS, PLACEHOLDER_LABEL, is_known_label, label_index, stratum
from textfold.functions.text import words
from textfold.operators import audit, sketches
from textfold.operators.joins import broadcast_if_small, salted_join
from textfold.operators.models import workspace
from textfold.session import materialize
from textfold.sources import files
from textfold.sources.tables import PASSAGE_COLUMNS, essays, test_passages, train_passages

# The literal the notebook highlights for review: a stock passage with one trailing space.
REVIEW_TEXT = "I agree. "


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled passages per type, most frequent first (the data behind the type bar chart)."""
    return audit.value_counts(train_passages(spark, data_dir), "discourse_type").select(
        "discourse_type", F.col("n").cast("bigint"), "rank")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of every stored passage; an unknown name fails the job."""
    df = train_passages(spark, data_dir)
    return df.select("discourse_id", "discourse_effectiveness",
                     label_index("discourse_effectiveness").alias("label"))


def placeholder_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passages with the constant label Adequate, so they can take the training path."""
    return test_passages(spark, data_dir).select(
        "*", F.lit(PLACEHOLDER_LABEL).alias("discourse_effectiveness"),
        F.lit(LABELS[PLACEHOLDER_LABEL]).cast("int").alias("label"))


def stratum_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled passage's stratum ``type_label``; null when either part is null."""
    return train_passages(spark, data_dir).select("discourse_id", "essay_id", stratum().alias("stratum"))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and row count of each column, label included."""
    return audit.column_info(audit.with_label(train_passages(spark, data_dir)))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every column of the labelled passages with the label."""
    return audit.describe_all(audit.with_label(train_passages(spark, data_dir)))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled passage whose exact text occurs more than once."""
    return audit.duplicate_rows(train_passages(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(type, text) groups of repeated texts given more than one label."""
    return audit.label_conflicts(train_passages(spark, data_dir))


def conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-text passages whose text has conflicting labels within a type."""
    return audit.conflicting_rows(train_passages(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: rows, repeated-text rows, conflict groups and rows in conflicts."""
    return audit.label_audit(train_passages(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five labelled passages by id."""
    return audit.preview(train_passages(spark, data_dir), 5)


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten repeated-text passages in text order."""
    return audit.top_duplicates(train_passages(spark, data_dir), 10)


def flag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages whose text equals the review literal byte for byte."""
    return audit.flag_text(train_passages(spark, data_dir), REVIEW_TEXT)


def stratum_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type by label counts with each label's share within its type."""
    return audit.stratum_counts(train_passages(spark, data_dir))


def text_length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passage length in words and characters per type."""
    return audit.text_length_by_type(train_passages(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most frequent words of the labelled passages."""
    return audit.top_words(train_passages(spark, data_dir), 50)


def approx_distinct_texts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct texts per type (HyperLogLog++)."""
    return audit.approx_distinct_texts_by_type(train_passages(spark, data_dir))


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock texts that recur in at least 0.1% of passages, found in one pass."""
    return sketches.approx_frequent_texts(train_passages(spark, data_dir))


def essay_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: file count, byte and word length ranges, and text quirks."""
    e = essays(spark, data_dir)
    text = F.col("essay_text")
    prof = e.select(
        "split", F.octet_length(text).alias("b"), F.size(words(text)).alias("w"),
        (text == F.lit("")).alias("empty"), (F.instr(text, "\r") > 0).alias("cr"),
        F.replace(text, F.lit("\r\n"), F.lit("\n")).rlike("\n[ \t]*\n").alias("blank"),
        text.rlike("[ \\t\\r\\n\\u00a0]\\z").alias("trail"), (F.instr(text, '"') > 0).alias("dq"),
        text.rlike("[^\\x00-\\x7F]").alias("nonascii"), (F.instr(text, "\u00a0") > 0).alias("nbsp"))
    return prof.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("b").cast("bigint").alias("bytes_min"),
        F.percentile("b", F.lit(0.5)).alias("bytes_median"), F.max("b").cast("bigint").alias("bytes_max"),
        F.min("w").cast("bigint").alias("words_min"), F.percentile("w", F.lit(0.5)).alias("words_median"),
        F.max("w").cast("bigint").alias("words_max"),
        *(F.count_if(F.col(c)).alias(name) for c, name in [
            ("empty", "n_empty"), ("cr", "n_with_cr"), ("blank", "n_blank_line"),
            ("trail", "n_trailing_space"), ("dq", "n_double_quote"), ("nonascii", "n_non_ascii"),
            ("nbsp", "n_nbsp")]))


def _passage_counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("essay_id").agg(F.count(F.lit(1)).alias(name))


def essays_in_both_splits(spark: SparkSession, data_dir: str, max_broadcast_ids: int = 1_000_000) -> DataFrame:
    """Essay ids filed in both folders, whether the texts agree, and passages on each side.

    Ids are intersected first, so only the texts of essays in both folders travel
    to the comparison; when that id list is small (checked) it is broadcast and
    no essay text is shuffled at all.
    """
    e = essays(spark, data_dir)
    train_e = e.filter(F.col("split") == "train")
    test_e = e.filter(F.col("split") == "test")
    both_ids = broadcast_if_small(
        train_e.select("essay_id").intersect(test_e.select("essay_id")), max_broadcast_ids)
    t1 = train_e.join(both_ids, "essay_id", "left_semi").select("essay_id", F.col("essay_text").alias("t1"))
    t2 = test_e.join(both_ids, "essay_id", "left_semi").select("essay_id", F.col("essay_text").alias("t2"))
    both = t1.join(t2, "essay_id").select("essay_id", (F.col("t1") == F.col("t2")).alias("same_text"))
    counts = (both.join(_passage_counts(train_passages(spark, data_dir), "train_rows"), "essay_id", "left")
              .join(_passage_counts(test_passages(spark, data_dir), "test_rows"), "essay_id", "left"))
    return counts.select("essay_id", "same_text",
                         F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                         F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"))


def _missing(passages: DataFrame, e: DataFrame, split: str) -> DataFrame:
    per_essay = passages.groupBy("essay_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("discourse_id").alias("n_ids"))
    present = e.filter(F.col("split") == F.lit(split)).select("essay_id")
    return per_essay.join(present, "essay_id", "left_anti").select(
        F.lit(split).alias("split"), "essay_id", F.col("n_rows").cast("bigint"),
        F.col("n_ids").cast("bigint"))


def missing_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Essay ids that passages cite but that have no file in the matching folder."""
    e = essays(spark, data_dir)
    return (_missing(train_passages(spark, data_dir), e, "train")
            .unionByName(_missing(test_passages(spark, data_dir), e, "test")))


def quarantine_reasons(passages: DataFrame, e: DataFrame, split: str, labelled: bool) -> DataFrame:
    """Every (file, discourse_id, reason) that makes a stored passage unfit, with its row count.

    Reasons: null_text, missing_essay, repeated_row, conflicting_id and (labelled
    files only) bad_label. Rows are first collapsed to distinct rows with a copy
    count, so repeated rows and hot essays stay cheap.
    """
    cols = passages.columns
    distinct = passages.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    present = e.filter(F.col("split") == F.lit(split)).select("essay_id").distinct() \
        .withColumn("_has_essay", F.lit(True))
    flagged = salted_join(distinct, present, ["essay_id"], "left", salt_by=["discourse_id"])
    copies = F.col("_copies")
    checks = [("null_text", F.col("discourse_text").isNull()),
              ("missing_essay", F.col("_has_essay").isNull())]
    if labelled:
        checks.append(("bad_label", ~is_known_label("discourse_effectiveness")))
    per_id = flagged.groupBy("discourse_id").agg(
        F.count(F.lit(1)).alias("_variants"), F.sum(copies).alias("_stored"),
        F.sum(F.when(copies > 1, copies).otherwise(0)).alias("_repeated"),
        *(F.sum(F.when(cond, copies).otherwise(0)).alias(f"_{name}") for name, cond in checks))
    reasons = F.array(
        *(F.struct(F.lit(name).alias("reason"), F.col(f"_{name}").alias("n_rows")) for name, _ in checks),
        F.struct(F.lit("repeated_row").alias("reason"), F.col("_repeated").alias("n_rows")),
        F.struct(F.lit("conflicting_id").alias("reason"),
                 F.when(F.col("_variants") > 1, F.col("_stored")).otherwise(0).alias("n_rows")))
    return (per_id.select(F.lit(split).alias("file"), "discourse_id", F.inline(reasons))
            .filter(F.col("n_rows") > 0)
            .select("file", "discourse_id", "reason", F.col("n_rows").cast("bigint")))


def validate_discourses(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every passage row of either file unfit for training or scoring, with the reason.

    With ``output``, the quarantine list is written to ``<output>/quarantine`` and
    beside it the clean passages of each file to ``<output>/clean_<file>``: one copy of
    every row with no reason but that it is repeated.
    """
    e = essays(spark, data_dir)
    inputs = {"train": (train_passages(spark, data_dir), True), "test": (test_passages(spark, data_dir), False)}
    reasons = {name: quarantine_reasons(df, e, name, labelled) for name, (df, labelled) in inputs.items()}
    result = reasons["train"].unionByName(reasons["test"])
    if output:
        result = materialize(result)
        result.write.mode("overwrite").parquet(f"{output.rstrip('/')}/quarantine")
        for name, (df, _) in inputs.items():
            flagged = result.filter((F.col("file") == F.lit(name)) & (F.col("reason") != "repeated_row")).select("discourse_id").distinct()
            clean = df.dropDuplicates().join(flagged, "discourse_id", "left_anti")
            clean.write.mode("overwrite").parquet(f"{output.rstrip('/')}/clean_{name}")
    return result


def settle_label_conflicts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The labelled passages with conflicting labels settled by majority.

    ``<output>/passages`` receives them as a CSV that training can read in place of the original, and
    ``<output>/tied`` the passages of tied groups, for a person to decide. Without ``output`` both go to a
    new folder in the session's checkpoint folder.
    """
    settled = materialize(audit.settle_conflicts(train_passages(spark, data_dir)))
    folder = output or workspace(spark, "settled")
    files.write_csv(settled.select(*PASSAGE_COLUMNS), f"{folder}/passages")
    files.write_csv(settled.filter("tied").select(*PASSAGE_COLUMNS), f"{folder}/tied")
    return settled.select(*PASSAGE_COLUMNS, "old_label", "tied")
