"""Label audit of a passages table: repeated texts, conflicting labels, profiles.

Texts compare exactly (case, outer spaces and U+00A0 count). Wherever a row-level
answer needs a per-text fact, the fact is aggregated first (map-side combine) and
joined back with ``salted_join``, so a stock phrase shared by a third of all rows
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textfold.functions.labels import CLASS_NAMES, label_index
from textfold.functions.text import words
from textfold.operators.joins import DEFAULT_ROWS_PER_SPLIT, salted_join
from textfold.operators.rows import repeat_copies, with_copies

TEXT, TYPE, LABEL = "discourse_text", "discourse_type", "discourse_effectiveness"
# Key for "null texts are equal to each other": a non-null text keeps its value
# behind a marker character, and every null text maps to the same empty key.
def _null_safe_text() -> Column:
    return F.coalesce(F.concat(F.lit("\u0001"), F.col(TEXT)), F.lit(""))


def text_counts(df: DataFrame) -> DataFrame:
    """Rows per text key (nulls form one group): ``_text_key, text_rows``."""
    return df.groupBy(_null_safe_text().alias("_text_key")).agg(F.count(F.lit(1)).alias("text_rows"))


def _counted_duplicates(df: DataFrame, rows_per_split: int) -> DataFrame:
    """The distinct rows of repeated texts, each with its number of copies."""
    repeated = text_counts(df).filter(F.col("text_rows") > 1).select("_text_key")
    return salted_join(with_copies(df).withColumn("_text_key", _null_safe_text()), repeated, ["_text_key"], "left_semi",
                       rows_per_split, key_source=df.select(_null_safe_text().alias("_text_key"))).drop("_text_key")


def duplicate_rows(df: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Every row whose text occurs in more than one row, all copies kept; null texts are equal."""
    return repeat_copies(_counted_duplicates(df, rows_per_split))


def label_conflicts(df: DataFrame) -> DataFrame:
    """(type, text) groups with more than one distinct label.

    A group with two labels has at least two rows of its text, so the text is
    repeated by definition and no duplicate pass is needed first.
    """
    return (df.filter(F.col(TEXT).isNotNull() & F.col(TYPE).isNotNull())
            .groupBy(TYPE, TEXT)
            .agg(F.count_distinct(F.col(LABEL)).alias("nunique_discourse_effectiveness"))
            .filter(F.col("nunique_discourse_effectiveness") > 1))


def conflicting_rows(df: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Repeated-text rows whose text is the text of any conflict group, whatever their type."""
    texts = label_conflicts(df).select(TEXT).distinct()
    named = df.filter(F.col(TEXT).isNotNull())
    return repeat_copies(salted_join(with_copies(named), texts, [TEXT], "left_semi", rows_per_split, key_source=named))


def settle_conflicts(df: DataFrame, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Distinct rows with the label that most rows of their type and text carry.

    Adds ``old_label`` and ``tied``: whether several labels share the lead, in which case each row
    keeps its own. So do rows without a text.
    """
    rows = df.dropDuplicates()
    votes = rows.filter(F.col(TEXT).isNotNull() & F.col(TYPE).isNotNull()).groupBy(TYPE, TEXT, LABEL).agg(F.count(F.lit(1)).alias("n"))
    # One entry for each class at most.
    groups = votes.groupBy(TYPE, TEXT).agg(F.max("n").alias("_most"), F.collect_list(F.struct("n", LABEL)).alias("_votes"))
    leads = groups.select(TYPE, TEXT, F.filter("_votes", lambda v: v["n"] == F.col("_most"))[LABEL].alias("_lead"))
    voted = salted_join(rows, leads, [TYPE, TEXT], "left", rows_per_split, key_source=df)
    tied = F.coalesce(F.size("_lead") > 1, F.lit(False))
    return voted.select(*(c for c in df.columns if c != LABEL), F.when(tied | F.col("_lead").isNull(), F.col(LABEL)).otherwise(
        F.get("_lead", F.lit(0))).alias(LABEL), F.col(LABEL).alias("old_label"), tied.alias("tied"))


def label_audit(df: DataFrame) -> DataFrame:
    """Per type: rows, repeated-text rows, conflict groups and rows caught in conflicts.

    Rows are first counted per (text, type, label), which a hot text collapses to
    a handful of rows map-side. Windows over each text then give the text's row
    count and whether any of its type groups carries two labels, so no row-level
    join is needed. Unknown labels fail the job.
    """
    checked = df.filter(label_index(LABEL).isNotNull())
    cells = (checked.groupBy(_null_safe_text().alias("_text_key"), TYPE, LABEL)
             .agg(F.count(F.lit(1)).alias("rows")))
    by_text = Window.partitionBy("_text_key")
    by_group = Window.partitionBy("_text_key", TYPE)
    is_conflict = ((F.count(F.col(LABEL)).over(by_group) > 1) & (F.col("_text_key") != "")
                   & F.col(TYPE).isNotNull())
    marked = (cells.withColumn("text_rows", F.sum("rows").over(by_text))
              .withColumn("is_conflict", is_conflict)
              .withColumn("conflict_text", F.max("is_conflict").over(by_text))
              .withColumn("group_head", F.row_number().over(by_group.orderBy(F.col(LABEL).asc_nulls_last())) == 1))
    return (marked.groupBy(TYPE).agg(
        F.sum("rows").alias("n_rows"),
        F.sum(F.when(F.col("text_rows") > 1, F.col("rows")).otherwise(0)).alias("n_duplicate_rows"),
        F.count_if(F.col("is_conflict") & F.col("group_head")).alias("n_conflict_groups"),
        F.sum(F.when(F.col("conflict_text"), F.col("rows")).otherwise(0)).alias("n_conflicting_rows"))
        .select(TYPE, *(F.col(c).cast("bigint").alias(c) for c in
                        ["n_rows", "n_duplicate_rows", "n_conflict_groups", "n_conflicting_rows"])))


def value_counts(df: DataFrame, col: str = TYPE) -> DataFrame:
    """Rows per non-null value with a rank from 1, most frequent first, ties by value.

    The ranking window runs over the aggregated categories only.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col))).cast("int"))


def with_label(df: DataFrame) -> DataFrame:
    """The passages with the encoded ``label`` appended (unknown names fail the job)."""
    return df.withColumn("label", label_index(LABEL))


def column_info(df: DataFrame) -> DataFrame:
    """Per column in source order: ordinal, name, type, non-null count and row count."""
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *(F.count(F.col(name)).alias(f"_nn{i}") for i, (name, _) in enumerate(fields)))
    rows = F.array(*(F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("column_name"),
                              F.lit(dtype).alias("data_type"), F.col(f"_nn{i}").alias("non_null"))
                     for i, (name, dtype) in enumerate(fields)))
    return (agg.select(F.col("_n").alias("n_rows"), F.inline(rows))
            .select("ordinal", "column_name", "data_type", "non_null", "n_rows"))


def describe_all(df: DataFrame, numeric: tuple[str, ...] = ("label",)) -> DataFrame:
    """Counts, distinct values and top value of text columns; moments and quartiles of numbers.

    Text columns are unpivoted to (column, value) and counted once per value; the
    top value is the most frequent, ties to the smallest. Quartiles interpolate
    linearly between order statistics (exact ``percentile``).
    """
    text_cols = [c for c in df.columns if c not in numeric]
    pairs = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).alias("value")) for c in text_cols))))
    # Nulls form a group too, so a column without any value keeps its row.
    per_value = pairs.groupBy("column_name", "value").agg(F.count("value").alias("cnt"))
    text_stats = per_value.groupBy("column_name").agg(
        F.sum("cnt").alias("n_non_null"), F.count("value").alias("n_unique"),
        F.min_by(F.struct(F.col("value"), F.col("cnt")),
                 F.when(F.col("value").isNotNull(), F.struct((-F.col("cnt")).alias("neg"), F.col("value")))).alias("top"))
    text_rows = text_stats.select(
        "column_name", F.col("n_non_null").cast("bigint").alias("n_non_null"),
        F.col("n_unique").cast("bigint").alias("n_unique"), F.col("top.value").alias("top"),
        F.col("top.cnt").cast("bigint").alias("freq"),
        *(F.lit(None).cast("double").alias(c) for c in
          ["mean", "std", "min_value", "q25", "q50", "q75", "max_value"]))
    numeric_rows = [
        df.agg(F.lit(c).alias("column_name"), F.count(F.col(c)).cast("bigint").alias("n_non_null"),
               F.lit(None).cast("bigint").alias("n_unique"), F.lit(None).cast("string").alias("top"),
               F.lit(None).cast("bigint").alias("freq"), F.avg(F.col(c)).alias("mean"),
               F.stddev_samp(F.col(c)).alias("std"), F.min(F.col(c)).cast("double").alias("min_value"),
               F.percentile(F.col(c), F.lit(0.25)).alias("q25"),
               F.percentile(F.col(c), F.lit(0.5)).alias("q50"),
               F.percentile(F.col(c), F.lit(0.75)).alias("q75"),
               F.max(F.col(c)).cast("double").alias("max_value"))
        for c in numeric]
    out = text_rows
    for extra in numeric_rows:
        out = out.unionByName(extra)
    return out


def preview(df: DataFrame, n: int = 5, order: str = "discourse_id") -> DataFrame:
    """The first ``n`` rows by ``order`` with ``row_number`` 1..n (a top-n, not a full sort)."""
    top = df.orderBy(F.col(order)).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col(order))).cast("int").alias("row_number"),
                      *df.columns)


def top_duplicates(df: DataFrame, n: int = 10,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """The first ``n`` repeated-text rows by text (nulls last), then id."""
    order = [F.col(TEXT).asc_nulls_last(), F.col("discourse_id")]
    # Of the first n distinct rows, the first n copies are taken.
    top = repeat_copies(_counted_duplicates(df, rows_per_split).orderBy(*order).limit(n)).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
                      *df.columns)


def flag_text(df: DataFrame, value: str) -> DataFrame:
    """``flagged`` is true where the text equals ``value`` byte for byte; null text is false."""
    return df.select("discourse_id", TEXT,
                     F.coalesce(F.col(TEXT) == F.lit(value), F.lit(False)).alias("flagged"))


def stratum_counts(df: DataFrame) -> DataFrame:
    """Type by label cross-tab with each label's share within its type."""
    counts = (df.filter(F.col(TYPE).isNotNull() & F.col(LABEL).isNotNull())
              .groupBy(TYPE, LABEL).agg(F.count(F.lit(1)).alias("n")))
    per_type = counts.groupBy(TYPE).agg(F.sum("n").alias("_type_rows"))
    return (counts.join(per_type, TYPE)
            .select(TYPE, LABEL, "n", (F.col("n") / F.col("_type_rows")).alias("share")))


def text_length_by_type(df: DataFrame) -> DataFrame:
    """Per type: rows, mean and max words and characters (code points) of non-null texts."""
    sized = df.filter(F.col(TEXT).isNotNull()).select(
        TYPE, F.size(words(TEXT)).alias("w"), F.char_length(F.col(TEXT)).alias("c"))
    return sized.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("w").alias("mean_words"),
        F.max("w").cast("int").alias("max_words"), F.avg("c").alias("mean_chars"),
        F.max("c").cast("int").alias("max_chars"))


def top_words(df: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent words with occurrences and passages using each.

    Each passage's words are sorted once, so the first copy of a word in a passage
    is found by comparing with its neighbour; one aggregation then counts both.
    """
    sorted_words = df.filter(F.col(TEXT).isNotNull()).select(F.array_sort(words(TEXT)).alias("ws"))
    marked = sorted_words.select(F.explode(F.transform(
        F.col("ws"), lambda w, i: F.struct(
            w.alias("word"),
            ((i == 0) | (F.element_at(F.col("ws"), i) != w)).alias("first"))
    )).alias("m"))
    totals = marked.groupBy(F.col("m.word").alias("word")).agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if(F.col("m.first")).alias("n_passages"))
    order = [F.col("n_occurrences").desc(), F.col("word")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word",
                      F.col("n_occurrences").cast("bigint"), F.col("n_passages").cast("bigint"))


def approx_distinct_texts_by_type(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct non-null texts per type."""
    return df.groupBy(TYPE).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.approx_count_distinct(F.col(TEXT), rsd).alias("approx_distinct_texts"))


__all__ = ["CLASS_NAMES", "approx_distinct_texts_by_type", "column_info", "conflicting_rows",
           "describe_all", "duplicate_rows", "flag_text", "label_audit", "label_conflicts",
           "preview", "stratum_counts", "text_counts", "text_length_by_type", "top_duplicates",
           "top_words", "value_counts", "with_label"]


def repeated_text_leakage(folded: DataFrame, test: DataFrame) -> DataFrame:
    """Per held-out fold, and for the test file: passages whose type and text the model was trained on.

    Rows are first counted per (type, text, label, fold), so a text repeated any number of times
    is a few rows when its folds are compared. Passages without a text count nowhere.
    """
    text = ["discourse_type", "discourse_text"]
    rows = folded.select(*text, F.col("discourse_effectiveness").alias("label"), "kfold").unionByName(
        test.select(*text, F.lit(None).cast("string").alias("label"), F.lit(None).cast("int").alias("kfold")))
    counts = rows.groupBy(*text, "label", "kfold").agg(F.count(F.lit(1)).alias("n"))
    places = counts.groupBy(*text).agg(F.collect_list(F.struct("label", "kfold", "n")).alias("places"))
    one = places.select("discourse_text", "places", F.explode("places").alias("own"))

    def trained_on(other: Column) -> Column:
        return other["kfold"].isNotNull() & ~other["kfold"].eqNullSafe(F.col("own.kfold"))

    n = F.when(F.col("discourse_text").isNotNull(), F.col("own.n")).otherwise(0)
    seen = F.exists("places", trained_on)
    same = F.exists("places", lambda o: trained_on(o) & o["label"].eqNullSafe(F.col("own.label")))
    is_test = F.col("own.kfold").isNull()
    return one.groupBy(F.coalesce(F.col("own.kfold").cast("string"), F.lit("test")).alias("held_out")).agg(
        F.sum(n).alias("n_passages"), F.sum(F.when(seen, n).otherwise(0)).alias("n_seen"),
        F.sum(F.when(is_test, None).when(same, n).otherwise(0)).alias("n_seen_same_label"))
