"""From passages and essays to model samples, framed sequences and padded batches.

Each essay is tokenized once and joined to its passages afterwards (the join is
salted, because one essay may carry a large share of all passages). Jobs that
only need framed sequences cut each essay's ids to the frame before the join, and
keep the untruncated count beside them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textfold.functions.labels import LABELS, PLACEHOLDER_LABEL, label_index
from textfold.functions.text import CLS_ID, PAD_ID, SEP_ID, first_segment, hashed_tokens, words
from textfold.operators.joins import DEFAULT_ROWS_PER_SPLIT, broadcast_if_small, salted_join
from textfold.operators.ranking import global_rank
from textfold.operators.rows import distinct_by_id, fail_on_shared_ids, spread
from textfold.session import materialize

MAX_LEN = 1024
# Blocks of whole batches that a partition receives, several so that partitions are alike in size.
_BLOCKS_PER_PARTITION = 4
# Distinct sample lengths whose table is broadcast; a longer one is joined by a shuffle.
_BROADCAST_LENGTHS = 1_000_000
# Passages of one essay that one task receives, before the essay is copied for others. Every passage
# takes along the essay's text or ids, so these joins split far earlier than those of short rows.
PASSAGES_PER_SPLIT = 2_000


def essays_of(essays: DataFrame, split: str) -> DataFrame:
    """Essays filed in one folder (``train`` or ``test``): ``essay_id, essay_text``."""
    return essays.filter(F.col("split") == F.lit(split)).select("essay_id", "essay_text")


def passage_rows(passages: DataFrame, labelled: bool, checked: bool = False) -> DataFrame:
    """Distinct passages with their class index; unlabelled rows get the placeholder.

    Unknown labels fail the job; two different rows with one id fail the job. ``checked``
    passages come from ``check_passages`` and are distinct already.
    """
    rows = passages if checked else distinct_by_id(passages)
    if labelled:
        return rows.withColumn("label", label_index("discourse_effectiveness"))
    return rows.withColumn("label", F.lit(LABELS[PLACEHOLDER_LABEL]).cast("int"))


def check_passages(passages: DataFrame, essays: DataFrame, split: str = "train", need_text: bool = True,
                   rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> tuple[DataFrame, DataFrame]:
    """Part the distinct passages into usable ones and the rest, in one stored pass.

    Returns ``(usable, quarantined)``. The quarantined rows are whole and have a ``reason``:
    ``null_text`` (only if a text is needed) or ``missing_essay``, which a passage also has if its essay
    is only in the other folder. Together the two hold every distinct row once. Two different rows
    with one id fail the job.
    """
    known = essays_of(essays, split).select("essay_id").distinct().withColumn("_has_essay", F.lit(True))
    joined = salted_join(distinct_by_id(passages), known, ["essay_id"], "left", rows_per_split,
                         salt_by=["discourse_id"], key_source=passages)
    reason = F.when(F.col("_has_essay").isNull(), F.lit("missing_essay"))
    if need_text:
        reason = F.when(F.col("discourse_text").isNull(), F.lit("null_text")).otherwise(reason)
    rows = materialize(joined.withColumn("reason", reason).drop("_has_essay"))
    return rows.filter(F.col("reason").isNull()).drop("reason"), rows.filter(F.col("reason").isNotNull())


def attach_essay(passages: DataFrame, essays: DataFrame, split: str = "train",
                 rows_per_split: int = PASSAGES_PER_SPLIT, checked: bool = False) -> tuple[DataFrame, DataFrame]:
    """Distinct passages with the text of their essay in ``split``; the rest go to quarantine.

    Returns ``(attached, quarantined)``; a passage whose essay is only in the other
    folder is quarantined. ``checked`` as in ``passage_rows``.
    """
    rows = passages if checked else distinct_by_id(passages)
    lookup = essays_of(essays, split).withColumn("_has_essay", F.lit(True))
    joined = salted_join(rows, lookup, ["essay_id"], "left", rows_per_split, salt_by=["discourse_id"],
                         key_source=passages)
    attached = joined.filter(F.col("_has_essay")).drop("_has_essay")
    quarantined = (joined.filter(F.col("_has_essay").isNull())
                   .select("discourse_id", "essay_id", F.lit("missing_essay").alias("reason")))
    return attached, quarantined


def left_out(passages: DataFrame, essays: DataFrame, split: str = "train",
             rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Distinct passages that give no sample, whole, with what they lack: ``no_text``, ``no_essay``.

    An essay filed only in the other folder is lacking; an empty text is a text. Different rows with
    one id are judged one by one.
    """
    known = essays_of(essays, split).select("essay_id").distinct().withColumn("_has_essay", F.lit(True))
    joined = salted_join(passages.dropDuplicates(), known, ["essay_id"], "left", rows_per_split,
                         key_source=passages)
    return (joined.withColumn("no_text", F.col("discourse_text").isNull())
            .withColumn("no_essay", F.col("_has_essay").isNull())
            .drop("_has_essay").filter(F.col("no_text") | F.col("no_essay")))


def _essay_tokens(essays: DataFrame, split: str, keep: int | None) -> DataFrame:
    tokens = spread(essays_of(essays, split)).select(
        "essay_id", hashed_tokens("essay_text").alias("_essay_ids"))
    tokens = tokens.withColumn("_essay_n", F.size("_essay_ids"))
    if keep is not None:
        tokens = tokens.withColumn("_essay_ids", F.slice("_essay_ids", 1, keep))
    return tokens


def tokenized_essays(essays: DataFrame, split: str, max_len: int = MAX_LEN) -> DataFrame:
    """The essays of ``split`` tokenized and stored, to pass to many calls of ``framed_samples`` in their place."""
    return materialize(_essay_tokens(essays, split, max_len - 2))


def tokenized_passages(passages: DataFrame, checked: bool = False, first_sums: Callable | None = None) -> DataFrame:
    """Distinct passages stored with the token ids of type and text in place of the text, to pass to ``framed_samples``.

    With ``first_sums`` (see ``vectors.framed_sums``) the ids are not stored either, but their number and the
    sum of their vectors. ``checked`` as in ``passage_rows``.
    """
    ids = hashed_tokens(first_segment())
    first = ids.alias("_first_ids") if first_sums is None else first_sums(ids).alias("_first")
    # Ids are compared after storing, so that the texts are not shuffled once more for that.
    rows = passages if checked else passages.dropDuplicates()
    stored = materialize(rows.select(*(c for c in passages.columns if c != "discourse_text"), first))
    if not checked:
        fail_on_shared_ids(stored)
    return stored


def _room(n_first: Column, keep: int) -> Column:
    """Positions of the frame that a first part of ``n_first`` ids leaves to the essay."""
    return F.greatest(F.lit(keep) - n_first, F.lit(0))


def _tokenized(passages: DataFrame) -> str | None:
    """The column that ``tokenized_passages`` has put in place of the text, if it did."""
    return next((c for c in ("_first_ids", "_first") if c in passages.columns), None)


def _has_text(passages: DataFrame) -> Column:
    stored = _tokenized(passages)
    return (F.col(stored) if stored else first_segment()).isNotNull()


def _first_size(passages: DataFrame) -> Column:
    """Number of token ids of type and text."""
    stored = _tokenized(passages)
    if stored == "_first":
        return F.col("_first.n")
    return F.size(F.col(stored) if stored else words(first_segment()))


def _summed_essays(passages: DataFrame, tokens: DataFrame, keep: int, essay_sums: Callable) -> DataFrame:
    """Tokenized essays with sums in place of their ids: ``_sums``, the first of them for the length ``_shortest``.

    There is one for each length to which the frames of the essay's passages cut it, so an essay that fits has one.
    """
    rooms = (passages.filter(_has_text(passages)).groupBy("essay_id")
             .agg(F.collect_set(_room(_first_size(passages), keep)).alias("_rooms")))
    cuts = F.array_sort(F.array_distinct(F.transform("_rooms", lambda room: F.least(room, F.size("_essay_ids")))))
    return (tokens.join(rooms, "essay_id").withColumn("_cuts", cuts)
            .select("essay_id", "_essay_n", F.get("_cuts", F.lit(0)).alias("_shortest"), essay_sums("_essay_ids", "_cuts").alias("_sums")))


def _joined_samples(passages: DataFrame, essays: DataFrame, split: str, labelled: bool,
                    keep: int | None, rows_per_split: int, checked: bool = False,
                    essay_sums: Callable | None = None) -> tuple[DataFrame, DataFrame]:
    tokenized = _tokenized(passages) is not None
    # What is filtered on is told from the text: Spark filters before the join, and would tokenize once more for that.
    rows = passage_rows(passages, labelled, checked or tokenized).withColumn("_has_text", _has_text(passages))
    if not tokenized:
        # The passages are tokenized before the join too, so that no essay's ids travel to the tokenizer and back.
        rows = rows.withColumn("_first_ids", hashed_tokens(first_segment()))
    tokens = essays if "_essay_ids" in essays.columns else _essay_tokens(essays, split, keep)
    if essay_sums is not None:
        tokens = _summed_essays(passages, tokens, keep, essay_sums)
    joined = salted_join(rows, tokens.withColumn("_has_essay", F.lit(True)), ["essay_id"], "left",
                         rows_per_split, salt_by=["discourse_id"], key_source=passages)
    usable = joined.filter(F.col("_has_essay") & F.col("_has_text"))
    quarantined = joined.filter(F.col("_has_essay").isNull() | ~F.col("_has_text")).select(
        "discourse_id", "essay_id",
        F.when(~F.col("_has_text"), F.lit("null_text"))
        .otherwise(F.lit("missing_essay")).alias("reason"))
    return usable, quarantined


def prepare_samples(passages: DataFrame, essays: DataFrame, split: str = "train",
                    labelled: bool = True, rows_per_split: int = PASSAGES_PER_SPLIT,
                    checked: bool = False) -> tuple[DataFrame, DataFrame]:
    """One sample per usable passage: token ids of ``type + ' ' + text`` then of the essay.

    ``token_type_ids`` is 0 for first-part tokens and 1 for essay tokens; nothing is
    truncated. Returns ``(samples, quarantined)``; passages with a null text or
    without an essay in ``split`` are quarantined. ``checked`` as in ``passage_rows``.
    """
    usable, quarantined = _joined_samples(passages, essays, split, labelled, None, rows_per_split, checked)
    samples = usable.select(
        "discourse_id",
        F.concat("_first_ids", "_essay_ids").alias("input_ids"),
        F.concat(F.array_repeat(F.lit(0), F.size("_first_ids")),
                 F.array_repeat(F.lit(1), F.col("_essay_n"))).alias("token_type_ids"),
        "label",
        (F.size("_first_ids") + F.col("_essay_n")).cast("int").alias("n_tokens"))
    return samples, quarantined


def subword_samples(passages: DataFrame, essays: DataFrame, factory, split: str = "train",
                    labelled: bool = True,
                    rows_per_split: int = PASSAGES_PER_SPLIT) -> tuple[DataFrame, DataFrame]:
    """Samples with a caller-supplied subword tokenizer, each essay encoded once before the join.

    Encoding a pair as two segments equals encoding the segments apart for
    byte-level tokenizers, which is what makes tokenize-before-join exact.
    """
    from textfold.functions.subword import subword_ids
    # The passages are encoded before the join too, so that no essay's ids travel to the tokenizer and back.
    rows = passage_rows(passages, labelled).withColumn("_first_ids", subword_ids(first_segment(), factory))
    tokens = spread(essays_of(essays, split)).select(
        "essay_id", subword_ids("essay_text", factory).alias("_essay_ids"), F.lit(True).alias("_has_essay"))
    joined = salted_join(rows, tokens, ["essay_id"], "left", rows_per_split, salt_by=["discourse_id"],
                         key_source=passages)
    usable = joined.filter(F.col("_has_essay") & F.col("discourse_text").isNotNull())
    quarantined = joined.filter(F.col("_has_essay").isNull() | F.col("discourse_text").isNull()).select(
        "discourse_id", "essay_id",
        F.when(F.col("discourse_text").isNull(), F.lit("null_text")).otherwise(F.lit("missing_essay")).alias("reason"))
    samples = usable.select(
        "discourse_id", F.concat("_first_ids", "_essay_ids").alias("input_ids"),
        F.concat(F.array_repeat(F.lit(0), F.size("_first_ids")),
                 F.array_repeat(F.lit(1), F.size("_essay_ids"))).alias("token_type_ids"),
        "label", (F.size("_first_ids") + F.size("_essay_ids")).cast("int").alias("n_tokens"))
    return samples, quarantined


def frame_ids(ids: str | Column, max_len: int = MAX_LEN) -> Column:
    """``[CLS] + ids[:max_len - 2] + [SEP]``; framed length is ``min(n + 2, max_len)``."""
    if max_len < 2:
        raise ValueError("max_len must be at least 2")
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.concat(F.array(F.lit(CLS_ID)), F.slice(c, 1, max_len - 2), F.array(F.lit(SEP_ID)))


def ones_like(ids: str | Column) -> Column:
    c = F.col(ids) if isinstance(ids, str) else ids
    return F.array_repeat(F.lit(1), F.size(c))


def frame_sequence(samples: DataFrame, max_len: int = MAX_LEN) -> DataFrame:
    """Frame samples that carry ``input_ids``: ``discourse_id, ids, mask, targets``."""
    framed = samples.select("discourse_id", frame_ids("input_ids", max_len).alias("ids"),
                            F.col("label").alias("targets"))
    return framed.select("discourse_id", "ids", ones_like("ids").alias("mask"), "targets")


def framed_samples(passages: DataFrame, essays: DataFrame, split: str = "train",
                   labelled: bool = True, max_len: int = MAX_LEN,
                   rows_per_split: int = PASSAGES_PER_SPLIT, checked: bool = False,
                   essay_sums: Callable | None = None, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Framed samples without building the untruncated ids.

    Essay ids are cut to ``max_len - 2`` before the join, so the hot essay's long id
    list is not copied to every passage. Returns ``(framed, quarantined)`` with
    ``discourse_id, ids, label, n_tokens`` where ``n_tokens`` is the untruncated count.
    ``checked`` as in ``passage_rows``; ``carry`` names columns of the passages to keep beside these.
    Both tables may come tokenized, from ``tokenized_passages`` and ``tokenized_essays``.

    With ``essay_sums`` (see ``vectors.prefix_sums``) the essay's ids are not copied to its passages at all:
    ``ids`` then lack them, ``essay_sum`` is the sum of their vectors and ``essay_kept`` their number. Passages
    stored with sums have ``first_sum`` and ``first_kept`` in place of ``ids``, for the whole frame but the essay.
    """
    if max_len < 2:
        raise ValueError("max_len must be at least 2")
    usable, quarantined = _joined_samples(passages, essays, split, labelled, max_len - 2,
                                          rows_per_split, checked, essay_sums)
    if essay_sums is not None:
        n_first = _first_size(usable)
        kept = F.least(_room(n_first, max_len - 2), F.col("_essay_n"))
        if _tokenized(usable) == "_first":
            first = [F.col("_first.total").alias("first_sum"), (F.least(n_first, F.lit(max_len - 2)) + 2).alias("first_kept")]
        else:
            first = [frame_ids("_first_ids", max_len).alias("ids")]
        return usable.withColumn("essay_kept", kept).select(
            "discourse_id", *carry, *first,
            F.get("_sums", F.col("essay_kept") - F.col("_shortest")).alias("essay_sum"), "essay_kept",
            "label", (n_first + F.col("_essay_n")).cast("int").alias("n_tokens")), quarantined
    framed = usable.select(
        "discourse_id", *carry, frame_ids(F.concat("_first_ids", "_essay_ids"), max_len).alias("ids"),
        "label", (F.size("_first_ids") + F.col("_essay_n")).cast("int").alias("n_tokens"))
    return framed, quarantined


def sort_by_length(samples: DataFrame) -> DataFrame:
    """``discourse_id, n_tokens, rank``: rank from 0 by (n_tokens, discourse_id)."""
    return global_rank(samples.select("discourse_id", "n_tokens"), ["n_tokens", "discourse_id"])


def assign_batches(ranked: DataFrame, batch_size: int = 8) -> DataFrame:
    """Consecutive batches over the rank: ``batch_id = floor(rank / batch_size)``."""
    return ranked.withColumn("batch_id", F.floor(F.col("rank") / F.lit(batch_size)).cast("bigint"))


def _pad(values: Column, width: Column, pad_value: int, side: str) -> Column:
    pads = F.array_repeat(F.lit(pad_value), width - F.size(values))
    return F.concat(values, pads) if side == "right" else F.concat(pads, values)


def pad_batches(batched: DataFrame, pad_id: int = PAD_ID, side: str = "right") -> DataFrame:
    """Pad ``ids`` with ``pad_id`` and ``mask`` with 0 to the longest row of the batch.

    ``side`` other than ``"right"`` pads on the left. Batches hold a bounded number
    of rows, so the window per batch is small.
    """
    width = F.max(F.size("ids")).over(Window.partitionBy("batch_id"))
    with_width = batched.withColumn("_width", width)
    return (with_width.withColumn("mask", _pad(ones_like("ids"), F.col("_width"), 0, side))
            .withColumn("ids", _pad(F.col("ids"), F.col("_width"), pad_id, side))
            .drop("_width"))


def collate_batches(framed: DataFrame, batch_size: int = 8, pad_id: int = PAD_ID, side: str = "right") -> DataFrame:
    """Length-sorted batches, one row each: ids, masks and targets of its samples in rank order.

    Rows are padded to the longest of their batch. Only the keys are sorted. From them every sample
    knows the block of whole batches that it is in, so its ids move once, straight to their batch.
    """
    framed = materialize(framed)
    blocks = _BLOCKS_PER_PARTITION * int(framed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = batch_size * max(1, -(-framed.count() // (batch_size * blocks)))
    opens_block = F.col("rank") % block_rows == 0
    lengths = sort_by_length(framed).groupBy("n_tokens").agg(
        F.min("rank").alias("_first"), F.collect_list(F.when(opens_block, F.col("discourse_id"))).alias("_opening"))
    earlier = F.size(F.filter("_opening", lambda opening: opening <= F.col("discourse_id")))
    placed = framed.join(broadcast_if_small(lengths, _BROADCAST_LENGTHS), "n_tokens").withColumn(
        "_block", (F.ceil(F.col("_first") / block_rows) + earlier - 1).cast("bigint"))
    in_block = F.row_number().over(Window.partitionBy("_block").orderBy("n_tokens", "discourse_id"))
    ranked = assign_batches(placed.withColumn("rank", F.col("_block") * block_rows + in_block - 1), batch_size)
    grouped = ranked.groupBy("_block", "batch_id").agg(
        F.max(F.size("ids")).alias("_width"),
        F.sort_array(F.collect_list(F.struct("rank", "discourse_id", "ids", "label"))).alias("s"))

    def padded(values: Column, pad_value: int) -> Column:
        return _pad(values, F.col("_width"), pad_value, side)

    return grouped.select(
        "batch_id", F.col("s.discourse_id").alias("discourse_ids"),
        F.transform("s.ids", lambda ids: padded(ids, pad_id)).alias("ids"),
        F.transform("s.ids", lambda ids: padded(ones_like(ids), 0)).alias("mask"), F.col("s.label").alias("targets"))


def batch_rows(collated: DataFrame) -> DataFrame:
    """The samples of collated batches, one row each: ``discourse_id, batch_id, ids, mask``."""
    samples = F.arrays_zip(F.col("discourse_ids").alias("discourse_id"), F.col("ids").alias("ids"), F.col("mask").alias("mask"))
    return collated.select("batch_id", F.inline(samples)).select("discourse_id", "batch_id", "ids", "mask")


def padding_overhead(framed: DataFrame, batch_size: int = 8) -> DataFrame:
    """Padding cost of length-sorted batches against batches taken in id order."""
    lengths = framed.select("discourse_id", "n_tokens", F.size("ids").alias("framed_len"))
    by_length = assign_batches(sort_by_length(lengths), batch_size).select("discourse_id", "batch_id")
    by_id = assign_batches(global_rank(lengths.select("discourse_id"), ["discourse_id"]),
                           batch_size).select("discourse_id", F.col("batch_id").alias("id_batch"))
    both = lengths.join(by_length, "discourse_id").join(by_id, "discourse_id")

    def per_batch(batch_col: str, kind: int) -> DataFrame:
        return both.groupBy(batch_col).agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("n"),
            F.sum("framed_len").alias("real"),
            (F.count(F.lit(1)) * F.max("framed_len")).alias("cells")).drop(batch_col)

    parts = per_batch("batch_id", 1).unionByName(per_batch("id_batch", 2))
    sorted_only = F.col("kind") == 1
    return parts.agg(
        F.sum(F.when(sorted_only, F.col("n"))).cast("bigint").alias("n_samples"),
        F.sum(F.when(sorted_only, F.col("real"))).cast("bigint").alias("real_tokens"),
        (F.sum(F.when(sorted_only, F.col("cells"))) - F.sum(F.when(sorted_only, F.col("real"))))
        .cast("bigint").alias("pad_sorted"),
        (F.sum(F.when(~sorted_only, F.col("cells"))) - F.sum(F.when(~sorted_only, F.col("real"))))
        .cast("bigint").alias("pad_by_id"))
