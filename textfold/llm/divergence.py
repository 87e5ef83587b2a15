"""How far the word use of each source departs from that of the others in its language.

Arrow computes the counts inside the tasks: texts are lower-cased, split and dictionary-encoded,
and grouped into partial counts of each term. Spark merges these, and every language's kept terms
form columnar shards, in which the divergences of all its sources are computed and added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textfold.llm.common import stored
from textfold.sources.tables import table

MIN_DOCUMENTS, TOP_TERMS, UNIT = 10, 10, 1_000_000_000
# Everything but letters; bytes beyond ASCII belong to words.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Rows of partial counts that a task gathers before it sends them on.
_GATHERED = 500_000
# Counts (terms by sources) in one shard.
_SHARD_COUNTS = 1 << 20
_KEYS = ["lang", "source", "term"]


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of documents ``docs`` that hold it.

    Every language and source also has a row with an empty term, which counts its documents.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]

    def partial(batch: pa.RecordBatch) -> pa.Table:
        pieces = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), _BETWEEN)
        terms = pieces.flatten().dictionary_encode()
        names = pa.concat_arrays([terms.dictionary, pa.array([""], terms.dictionary.type)])
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        held = pa.table({"row": rows, "code": terms.indices})
        # Splitting leaves an empty string beside white space at a text's edge.
        held = held.filter(pc.not_equal(names.take(terms.indices), ""))
        held = held.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
        every = pa.table({"row": np.arange(len(batch)), "code": pa.array([len(names) - 1] * len(batch), pa.int32()),
                          "count_all": pa.array(np.ones(len(batch), np.int64))})
        held = pa.concat_tables([held.select(every.column_names), every])
        places = pa.table({"lang": batch.column(0).take(held["row"]), "source": batch.column(1).take(held["row"]),
                           "code": held["code"], "n": held["count_all"]})
        found = places.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        return pa.table([found["lang"], found["source"], names.take(found["code"].combine_chunks()), found["n_sum"], found["n_count"]],
                        names=[*_KEYS, "n", "docs"])

    def merged(parts: list[pa.Table]) -> pa.Table:
        found = pa.concat_tables(parts).group_by(_KEYS, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
        return found.select([*_KEYS, "n_sum", "docs_sum"]).rename_columns([*_KEYS, "n", "docs"])

    def run(batches):
        waiting, size = [], 0
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                waiting.append(partial(whole.slice(i, 1000)))
                size += len(waiting[-1])
                if size > 2 * _GATHERED:
                    waiting = [merged(waiting)]
                    size = len(waiting[0])
                    if size > _GATHERED:
                        yield from waiting.pop().to_batches(10_000)
                        size = 0
        if waiting:
            yield from merged(waiting).to_batches(10_000)

    counts = docs.select(*(c.alias(n) for c, n in zip(columns, ("lang", "source", "text")))).mapInArrow(
        run, "lang string, source string, term string, n bigint, docs bigint")
    return counts.groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def rates(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))`` without rounding, by long division."""
    left, whole = counts + 2, total + 2 * terms
    out = np.zeros(np.broadcast(left, whole).shape, np.int64)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = 1000 * out + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_values(lang: str, sources: list[str], totals: np.ndarray, terms: int, names: np.ndarray,
                  counts: np.ndarray, top: int):
    """Divergences over one shard's terms (rows of ``counts``): from each other source, and the strongest terms."""
    p = rates(counts, totals, terms) if terms else np.zeros(counts.shape, np.int64)
    # A language's total is that of its sources.
    q = rates(counts.sum(1), totals.sum(), terms) if terms else p.sum(1)
    for i, source in enumerate(sources):
        pairs = divergence(p, p[:, i:i + 1]).sum(0) if len(p) else np.zeros(len(sources), np.int64)
        others = np.delete(np.arange(len(sources)), i)
        own = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
        values = divergence(p[own, i], q[own])
        best = np.lexsort((names[own], -values))[:top]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(others) + len(best)), pa.string()), pa.array([source] * (len(others) + len(best)), pa.string()),
             pa.array(["pair"] * len(others) + ["term"] * len(best), pa.string()),
             pa.array([sources[j] for j in others] + [name.decode() for name in names[own[best]]], pa.string()),
             pa.array(np.concatenate([pairs[others], values[best]]))], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source: its divergence from every other source, and the terms it overuses most.

    A language's terms are those that at least ``min_documents`` of its documents hold. A
    source uses a term at the rate p (in billionths, smoothed by two occurrences), and two rates
    diverge by ``floor((p - q)^2 / (p + q))``. Rows of part ``pair`` name another source as
    ``item``, with the sum over all terms as ``value``; those of part ``term`` name one of the
    ``top`` terms that the source uses more than its language does. ``rank`` counts from 1 in
    falling order of the value, ties in the order of the items' bytes.

    Null texts, languages and sources count as empty strings. Every row is a document, repeated
    ones too; other columns are not read. An empty table gives no rows, and so does a
    language with one source and no terms.
    """
    counts = stored(term_counts(docs, text_col, lang_col, source_col))
    # One row for each term, with at most one count for each source.
    terms = stored(counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")).where(
        F.col("docs") >= min_documents).select("lang", "term", "counts"))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = counts.where("term = ''").select("lang", "source").join(used, ["lang", "source"], "left")
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
    langs = stored(langs.join(kept, "lang", "left").select("lang", "sources", F.coalesce("terms", F.lit(0)).alias("terms")))
    shards = F.ceil(F.col("terms") * F.size("sources") / _SHARD_COUNTS)
    dealt = terms.join(langs.select("lang", shards.alias("shards")), "lang").groupBy(
        "lang", F.pmod(F.xxhash64("term"), "shards").alias("shard")).agg(F.collect_list(F.struct("term", "counts")).alias("held"))

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                lang, terms = batch.column(0)[i].as_py(), batch.column(2)[i].as_py()
                sources, totals = (batch.column(1)[i].values.field(c) for c in ("source", "n"))
                held = batch.column(3)[i].values
                if held is None:
                    names, cells = np.zeros(0, object), np.zeros((0, len(sources)), np.int64)
                else:
                    names = np.array(held.field("term").cast(pa.binary()).to_pylist() + [None], object)[:-1]
                    lists = held.field("counts")
                    found = lists.flatten()
                    cells = np.zeros((len(names), len(sources)), np.int64)
                    rows = np.repeat(np.arange(len(names)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                    cells[rows, pc.index_in(found.field("source"), sources).to_numpy(zero_copy_only=False)] = found.field("n")
                yield from _shard_values(lang, sources.to_pylist(), totals.to_numpy(), terms, names, cells, top)

    values = langs.join(dealt, "lang", "left").select("lang", "sources", "terms", "held").mapInArrow(
        run, "lang string, source string, part string, item string, value bigint")
    # Each term lies in one shard; the sources' sums come from all.
    values = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's divergence from the other sources of its language, and its ten most overused terms."""
    return source_divergence(table(spark, data_dir, "documents"))
