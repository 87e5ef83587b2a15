"""Text that repeats across a corpus: every run of a given length that occurs twice is found.

Documents are cut into blocks of neighbouring windows that share an anchor (see ``windows``).
Equal windows have equal anchors, so:

1. anchors that occur once are dropped by a grouped count; most text ends here;
2. a block that occurs twice as a whole is a repeat as a whole, however many copies there are;
3. what is left are blocks that share an anchor but differ, at the edges of repeats. Each is
   sent once to where its anchor's other blocks are, and a *resolver* tells which of its
   windows also occur there. Anchors with very many such blocks are resolved by grouping
   single windows instead, which spreads them over all tasks.

No step lists pairs, and no copy of a group travels more than a few numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textfold.llm.common import flat_text, passes, stored
from textfold.llm.windows import Sums, anchored_blocks, byte_values, mix, word_values, words

# Differing blocks of one anchor that a task compares at a time; anchors with more are spread.
BLOCKS_PER_ANCHOR = 4096
# Bytes of block contents resolved in one go.
_RESOLVE_BYTES = 1 << 21


class Unit(NamedTuple):
    """What texts are made of: words or bytes."""
    length: int                                             # units in the shortest repeat
    gram: int                                               # units that an anchor is hashed from
    values: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]  # texts to unit values and edges
    sends_text: bool                                        # whether a resolver gets bytes, or window hashes


def word_unit(length: int, gram: int = 8) -> Unit:
    def values(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = words(data, edges)
        return word_values(data, starts, ends), np.searchsorted(starts, edges)

    return Unit(length, min(gram, length), values, False)


def byte_unit(length: int, gram: int = 32) -> Unit:
    return Unit(length, min(gram, length), lambda data, edges: (byte_values(data), edges), True)


def _blocks(texts: DataFrame, unit: Unit, kind: str) -> DataFrame:
    """Every block of every text: its first window, number of windows, anchor and content hash."""

    def run(batches):
        for batch in batches:
            data, edges = flat_text(batch.column(2))
            for i, j in passes(edges):
                values, bounds = unit.values(data[edges[i]:edges[j]], edges[i:j + 1] - edges[i])
                starts, counts, anchors, sums = anchored_blocks(values, bounds, unit.length, unit.gram)
                if len(starts):
                    text = np.searchsorted(bounds, starts, "right") - 1
                    content = mix(sums.runs(starts, starts + counts + unit.length - 1) + counts.astype(np.uint64))
                    rows = pa.array(text + i)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((starts - bounds[text]).astype(np.int32)),
                         pa.array(counts.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(content.view(np.int64))],
                        names=["id", "mark", "start", "count", "anchor", "content"])

    return texts.mapInArrow(run, f"id {kind}, mark int, start int, count int, anchor bigint, content bigint")


def _contents(asked: DataFrame, unit: Unit, kind: str) -> DataFrame:
    """Blocks with what their windows hold. ``asked``: id, mark, text and the blocks wanted of it."""

    def run(batches):
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                data, edges = flat_text(batch.column(2))
                lists = batch.column(3)
                blocks = lists.flatten()
                ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
                starts, counts = (blocks.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("start", "count"))
                held: list[bytes] = []
                for i, j in passes(edges):
                    part = data[edges[i]:edges[j]]
                    own = slice(int(ends[i - 1]) if i else 0, int(ends[j - 1]))
                    values, bounds = unit.values(part, edges[i:j + 1] - edges[i])
                    text = np.repeat(np.arange(j - i), np.diff(np.append(own.start, ends[i:j])))
                    first = starts[own] + bounds[text]
                    if unit.sends_text:
                        raw = part.tobytes()
                        held += [raw[a:b] for a, b in zip(first.tolist(), (first + counts[own] + unit.length - 1).tolist())]
                    else:
                        raw = Sums(values).every(unit.length).tobytes()
                        held += [raw[a:b] for a, b in zip((8 * first).tolist(), (8 * (first + counts[own])).tolist())]
                rows = pa.array(np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     *(blocks.field(c) for c in ("start", "count", "anchor", "copies", "spread")), pa.array(held, pa.binary())],
                    names=["id", "mark", "start", "count", "anchor", "copies", "spread", "held"])

    return asked.mapInArrow(run, f"id {kind}, mark int, start int, count int, anchor bigint, copies bigint, "
                                 "spread boolean, held binary")


def _runs(flags: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last position of every run of set flags; ``firsts`` begin anew."""
    edge = np.append(flags, False)
    edge[1:] &= ~flags
    edge[firsts] |= flags[firsts]
    starts = np.flatnonzero(edge[:-1])
    stop = flags.copy()
    stop[:-1] &= ~flags[1:]
    last = firsts[firsts > 0] - 1
    stop[last] |= flags[last]
    return starts, np.flatnonzero(stop) + 1


def _resolved(blocks: DataFrame, resolver: Callable, length: int, kind: str) -> DataFrame:
    """Repeated spans of single blocks, found among the blocks of the same anchors."""

    def groups(batches) -> Iterator[pa.Table]:
        """Runs of rows, cut where the anchor changes."""
        waiting, size = [], 0
        for whole in batches:
            for k in range(0, whole.num_rows, 2000):
                batch = whole.slice(k, 2000)
                waiting.append(batch)
                size += batch.nbytes
                if size > _RESOLVE_BYTES:
                    rows = pa.Table.from_batches(waiting).combine_chunks()
                    anchors = rows["anchor"].to_numpy()
                    cut = int(np.searchsorted(anchors != anchors[-1], False)) if anchors[0] == anchors[-1] else int(
                        np.flatnonzero(anchors != anchors[-1])[-1]) + 1
                    if cut:
                        yield rows.slice(0, cut)
                    waiting = rows.slice(cut).to_batches()
                    size = 0
        if waiting:
            yield pa.Table.from_batches(waiting).combine_chunks()

    def run(batches):
        for rows in groups(batches):
            if not rows.num_rows:
                continue
            data, edges = flat_text(rows["held"])
            counts = rows["count"].to_numpy().astype(np.int64)
            firsts = np.cumsum(counts) - counts
            flags = resolver(data, edges, counts, rows["anchor"].to_numpy())
            flags &= np.repeat(rows["copies"].to_numpy() == 1, counts)
            starts, ends = _runs(flags, firsts)
            block = np.searchsorted(firsts, starts, "right") - 1
            begin = rows["start"].to_numpy()[block] + starts - firsts[block]
            take = pa.array(block)
            yield from pa.Table.from_arrays(
                [rows["id"].take(take), rows["mark"].take(take), pa.array(begin.astype(np.int32)),
                 pa.array((begin + ends - starts + length - 1).astype(np.int32))], names=["id", "mark", "start", "end"]).to_batches()

    return blocks.mapInArrow(run, f"id {kind}, mark int, start int, end int")


def _spread(blocks: DataFrame, unit: Unit, kind: str) -> DataFrame:
    """The same spans by grouping single windows, for anchors with too many blocks for one task."""

    def run(batches):
        for whole in batches:
            for k in range(0, whole.num_rows, 2000):
                batch = whole.slice(k, 2000)
                data, edges = flat_text(batch.column(7))
                counts = batch.column(3).to_numpy().astype(np.int64)
                hashes = held_hashes(data, edges, counts, unit)
                rows = np.repeat(np.arange(len(counts)), counts)
                offsets = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take),
                     pa.array((batch.column(2).to_numpy()[rows] + offsets).astype(np.int32)), batch.column(4).take(take),
                     batch.column(5).take(take), pa.array(hashes.view(np.int64))],
                    names=["id", "mark", "start", "anchor", "copies", "window"])

    single = blocks.mapInArrow(run, f"id {kind}, mark int, start int, anchor bigint, copies bigint, window bigint")
    again = single.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window")
    return single.where("copies = 1").join(again, ["anchor", "window"], "left_semi").select(
        "id", "mark", "start", (F.col("start") + unit.length).alias("end"))


def held_hashes(data: np.ndarray, edges: np.ndarray, counts: np.ndarray, unit: Unit) -> np.ndarray:
    """Hashes of the windows that the contents of blocks hold, block by block."""
    if not unit.sends_text:
        return np.frombuffer(data.tobytes(), np.uint64)
    firsts = np.repeat(edges[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return Sums(byte_values(data)).runs(firsts, firsts + unit.length)


def repeated_spans(texts: DataFrame, unit: Unit, resolver: Callable) -> DataFrame:
    """Per text with repeats: ``id``, ``mark`` and ``spans``, the units that repeated windows cover.

    ``texts`` has ``id``, ``mark`` (a hash of the text, which tells rows of one id apart) and ``text``
    (binary). Spans may overlap.
    """
    kind = texts.schema["id"].dataType.simpleString()
    blocks = _blocks(texts, unit, kind)
    # Stored, so that the join below shuffles both sides and can split a hot anchor's rows over tasks.
    shared = stored(blocks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    mine = stored(blocks.join(shared, "anchor", "left_semi"))
    alike = stored(mine.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "mark", "start", "count")).alias("first")))
    # A block found twice repeats as a whole.
    copies = alike.where("copies > 1").select("anchor", "content")
    spans = mine.join(copies, ["anchor", "content"], "left_semi").select(
        "id", "mark", "start", (F.col("start") + F.col("count") + (unit.length - 1)).alias("end"))
    # One of each differing block of an anchor is compared with the others.
    differing = alike.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = alike.join(differing, "anchor").select(
        "first.*", "anchor", "copies", (F.col("n") > BLOCKS_PER_ANCHOR).alias("spread"))
    asked = wanted.groupBy("id", "mark").agg(
        F.collect_list(F.struct("start", "count", "anchor", "copies", "spread")).alias("blocks"))
    asked = texts.alias("t").join(asked.alias("a"), F.expr("t.id <=> a.id AND t.mark = a.mark")).select("t.*", "a.blocks")
    # Rows that repeat an id and its text send their blocks twice, but those are known to be copies already.
    held = stored(_contents(asked, unit, kind))
    near = held.where("NOT spread").repartition("anchor").sortWithinPartitions("anchor")
    spans = spans.union(_resolved(near, resolver, unit.length, kind)).union(_spread(held.where("spread"), unit, kind))
    return spans.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def marked_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_col).alias("id"), F.hash(text).alias("mark"), text.alias("text"))


def without_repeats(docs: DataFrame, unit: Unit, resolver: Callable, cut: Callable, id_col: str, text_col: str) -> DataFrame:
    """Every row's id and what ``cut(text, merged spans)`` leaves of its text.

    Columns: ``id_col``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` (binary).
    """
    texts = marked_texts(docs, id_col, text_col)
    spans = repeated_spans(texts, unit, resolver)
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches):
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                columns = zip(*(cut(text, merged(own or [])) for text, own in
                                zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    names=[id_col, "n_units", "n_removed", "n_spans", "kept"])

    joined = texts.alias("t").join(spans.alias("s"), F.expr("t.id <=> s.id AND t.mark = s.mark"), "left").select(
        "t.id", "t.text", "s.spans")
    return joined.mapInArrow(run, f"`{id_col}` {kind}, n_units bigint, n_removed bigint, n_spans bigint, kept binary")


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            if end > out[-1][1]:
                out[-1] = out[-1][0], end
        else:
            out.append((start, end))
    return out
