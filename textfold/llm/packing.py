"""Packing a corpus into fixed-length token sequences with a controlled source mixture.

Every source is a queue of documents. Deficit round-robin gives each queue a quantum of
tokens per round (its share of one sequence) and serves as much of its next documents as its
credit covers, in whole slices; what is left of the credit carries over. So the slice that ends
at token ``e`` of a queue is served in round ``ceil(e / quantum)``, which running totals give for
any number of partitions without visiting the queue in order on one machine: the deficit carries
across windows and partitions alike. No queue is ever ahead or behind by more than a slice, however
long its documents are. The served stream is then cut into sequences, so no sequence but the last
has room left; the remainder is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textfold.llm.common import stored
from textfold.llm.tokens import token_encoder
from textfold.sources.tables import table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Documents are served in slices of this many tokens; neighbouring slices of one round stay together.
SLICE_TOKENS = 256
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Per document: its id, source, token ids, their number, and its source's tokens before it in its partition."""
    schema = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                         F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        encode = token_encoder(tokenizer_json)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        totals: dict[str | None, int] = {}
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                ids = [encode(t or b"") + end for t in batch.column(2).to_pylist()]
                before = []
                for source, own in zip(batch.column(1).to_pylist(), ids):
                    before.append(totals.get(source, 0))
                    totals[source] = before[-1] + len(own) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(ids, pa.binary()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(before, pa.int64())],
                    names=["id", "source", "ids", "tokens", "before"])

    kind = schema.schema["id"].dataType.simpleString()
    return schema.mapInArrow(run, f"id {kind}, source string, ids binary, tokens bigint, before bigint").withColumn(
        "row", F.monotonically_increasing_id())


def _served_slices(queues: DataFrame, slice_tokens: int) -> DataFrame:
    """Each document's parts by the round that serves them: ``first`` and ``tokens`` in the document, ``start`` in the queue."""

    def run(batches):
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                tokens, start, quantum = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 4))
                slices = -(-tokens // slice_tokens)
                doc = np.repeat(np.arange(len(tokens)), slices)
                first = (np.arange(len(doc)) - np.repeat(np.cumsum(slices) - slices, slices)) * slice_tokens
                end = np.minimum(first + slice_tokens, tokens[doc])
                turn = np.ceil((start[doc] + end) / quantum[doc]).astype(np.int64)
                new = np.append(True, (turn[1:] != turn[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
                last = np.append(new[1:], True)[:len(doc)]
                doc, first, end, turn = doc[new], first[new], end[last], turn[new]
                rows = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(turn), pa.array(start[doc] + first),
                     pa.array(first), pa.array(end - first)], names=["row", "source", "round", "start", "first", "tokens"])

    return queues.select("row", "source", "tokens", "start", "quantum").mapInArrow(
        run, "row bigint, source string, round bigint, start bigint, first bigint, tokens bigint")


def served_order(queued: DataFrame, window_tokens: int, shares: dict[str, float] | None, slice_tokens: int) -> DataFrame:
    """``row``, ``first``, ``tokens`` and ``at``: where each part of a document starts in the stream that round-robin serves."""
    part = F.shiftright("row", _ROW_BITS)
    # One row for each source and partition, so a source's totals stay a short list.
    parts = queued.groupBy("source", part.alias("part")).agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    sums = queued.groupBy("source").agg(F.sum("tokens").alias("n"))
    total = queued.agg(F.sum("tokens")).first()[0] or 1
    if shares is None:
        quantum = F.col("n") * (window_tokens / total)
    else:
        rate = F.coalesce(F.create_map(*(F.lit(x) for kv in shares.items() for x in kv))[F.col("source")], F.lit(0.0)) if shares else F.lit(0.0)
        quantum = F.greatest(rate * window_tokens, F.lit(1.0))
    sums = sums.select("source", quantum.alias("quantum"))
    parts = parts.alias("p").join(sums.alias("s"), F.expr("p.source <=> s.source")).select("p.*", "quantum")
    ranked = queued.select("row", "source", "tokens", "before", part.alias("part")).alias("q").join(
        parts.alias("p"), F.expr("q.part = p.part AND q.source <=> p.source")).select(
        "row", "q.source", "tokens", (F.col("before") + F.col("carried")).alias("start"), "quantum")

    def run(batches):
        at = 0
        for batch in batches:
            n = batch.column(2).to_numpy(zero_copy_only=False)
            ends = at + np.cumsum(n)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - n, pa.int64())],
                                             names=["row", "first", "tokens", "at"])
            at = int(ends[-1]) if len(ends) else at

    order = ["round", "source", "start", "row"]
    # Stored, since range partitioning reads its input twice.
    parted = stored(_served_slices(ranked, slice_tokens))
    local = stored(parted.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "first", "tokens")
                   .mapInArrow(run, "row bigint, first bigint, tokens bigint, at bigint").withColumn("part", F.spark_partition_id()))
    # One row for each partition.
    sizes = local.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return local.join(F.broadcast(offsets), "part").select("row", "first", "tokens", (F.col("at") + F.col("offset")).alias("at"))


def sequence_starts(total: int, window_tokens: int) -> np.ndarray:
    """Starts of the sequences after the full ones: the remainder cut into falling powers of two, and its end."""
    at = total - total % window_tokens
    starts = [at]
    for bit in range(total.bit_length(), -1, -1):
        if (total - at) >> bit & 1:
            at += 1 << bit
            starts.append(at)
    return np.array(starts, np.int64)


def pack(docs: DataFrame, tokenizer_json: str, window_tokens: int = SEQUENCE_TOKENS,
         shares: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``window_tokens`` tokens.

    One row per piece: the document's id and source, ``start`` and ``length`` in its
    tokens, the piece's ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` there. ``shares`` gives each source's part of every
    sequence (by default its part of the corpus, so all queues last to the end; sources
    that are not named come last), kept within ``slice_tokens`` for each source: larger slices cut fewer documents, smaller
    ones keep the mixture closer. A null text is empty and still gives its closing token; null sources form
    one queue; repeated rows are packed as often as they come; other columns are not read.
    An empty table gives no rows.
    """
    queued = stored(tokenized(docs, tokenizer_json, id_col, text_col, source_col))
    order = served_order(queued, window_tokens, shares, slice_tokens)
    total = order.agg(F.sum("tokens")).first()[0] or 0
    tail = sequence_starts(total, window_tokens)
    full = total // window_tokens

    def run(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                rows, starts, pieces, sequences, offsets = [], [], [], [], []
                served = ((row, own, part) for row, (own, parts) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
                          for part in parts)
                for row, own, part in served:
                    start, n = part["first"], part["first"] + part["tokens"]
                    while start < n:
                        place = part["at"] + start - part["first"]
                        if place < tail[0]:
                            sequence, offset = divmod(place, window_tokens)
                            room = window_tokens - offset
                        else:
                            k = int(np.searchsorted(tail, place, "right")) - 1
                            sequence, offset, room = full + k, place - int(tail[k]), int(tail[k + 1]) - place
                        stop = min(n, start + room)
                        rows.append(row), starts.append(start), pieces.append(own[4 * start:4 * stop])
                        sequences.append(sequence), offsets.append(offset)
                        start = stop
                take = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(starts, pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                     batch.column(4).take(take), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                    names=[id_col, source_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = order.groupBy("row").agg(F.collect_list(F.struct("first", "tokens", "at")).alias("parts"))
    placed = queued.select("row", "id", "source", "ids", "tokens").join(parts, "row").select("id", "source", "ids", "parts", "tokens")
    return placed.mapInArrow(run, f"`{id_col}` {kind}, `{source_col}` string, start bigint, length bigint, ids binary, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint")


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's text, read once where the job starts; by default the word BPE of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of every packed document, with a checksum in place of its token ids."""
    return pack(docs, read_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed_pieces(spark, table(spark, data_dir, "documents"), data_dir)
