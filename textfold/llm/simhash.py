"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most two bits are linked. Each fingerprint is embedded as
the numbers of set bits in its thirty-two 2-bit segments (wider ones let through chance
partners, whose number grows with the square of the corpus). The Manhattan distance of two such
vectors never exceeds the fingerprints' distance in bits, so a grid join of the vectors
finds every possible partner: vectors within distance 2 have a grid point within distance 1
of both. The survivors are verified exactly on the finest grid, of single bits: two
fingerprints are within two bits of each other just when some value is within one bit of
both. Grouping by that value links a dense group through its smallest member, so work grows
with the number of fingerprints and not with the pairs in a group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.common import components, stored
from textfold.sources.tables import table

# Shingles whose bits are counted in one pass, to bound memory on long texts.
_PASS = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Majority bit by bit over the XXH64 hashes (seed 42) of a text's word shingles.

    A-Z count as a-z; words are parted by ASCII white space. A text shorter than one
    shingle is hashed whole; one without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if n > 1 or len(words) == shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _PASS):
        part = hashes[i:i + _PASS].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            marks = [fingerprint(t or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


_SEGMENTS = np.arange(0, 64, 2, dtype=np.uint64)


def grid_points(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points within distance 1 of each fingerprint's segment counts.

    Returns the fingerprints' positions and the points, all counts packed in 64 bits.
    """
    counts = np.bitwise_count(marks[:, None] >> _SEGMENTS & np.uint64(3)).astype(np.uint64)
    points = [(counts << _SEGMENTS).sum(axis=1, dtype=np.uint64)]
    rows = [np.arange(len(marks))]
    for i, shift in enumerate(_SEGMENTS):
        for inside, by in ((counts[:, i] < 2, 1), (counts[:, i] > 0, -1)):
            rows.append(np.flatnonzero(inside))
            points.append(points[0][inside] + (np.uint64(by % (1 << 64)) << shift))
    return np.concatenate(rows), np.concatenate(points)


def one_bit_away(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint and its 64 neighbours at one flipped bit, with the fingerprints' positions."""
    flips = np.append(np.uint64(1) << np.arange(64, dtype=np.uint64), np.uint64(0))
    return np.repeat(np.arange(len(marks)), 65), (marks[:, None] ^ flips).ravel()


def _expand(marks: DataFrame, points, name: str) -> DataFrame:
    """One row for each fingerprint and each of its ``points``."""

    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                own = batch.column(0)[i:i + 4096].to_numpy(zero_copy_only=False)
                rows, values = points(own.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(own[rows]), pa.array(values.view(np.int64))],
                                                 names=["fingerprint", name])

    return marks.select("fingerprint").mapInArrow(run, f"fingerprint bigint, {name} bigint")


def _shared(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one fingerprint, with the smallest of them.

    Stored, so that a join with them shuffles both sides and can split a hot key's rows over tasks.
    """
    return stored(df.groupBy(key).agg(F.min("fingerprint").alias("least"), F.max("fingerprint").alias("most"))
                  .where("least != most").select(key, "least"))


def fingerprint_links(marks: DataFrame) -> DataFrame:
    """Links (``fingerprint``, ``least``) that join all fingerprints within two bits of each other.

    ``marks`` holds distinct fingerprints. Not every pair is listed: all that share a
    neighbour are linked to the smallest of them.
    """
    cells = _expand(marks, grid_points, "cell")
    near = stored(cells.join(_shared(cells, "cell"), "cell", "left_semi").select("fingerprint").distinct())
    exact = _expand(near, one_bit_away, "between")
    return exact.join(_shared(exact, "between"), "between").where("fingerprint != least").select(
        "fingerprint", "least").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links. Repeated rows are
    returned as often as they come; a null id is kept, and is a component's id only where it
    has no other. Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = stored(marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    roots = components(fingerprint_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(ids, "root").select("fingerprint", "component_id")
    return marks.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint (hex) and the smallest document id of its near-duplicate group."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; all columns stay.

    Rows with a null id stay. Of rows that repeat an id, or a null id and its text, one stays.
    """
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    text = max(docs.columns, key=len) + "_"  # longer than any column's name
    kept = docs.join(others, "doc_id", "left_anti").withColumn(text, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    return kept.dropDuplicates(["doc_id", text]).select(*docs.columns)
