"""Removing byte strings that a corpus repeats, with suffix arrays built by two-stage sorting.

Only suffixes that are smaller than their successor are sorted directly. The others follow by
scanning the buckets of first bytes in order: each suffix met puts the one before it next in
its own bucket. Neighbours in the finished order with a common prefix of ``length`` bytes are
repeats. Suffix arrays are built where candidates meet (see ``repeats``), never over the whole corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.repeats import byte_unit, without_repeats
from textfold.llm.windows import Sums, byte_values
from textfold.sources.tables import table

STRING_BYTES = 200


def _next(flags: np.ndarray) -> np.ndarray:
    """For each position the first set flag at or after it."""
    at = np.where(flags, np.arange(len(flags)), len(flags))
    return np.minimum.accumulate(at[::-1])[::-1]


def _sorted_directly(places: np.ndarray, eight: np.ndarray, length: int, alike: np.ndarray) -> np.ndarray:
    """``places`` in order of their next ``length`` bytes, eight at a time.

    ``eight`` has the next eight bytes of each position as a number, ``alike`` a hash of its
    next ``length`` bytes: a group in which all hashes agree needs no more sorting.
    """
    key = eight[places]
    order = np.argsort(key, kind="stable")
    out, key = places[order], key[order]
    slots = np.arange(len(out))
    group = np.cumsum(np.append(True, key[1:] != key[:-1])) if len(out) else slots
    for depth in range(8, length, 8):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else group
        if not len(starts):
            break
        sizes = np.diff(np.append(starts, len(group)))
        hashes = alike[out[slots]]
        open_ = (sizes > 1) & (np.minimum.reduceat(hashes, starts) != np.maximum.reduceat(hashes, starts))
        keep = np.repeat(open_, sizes)
        slots, group = slots[keep], group[keep]
        if not len(slots):
            break
        own = out[slots]
        key = eight[own + depth]
        order = np.lexsort((key, group))
        out[slots] = own[order]
        key, group = key[order], group[order]
        group = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
    return out


def suffix_order(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Positions flagged in ``wanted``, in order of the ``length`` bytes from there on.

    Positions near the end are compared as if zeros followed.
    """
    n = len(text)
    padded = np.concatenate([text, np.array([0, 255], np.uint8), np.zeros(2 * length + 16, np.uint8)])
    wide = padded.astype(np.uint64)
    for shift in (1, 2, 4):
        wide = (wide[:-shift] << np.uint64(8 * shift)) | wide[shift:]
    m = n + 2
    change = np.append(padded[1:m + 1] != padded[:m], True)
    following = np.minimum(_next(change)[:m] + 1, m)
    smaller = padded[:m] < padded[following]
    smaller[n] = True
    # Each suffix that is not sorted needs its successor, up to the next one that is.
    until = _next(smaller)
    steps = np.zeros(m + 2, np.int64)
    flagged = np.flatnonzero(wanted)
    np.add.at(steps, flagged, 1)
    np.add.at(steps, until[flagged] + 1, -1)
    needed = np.cumsum(steps)[:m] > 0
    alike = Sums(byte_values(padded)).every(length)
    direct = _sorted_directly(np.flatnonzero(needed & smaller), wide, length, alike)
    induced = needed & ~smaller
    first = padded[direct]
    edges = np.searchsorted(first, np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out: list[np.ndarray] = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Put predecessors into their buckets; those that belong to this one are returned."""
        before = found[found > 0] - 1
        before = before[induced[before]]
        letters = padded[before]
        rest = letters != byte
        later, letters = before[rest], letters[rest]
        if len(later):
            order = np.argsort(letters, kind="stable")
            later, letters = later[order], letters[order]
            cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
            for part, letter in zip(np.split(later, cuts), letters[np.append(0, cuts)]):
                buckets[letter].append(part)
        return before[~rest]

    for byte in range(256):
        wave = np.concatenate(buckets[byte]) if buckets[byte] else direct[:0]
        while len(wave):
            out.append(wave)
            wave = induce(wave, byte)
        own = direct[edges[byte]:edges[byte + 1]]
        if len(own):
            out.append(own)
            induce(own, byte)
    order = np.concatenate(out) if out else direct
    return order[np.append(wanted, [False, False])[order]]


def repeated_strings(length: int):
    """A resolver that flags windows equal to another one, by adjacent common prefixes in suffix order."""

    def resolve(data: np.ndarray, edges: np.ndarray, counts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        firsts = np.cumsum(counts) - counts
        places = np.repeat(edges[:-1] - firsts, counts) + np.arange(counts.sum())
        wanted = np.zeros(len(data), bool)
        wanted[places] = True
        order = suffix_order(data, wanted, length)
        prefix = Sums(byte_values(data)).runs(order, order + length)
        same = prefix[1:] == prefix[:-1]
        flags = np.zeros(len(data), bool)
        flags[order[1:][same]] = flags[order[:-1][same]] = True
        return flags[places]

    return resolve


def _cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    edges = [0, *(x for span in spans for x in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return len(text), len(text) - len(kept), len(spans), kept


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Every row without the bytes of any ``length``-byte string that also starts elsewhere.

    Elsewhere includes the same text, overlaps too. All copies are removed, judged on the
    texts as given; strings never cross texts. Returns ``id_col``, ``n_units`` (UTF-8 bytes),
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary, since a cut may fall
    inside a character). A null text is empty; repeated rows count as copies of each other;
    null ids are kept; other columns are not read.
    """
    return without_repeats(docs, byte_unit(length), repeated_strings(length), _cut_bytes, id_col, text_col)


def documents_without_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated byte strings, and a checksum of the rest."""
    found = remove_repeated_strings(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))
