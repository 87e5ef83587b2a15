"""Byte-level BPE by dynamic programming over byte prefixes.

The encoding that BPE gives to any prefix of a piece of text ends in one certain token, so one
token for each byte describes the encodings of all prefixes: the last token of a prefix is the
one that fits the last token of what stands before it. Two tokens fit if merging their joined
bytes by rank ends in just these two. With the stored tokens a text can be continued without
looking at its beginning again, and after an edit only the pieces around it are encoded anew.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from textfold.sources.tables import table

# How the rank files' texts are parted into pieces, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks at no more than this many characters behind the first one of a piece's end.
_AHEAD = 2
# Pieces, and pairs of tokens, that a task remembers at a time.
_KNOWN = 1_000_000
# Bytes at a piece's beginning whose tokens are remembered for other pieces.
_OPENING = 5
_NEVER = 1 << 40


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content, read once where the job starts; by default the byte BPE of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parsed_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Fitting(dict):
    """Whether a token may follow another one, for pairs ``left << 32 | right``; found on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int] | None] = {}

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; none for a single byte."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                i = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], _NEVER))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def __missing__(self, pair: int) -> bool:
        """Undo the merges at the border, the latest first: none across it may have come before them."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        left_until = right_until = _NEVER  # the ranks at which the tokens at the border are merged away
        fits = True
        while fits:
            across = self.ranks.get(self.tokens[left] + self.tokens[right], _NEVER)
            # Of equal merges the leftmost comes first.
            fits = across >= left_until or across > right_until or across == _NEVER
            left_halves, right_halves = self.last_merge(left), self.last_merge(right)
            if right_halves and (right >= left or not left_halves):
                right_until, right = right, right_halves[0]
            elif left_halves:
                left_until, left = left, left_halves[1]
            else:
                break
        if len(self) > _KNOWN:
            self.clear()
        self[pair] = fits
        return fits


class PrefixEncoder:
    """Last tokens of all byte prefixes, and the token ids that they give."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex

        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.fitting = Fitting(ranks)
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        # The longest token by its last two bytes.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[-2:]] = max(len(token), self.reach.get(token[-2:], 1))
        self.known: dict[str, bytes] = {}
        self.openings: dict[bytes, list[int]] = {}

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Continue ``last``, the last tokens of a piece's first prefixes, to the end of ``piece``."""
        get, reach, fitting = self.ranks.get, self.reach, self.fitting
        for end in range(len(last) + 1, len(piece) + 1):
            # Only one token fits, so the order of search is free; short ones are the most frequent.
            for start in range(end - 1, max(0, end - reach.get(piece[max(0, end - 2):end], 1)) - 1, -1):
                token = get(piece[start:end])
                if token is not None and (not start or fitting[last[start - 1] << 32 | token]):
                    last.append(token)
                    break
        return last

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of every prefix of ``piece``; pieces that begin alike share the work on their beginning."""
        opening = piece[:_OPENING]
        if opening not in self.openings:
            if len(self.openings) > _KNOWN:
                self.openings.clear()
            self.openings[opening] = self.extend([], opening)
        return self.extend(self.openings[opening].copy(), piece)

    def ids(self, last) -> list[int]:
        """The token ids of a whole text or piece from its prefixes' last tokens."""
        out, at = [], len(last)
        while at:
            out.append(last[at - 1])
            at -= self.lengths[out[-1]]
        return out[::-1]

    def piece_ids(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            if len(self.known) > _KNOWN:
                self.known.clear()
            found = array("i", self.ids(self.last_tokens(piece.encode("utf-8", "surrogateescape")))).tobytes()
            if len(piece) < 100:
                self.known[piece] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.piece_ids, self.pattern.findall(text.decode("utf-8", "surrogateescape"))))

    def prefixes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For each byte the last token of the text up to it, and the starts of the pieces."""
        return self.edited(b"", np.zeros(0, np.int32), np.zeros(0, np.int64), 0, 0, text)[1:]

    def edited(self, text: bytes, last: np.ndarray, starts: np.ndarray, begin: int, end: int,
               new: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Replace the bytes from ``begin`` to ``end`` by ``new`` and encode only the pieces around them.

        An edit at the end of the text is an append. Returns the text, last tokens and starts.
        """
        whole = text[:begin] + new + text[end:]
        shift = len(new) - (end - begin)
        # Pieces that end well before the edit stay; a character has up to four bytes.
        first = max(0, bisect_right(starts, begin - 4 * (_AHEAD + 1)) - 1)
        at = int(starts[first]) if len(starts) else 0
        lasts, own, back = [last[:at]], [], len(whole)
        for match in self.pattern.finditer(whole[at:].decode("utf-8", "surrogateescape")):
            old = bisect_left(starts, at - shift)
            if at >= begin + len(new) and old < len(starts) and starts[old] == at - shift:
                back = at  # from here on the pieces are those of the old text
                break
            piece = match.group().encode("utf-8", "surrogateescape")
            lasts.append(np.array(self.last_tokens(piece), np.int32))
            own.append(at)
            at += len(piece)
        kept = starts[bisect_left(starts, back - shift):] + shift if back < len(whole) else starts[:0]
        lasts.append(last[back - shift:] if back < len(whole) else last[:0])
        return whole, np.concatenate(lasts), np.concatenate([starts[:first], np.array(own, np.int64), kept])


def _id_lists(ids: list[bytes]) -> pa.Array:
    edges = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``id_col`` and ``ids``, the token ids, of every row of ``docs``.

    A null text counts as empty and has no ids; bytes that are not UTF-8 are encoded as they
    stand. Repeated rows and null ids are returned as they come, other columns are not read,
    and an empty table gives no rows.
    """

    def run(batches):
        encoder = PrefixEncoder(parsed_ranks(ranks), pattern)
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                ids = [encoder.encode(text or b"") for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(ids)], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; null ids count as none."""
    schema = StructType([*encoded.schema.fields, StructField(to, BinaryType())])

    def run(batches):
        known = sorted((rank, token) for token, rank in parsed_ranks(ranks).items())
        tokens = pa.array([token for _, token in known], pa.large_binary())
        lengths = np.array([len(token) for _, token in known], np.int64)
        places = np.full(known[-1][0] + 1, len(known))
        places[[rank for rank, _ in known]] = np.arange(len(known))
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                lists = batch.column(batch.schema.get_field_index(ids_col))
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                wanted = places[lists.flatten().to_numpy(zero_copy_only=False)]
                edges = np.append(0, np.cumsum(lengths[wanted]))[np.append(0, np.cumsum(sizes))].astype(np.int64)
                data = tokens.take(pa.array(wanted)).buffers()[2] if len(wanted) else pa.py_buffer(b"")
                texts = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(edges), data])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def _edited(rows: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """Apply one edit to each row: id, text, last, starts, begin, end, new."""
    id_col = rows.columns[0]

    def run(batches):
        encoder = PrefixEncoder(parsed_ranks(ranks), pattern)
        for whole in batches:
            for i in range(0, whole.num_rows, 100):
                batch = whole.slice(i, 100)
                done = []
                for text, last, starts, begin, end, new in zip(*(column.to_pylist() for column in batch.columns[1:])):
                    begin = min(max(begin or 0, 0), len(text))
                    end = min(max(end or 0, begin), len(text))
                    text, *marks = encoder.edited(text, np.frombuffer(last, "<i4"), np.frombuffer(starts, "<i4"), begin, end, new or b"")
                    done.append((text, *(x.astype("<i4").tobytes() for x in marks)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in zip(*done))],
                                                 names=[id_col, "text", "last", "starts"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, text binary, last binary, starts binary")


def with_prefixes(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``id_col``, ``text`` (bytes) and what later edits need.

    ``last`` holds the last token of each byte prefix and ``starts`` the first byte of each
    piece, both as little-endian 32-bit integers. Odd rows are treated as in ``encode``.
    """
    none = F.lit(b"")
    return _edited(docs.select(id_col, none.alias("text"), none.alias("last"), none.alias("starts"), F.lit(0).alias("begin"),
                               F.lit(0).alias("end"), F.col(text_col).cast("binary").alias("new")), ranks, pattern)


def edit(prefixes: DataFrame, edits: DataFrame, ranks: bytes, id_col: str = "doc_id", pattern: str = PATTERN) -> DataFrame:
    """Texts of ``with_prefixes`` after ``edits``, with only the pieces around each edit encoded anew.

    ``edits`` has one row at most for each id: the bytes from ``begin`` to ``end`` (both cut to
    the text) are replaced by ``new``; at the text's end this appends. Texts without an edit stay.
    """
    changes = edits.select(id_col, "begin", "end", F.col("new").cast("binary").alias("new"))
    joined = prefixes.join(changes, id_col, "left").select(id_col, "text", "last", "starts", "begin", "end", "new")
    changed = F.col("begin").isNotNull()
    return _edited(joined.where(changed), ranks, pattern).union(joined.where(~changed).select(id_col, "text", "last", "starts"))


def prefix_ids(prefixes: DataFrame, ranks: bytes) -> DataFrame:
    """``ids`` of texts that ``with_prefixes`` or ``edit`` returned, read off their last tokens."""
    id_col = prefixes.columns[0]

    def run(batches):
        encoder = PrefixEncoder(parsed_ranks(ranks))
        for whole in batches:
            for i in range(0, whole.num_rows, 100):
                batch = whole.slice(i, 100)
                ids = [np.array(encoder.ids(np.frombuffer(last, "<i4").tolist()), "<i4").tobytes() for last in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(ids)], names=[id_col, "ids"])

    kind = prefixes.schema[id_col].dataType.simpleString()
    return prefixes.select(id_col, "last").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of byte BPE tokens, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    found = decode(encode(table(spark, data_dir, "documents"), ranks), ranks)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
