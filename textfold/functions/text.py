"""Text expressions: the portable hash, word splitting and the hashed word tokenizer.

All but the tokenizer are built-in Spark expressions, so they run in the JVM and need no
Python worker. The tokenizer runs in Arrow batches, where a recurring word is hashed once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of space, tab, CR and LF. U+00A0 is not one of them.
WORD_SEPARATOR = "[ \t\r\n]+"
# Special ids of the hashed tokenizer: padding, sequence start and sequence end.
PAD_ID, CLS_ID, SEP_ID = 0, 1, 2
# Word ids are 3 + h(word) mod 497, so every id is below 500.
FIRST_WORD_ID, WORD_BUCKETS = 3, 497
VOCAB_SIZE = FIRST_WORD_ID + WORD_BUCKETS


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def portable_hash(col: str | Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 bytes, as an unsigned integer (bigint).

    The same number comes out of any engine with MD5, e.g. 1409445407 for '42:7'.
    """
    return F.conv(F.substring(F.md5(_c(col)), 1, 8), 16, 10).cast("bigint")


def seeded_hash(col: str | Column, seed: int = 42) -> Column:
    """``portable_hash(seed + ':' + value)``, a repeatable pseudo-random key."""
    return portable_hash(F.concat(F.lit(f"{seed}:"), _c(col)))


def words(col: str | Column) -> Column:
    """Pieces of the text between runs of space, tab, CR and LF; empty pieces dropped."""
    return F.filter(F.split(_c(col), WORD_SEPARATOR), lambda w: w != F.lit(""))


def _tokenizer():
    first, buckets = FIRST_WORD_ID, WORD_BUCKETS

    def tokenize(texts: pa.Array) -> pa.Array:
        spaced = texts
        for separator in ("\t", "\r", "\n"):
            spaced = pc.replace_substring(spaced, separator, " ")
        pieces = pc.split_pattern(spaced, " ")
        found = pieces.flatten().dictionary_encode()
        # Two separators in a row have an empty piece between them, which is no word.
        known = np.array([first + int(hashlib.md5(word).hexdigest()[:8], 16) % buckets if word else -1
                          for word in found.dictionary.to_pylist()], np.int32)
        ids = known[found.indices.to_numpy()]
        is_word = ids >= 0
        words_before = np.concatenate([[0], np.cumsum(is_word)])
        piece_ends = np.cumsum(pc.fill_null(pieces.value_lengths(), 0).to_numpy(zero_copy_only=False))
        ends = words_before[np.concatenate([[0], piece_ends]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[is_word]), mask=texts.is_null())

    # Named here, as annotations of this module are text that a worker could not look up.
    tokenize.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(tokenize, "array<int>")


def hashed_tokens(col: str | Column) -> Column:
    """Token ids of the hashed word tokenizer: ``3 + h(word) mod 497`` per word, ``h`` as in ``portable_hash``."""
    return _tokenizer()(_c(col).cast("binary"))


def first_segment(type_col: str | Column = "discourse_type",
                  text_col: str | Column = "discourse_text") -> Column:
    """The first model input: ``type + ' ' + text``; null when the text is null."""
    return F.concat(_c(type_col), F.lit(" "), _c(text_col))


def normalize_newlines(col: str | Column) -> Column:
    """Turn every CR LF and every lone CR into LF, as text-mode file reading does."""
    return F.regexp_replace(_c(col), "\r\n?", "\n")
