"""Removing passages of words that a corpus repeats, by seeds that are extended both ways.

Winnowed anchors are the seeds: two passages that share ``length`` words share an anchor. A match
on an anchor is extended to the words before and after it; it stands where, at some offset,
all ``length`` words around the anchor agree. Neighbouring matches join into maximal repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textfold.llm.repeats import without_repeats, word_unit
from textfold.llm.windows import mix
from textfold.sources.tables import table

PASSAGE_WORDS = 35


def extended_matches(data: np.ndarray, edges: np.ndarray, counts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which windows of blocks agree, word for word around their common anchor, with one of another block."""
    windows = np.frombuffer(data.tobytes(), np.uint64)
    keys = mix(windows ^ np.repeat(mix(anchors.view(np.uint64)), counts))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = flags[order[:-1][same]] = True
    return flags


def _cut_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    own = text.split()
    kept, at = [], 0
    for start, end in spans:
        kept += own[at:start]
        at = end
    kept += own[at:]
    return len(own), len(own) - len(kept), len(spans), b" ".join(kept)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Every row without the words of any run of ``length`` words that also starts elsewhere.

    Elsewhere includes the same text. Words are parted by ASCII white space; all copies are
    removed, judged on the texts as given. Returns ``id_col``, ``n_units`` (words), ``n_removed``,
    ``n_spans`` and ``kept`` (UTF-8, words joined by one space). A null text has no words;
    repeated rows count as copies of each other; null ids are kept; other columns are not read.
    """
    return without_repeats(docs, word_unit(length), extended_matches, _cut_words, id_col, text_col)


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated passages, and a checksum of the rest."""
    found = remove_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
