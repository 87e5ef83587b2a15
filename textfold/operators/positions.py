"""Where passages stand in the essays that they were cut from.

A run of white space matches any other run, so passage and essay are compared with every run
as one space. The passages of an essay arrive together, so it is prepared once for all of them; the
lengths of its runs lead back to places in the text as stored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textfold.functions.text import words
from textfold.operators.joins import salted_join
from textfold.operators.sequences import MAX_LEN, PASSAGES_PER_SPLIT, essays_of

_PLACE = ["n_matches", "start_char", "end_char", "words"]


def _spaced(text: str) -> str:
    """The text with every white space character as a space; runs keep their length."""
    return text.replace("\t", " ").replace("\r", " ").replace("\n", " ")


def _finder(essay: str) -> Callable[[str], tuple[int, int | None, int | None, int | None]]:
    """A search in ``essay`` for passages.

    It gives the number of matches, the first one's start and end, and how many words the passage has
    together with the essay up to that end.
    """
    spaced = _spaced(essay)
    even = re.sub("  +", " ", spaced)
    runs = list(re.finditer("  +", spaced))
    # By how much the runs so far are longer than one space each, and where those spaces stand.
    longer = [0, *accumulate(run.end() - run.start() - 1 for run in runs)]
    spaces = [run.start() - before for run, before in zip(runs, longer)]
    opening = 0 if even.startswith(" ") else 1

    def find(passage: str) -> tuple[int, int | None, int | None, int | None]:
        sought = re.sub("  +", " ", _spaced(passage)).strip(" ")
        first = even.find(sought) if sought else -1
        if first < 0:
            return 0, None, None, None
        matches, at = 0, first
        while at >= 0:
            matches, at = matches + 1, even.find(sought, at + 1)
        end = first + len(sought)
        return (matches, first + longer[bisect_left(spaces, first)], end + longer[bisect_left(spaces, end)],
                sought.count(" ") + 1 + even.count(" ", 0, end) + opening)

    return find


@F.pandas_udf(T.StructType([T.StructField(name, T.IntegerType()) for name in _PLACE]))
def _places(essays: pd.Series, passages: pd.Series) -> pd.DataFrame:
    found, last, find = [], None, None
    for essay, passage in zip(essays, passages):
        if find is None or essay != last:
            last, find = essay, _finder(essay)
        found.append(find(passage))
    return pd.DataFrame(found, columns=_PLACE, dtype="Int32")


def passage_positions(passages: DataFrame, essays: DataFrame, split: str = "train", max_len: int = MAX_LEN,
                      rows_per_split: int = PASSAGES_PER_SPLIT) -> DataFrame:
    """Each distinct passage with a text and an essay in ``split``, and where its first match begins and ends.

    Adds ``n_matches`` (overlaps included), ``start_char`` and ``end_char`` (code points from 0, end
    exclusive, in the essay as stored) and ``in_view``: whether the sample framed to ``max_len`` ids
    keeps all essay words that the match touches. Case, punctuation and U+00A0 must agree. A passage
    that is blank or not found has 0 matches and nulls.
    """
    rows = passages.filter(F.col("discourse_text").isNotNull()).dropDuplicates()
    joined = salted_join(rows, essays_of(essays, split), ["essay_id"], "inner", rows_per_split, key_source=passages)
    placed = joined.withColumn("_place", _places("essay_text", "discourse_text"))
    in_view = F.col("_place.words") + F.size(words("discourse_type")) <= max_len - 2
    return placed.select(*passages.columns, "_place.n_matches", "_place.start_char", "_place.end_char",
                         F.when(F.col("_place.n_matches") > 0, in_view).alias("in_view"))
