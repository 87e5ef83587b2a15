import random
from collections import Counter

import numpy as np
import pytest
from made_up_corpus import corpus, docs, no_docs

from textfold.llm import repeats, suffixes, windows
from textfold.llm.passages import remove_repeated_passages
from textfold.llm.suffixes import remove_repeated_strings

FIXTURES = (corpus, docs, no_docs)


def plain(rows, length, split):
    """What stays of each text when every run that also starts elsewhere is removed, by counting all runs."""
    texts = [split((r[1] or "").encode()) for r in rows]
    runs = Counter(tuple(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for row, text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if runs[tuple(text[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((repr(row[0]), len(text), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()),
                    [x for x, g in zip(text, gone) if not g]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("blocks_per_anchor", [4096, 1])
def test_repeated_passages_match_counting(docs, corpus, monkeypatch, blocks_per_anchor):
    monkeypatch.setattr(repeats, "BLOCKS_PER_ANCHOR", blocks_per_anchor)
    got = remove_repeated_passages(docs, 35).collect()
    rows = [(repr(r.doc_id), r.n_units, r.n_removed, r.n_spans, bytes(r.kept).split()) for r in got]
    assert sorted(rows, key=repr) == plain(corpus, 35, bytes.split)


@pytest.mark.parametrize("blocks_per_anchor", [4096, 1])
def test_repeated_strings_match_counting(docs, corpus, monkeypatch, blocks_per_anchor):
    monkeypatch.setattr(repeats, "BLOCKS_PER_ANCHOR", blocks_per_anchor)
    own = [r for r in corpus if len(r[1] or "") < 50_000]
    got = remove_repeated_strings(docs.where("text IS NULL OR length(text) < 50000"), 60).collect()
    rows = [(repr(r.doc_id), r.n_units, r.n_removed, r.n_spans, list(bytes(r.kept))) for r in got]
    assert sorted(rows, key=repr) == plain(own, 60, list)


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0 and remove_repeated_strings(no_docs).count() == 0


@pytest.mark.parametrize("letters", [b"ab", b"\x00\xff", b"abcdefgh", bytes(range(256))])
def test_suffix_order_is_that_of_plain_sorting(letters):
    rng = random.Random(3)
    for n in (1, 2, 17, 300, 1500):
        text = bytes(rng.choice(letters) for _ in range(n))
        text = text + text[:n // 2] + b"a" * 40
        wanted = np.array([rng.random() < 0.5 for _ in text])
        order = suffixes.suffix_order(np.frombuffer(text, np.uint8), wanted, 24)
        assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
        # Near the end, what follows is padding.
        heads = [text[i:i + 24] for i in order if i + 24 <= len(text)]
        assert heads == sorted(heads)


def test_equal_windows_share_an_anchor_and_no_window_is_lost():
    rng = np.random.default_rng(2)
    values = windows.mix(rng.integers(0, 9, 3000, np.uint64))
    bounds = np.array([0, 5, 5, 900, 2000, 3000])
    starts, counts, anchors, _ = windows.anchored_blocks(values, bounds, 20, 4)
    of = {}
    covered = []
    for start, count, anchor in zip(starts, counts, anchors):
        for i in range(start, start + count):
            covered.append(i)
            assert of.setdefault(values[i:i + 20].tobytes(), anchor) == anchor
    assert covered == [i for a, b in zip(bounds[:-1], bounds[1:]) for i in range(a, b - 19)]
