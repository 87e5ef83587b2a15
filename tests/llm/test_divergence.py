import random
import re
from collections import Counter, defaultdict

import numpy as np

from textfold.llm import divergence
from textfold.llm.divergence import rates, source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in text)


def plain_divergence(rows, min_documents, top):
    """The same report with plain integers, for small tables."""
    counts, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(lower(text or ""))
        counts[lang or ""][source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def rate(own):
            total = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        p, q = {s: rate(own) for s, own in sources.items()}, rate(sum(sources.values(), Counter()))
        for s, own in p.items():
            pairs = [(-sum(apart(own[t], p[o][t]) for t in kept), o.encode()) for o in p if o != s]
            terms = [(-apart(own[t], q[t]), t.encode()) for t in kept if sources[s][t] and own[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_same_report_as_plain_counting(spark, monkeypatch):
    rng = random.Random(4)
    words = ["The", "the", "THE", "É", "é", "naïve", "x1y", "漢字", "ſ", "K"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = [(rng.choice(["", " "]) + rng.choice([" ", "-", "\x00"]).join(rng.choices(words, k=rng.randint(0, 60))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "c,d", "é", "", None])) for _ in range(600)]
    rows += [(None, "en", "null text"), ("", "fr", "no terms"), ("rare words", "fr", "few terms"), ("alone", "one source", "a")] + rows[:3]
    table = spark.createDataFrame([(*row, 1, "y") for row in rows], "text string, lang string, source string, n int, term string").repartition(4)
    want = plain_divergence(rows, 10, 10)
    assert sorted(map(tuple, source_divergence(table).collect())) == want
    # Many shards, and counts that are sent on in portions.
    monkeypatch.setattr(divergence, "_SHARD_COUNTS", 50)
    monkeypatch.setattr(divergence, "_GATHERED", 20)
    assert sorted(map(tuple, source_divergence(table).collect())) == want
    assert source_divergence(table.limit(0)).count() == 0


def test_rates_are_exact_for_large_counts():
    counts = [0, 1, 10**6 + 1, 7 * 10**14 + 3, 9 * 10**14]
    total = sum(counts)
    assert rates(np.array(counts), np.int64(total), 5).tolist() == [1 + 10**9 * (n + 2) // (total + 10) for n in counts]
