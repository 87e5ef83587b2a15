import re

import numpy as np
from xxhash import xxh64_intdigest
from made_up_corpus import corpus, docs, no_docs

from textfold.llm import simhash
from textfold.llm.common import components

FIXTURES = (corpus, docs, no_docs)


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    group = list(range(len(marks)))
    values = np.array([m for _, m in marks], np.uint64)
    changed = True
    while changed:
        changed = False
        for i in range(len(marks)):
            near = np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2)
            least = min(group[j] for j in near)
            for j in near:
                changed |= group[j] != least
                group[j] = least
    return [min((i for (i, _), g in zip(marks, group) if g == own and i is not None), default=None) for own in group]


def test_fingerprints_and_groups_match_all_pairs(docs, corpus):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    short = [(r[0], plain_fingerprint(r[1]) if len(r[1] or "") < 50_000 else simhash.fingerprint(r[1].encode()) % (1 << 64)) for r in corpus]
    assert got == sorted((i is None, i or 0, m, g) for (i, m), g in zip(short, plain_groups(short)))


def test_links_join_exactly_what_lies_within_two_bits(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 30, np.uint64)
    marks = [0, (1 << 64) - 1]
    for value in map(int, base):
        marks.append(value)
        for flips in (1, 2, 3, 4):
            for bit in rng.choice(64, flips, replace=False):
                value ^= 1 << int(bit)
            marks.append(value)
    marks = sorted(set(marks))
    signed = [int(np.uint64(m).view(np.int64)) for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"))
    roots = {r.node: r.root for r in components(links).collect()}
    ours = [roots.get(m, m) for m in signed]
    plain = plain_groups(list(enumerate(marks)))
    assert len({*zip(ours, plain)}) == len({*ours}) == len({*plain})


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 180)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark, docs, corpus):
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    kept = simhash.one_per_group(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(groups) and ids.count(None) == 1


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_per_group_keeps_every_column(spark):
    rows = spark.createDataFrame([(1, "a b c", 5), (2, "a b c", 6), (None, "x y", 7), (None, "x y", 7), (3, "other words here", None)],
                                 "doc_id long, text string, _unnamed int")
    assert sorted(map(repr, map(tuple, simhash.one_per_group(spark, rows, "").collect()))) == [
        "(1, 'a b c', 5)", "(3, 'other words here', None)", "(None, 'x y', 7)"]
