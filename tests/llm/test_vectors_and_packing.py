import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir
from made_up_corpus import corpus, docs, no_docs
from pyspark.sql import functions as F

from textfold.llm import neighbours, packing
from textfold.llm.tokens import token_encoder
from textfold.sources.tables import table

FIXTURES = (corpus, docs, no_docs)


def test_recall_and_scores_against_brute_force(spark):
    rows = table(spark, data_dir("sf0.1"), "embeddings")
    data = rows.toPandas()
    ids, vectors = data["vec_id"].to_numpy(), np.stack(data["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    got = defaultdict(list)
    for r in neighbours.nearest(rows, F.col("id") % 20 == 0, shard_vectors=700).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[query]
        place = {i: s for i, s in zip(ids, scores)}
        scores[query] = -2
        best = set(ids[np.lexsort((ids, -scores))[:5]])
        own = got[ids[query]]
        assert len(own) == 5 and all(abs(place[i] - s) < 1e-12 for i, s in own)
        hits += len(best & {i for i, _ in own})
    assert hits >= 0.9 * 5 * len(got)


def test_copies_ties_and_unusable_vectors(spark):
    one, nan = [1.0, 0.0], float("nan")
    rows = [(i, one) for i in range(0, 40)] + [(40, [0.0, 1.0]), (41, None), (42, [0.0, 0.0]), (43, [nan, 1.0]), (44, [None, 1.0]),
                                               (45, [1.0]), (None, one), (3, one)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, F.col("id").isin(2, 40, 41, 45), k=3).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert dict(got) == {2: [(1, 0, 1.0), (2, 1, 1.0), (3, 3, 1.0)], 40: [(1, 0, 0.0), (2, 1, 0.0), (3, 2, 0.0)]}
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def test_token_ids_are_the_tokenizers_own(tokenizer):
    from tokenizers import Tokenizer
    own, encode = Tokenizer.from_str(tokenizer), token_encoder(tokenizer)
    rng = random.Random(1)
    letters = list("abcZÉéßÿÀ'\"!.<|>09 \t\n\x0b\x1c\x85\xa0µª×İΣςﬁ漢é🙂") + ["'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(5000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_pieces_restore_documents_and_fill_sequences(docs, corpus, tokenizer, no_docs):
    encode = token_encoder(tokenizer)
    pieces = packing.pack(docs, tokenizer, window_tokens=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[repr(p.doc_id)].append((p.start, bytes(p.ids)))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    sizes = [sum(n for _, n in own) for own in sequences.values()]
    assert all(n == 256 or n & (n - 1) == 0 for n in sizes) and max(sizes) == 256
    want = defaultdict(list)
    for row in corpus:
        want[repr(row[0])].append(encode((row[1] or "").encode()) + b"\2\0\0\0")
    assert texts.keys() == want.keys()
    for name, own in texts.items():
        # Rows that repeat an id have equal texts here, but may be cut at different places.
        text, copies = want[name][0], len(want[name])
        assert all(own == text for own in want[name])
        held = np.zeros(len(text) // 4, int)
        for start, ids in own:
            assert ids == text[4 * start:4 * start + len(ids)]
            held[start:start + len(ids) // 4] += 1
        assert (held == copies).all()
    assert packing.pack(no_docs, tokenizer).count() == 0


@pytest.mark.parametrize("shares", [None, {"a": 0.5, "b": 0.5}])
def test_every_window_keeps_the_target_mixture(spark, tokenizer, shares):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(1, 60), "a" if i % 4 else "b") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    tokens = defaultdict(lambda: defaultdict(int))
    for p in packing.pack(docs, tokenizer, window_tokens=1024, shares=shares).collect():
        tokens[p.sequence_id][p.source] += p.length
    b = sum(len(t.split()) + 1 for _, t, s in rows if s == "b")
    target = 0.5 if shares else b / sum(len(t.split()) + 1 for _, t, _ in rows)
    # While both queues last, each window is off by no more than the documents at its edges.
    lasting = int(b / target / 1024) - 1
    assert all(abs(tokens[i]["b"] - target * 1024) <= 3 * 61 for i in range(lasting))


def test_a_very_long_document_does_not_crowd_out_other_sources(spark, tokenizer):
    rows = [(0, "word " * 100_000, "long")] + [(i, "word " * 99, "short") for i in range(1, 1001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    tokens = defaultdict(lambda: defaultdict(int))
    for p in packing.pack(docs, tokenizer).collect():
        tokens[p.sequence_id][p.source] += p.length
    full = [t for t in tokens.values() if sum(t.values()) == packing.SEQUENCE_TOKENS]
    assert len(full) == 200_001 // packing.SEQUENCE_TOKENS
    assert all(abs(t["long"] - t["short"]) <= 4 * packing.SLICE_TOKENS for t in full)
