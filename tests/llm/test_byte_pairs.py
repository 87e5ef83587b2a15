import random

import numpy as np
import pytest
from made_up_corpus import corpus, docs, no_docs

from textfold.llm import byte_pairs

FIXTURES = (corpus, docs, no_docs)
SIGNS = list("aaabbcinother  \n\t''-=_*.,0019éß漢字🙂\x00\x85") + ["'s", "ing", "tion", "    ", "\r\n", "aaaaaaaa", "--------"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.parsed_ranks(ranks), special_tokens={})


def made_up(rng: random.Random, longest: int) -> str:
    """Invented strings of signs that are awkward to split and merge."""
    return "".join(rng.choice(SIGNS) for _ in range(rng.randint(0, longest)))


def test_ids_are_those_of_plain_merging(ranks, library):
    encoder, rng = byte_pairs.PrefixEncoder(byte_pairs.parsed_ranks(ranks)), random.Random(1)
    tokens = list(encoder.ranks)
    texts = [made_up(rng, 40) for _ in range(5000)]
    texts += [b"".join(rng.choices(tokens, k=4)).decode("utf-8", "ignore") for _ in range(5000)]
    texts += ["a" * 5000, "ab" * 3000, "-" * 5000, " " * 3000, "漢" * 3000]
    for text in texts:
        assert np.frombuffer(encoder.encode(text.encode()), "<i4").tolist() == library.encode_ordinary(text), text


def test_every_prefix_is_known(ranks, library):
    encoder, piece = byte_pairs.PrefixEncoder(byte_pairs.parsed_ranks(ranks)), "internationalisation"
    last = encoder.last_tokens(piece.encode())
    for n in range(1, len(piece) + 1):
        assert encoder.ids(last[:n]) == library.encode_ordinary(piece[:n])
        assert encoder.extend(last[:n], piece.encode()) == last


def test_edits_and_appends_equal_encoding_anew(ranks):
    encoder, rng = byte_pairs.PrefixEncoder(byte_pairs.parsed_ranks(ranks)), random.Random(2)
    for _ in range(3000):
        text = made_up(rng, 40).encode()
        last, starts = encoder.prefixes(text)
        begin = rng.choice([len(text), rng.randint(0, len(text))])
        end = rng.randint(begin, min(len(text), begin + 6))
        whole, *marks = encoder.edited(text, last, starts, begin, end, made_up(rng, 4).encode())
        for got, want in zip(marks, encoder.prefixes(whole)):
            assert np.array_equal(got, want), (text, begin, end, whole)


def test_documents_are_encoded_and_restored(docs, corpus, no_docs, ranks, library):
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    want = sorted((repr(row[0]), library.encode_ordinary(row[1] or ""), (row[1] or "").encode()) for row in corpus)
    assert sorted((repr(r.doc_id), r.ids, bytes(r.decoded)) for r in found) == want
    assert byte_pairs.decode(byte_pairs.encode(no_docs, ranks), ranks).count() == 0


def test_stored_texts_are_edited(spark, ranks, library):
    texts = spark.createDataFrame([(1, "It wasn't"), (2, None), (3, "left alone"), (4, "one two")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 99, 99, " me"), (2, 0, 0, "new"), (4, 4, 7, None), (9, 0, 0, "x")],
                                  "doc_id long, begin int, end int, new string")
    found = byte_pairs.edit(byte_pairs.with_prefixes(texts, ranks), edits, ranks)
    ids = {r.doc_id: r.ids for r in byte_pairs.prefix_ids(found, ranks).collect()}
    want = {1: "It wasn't me", 2: "new", 3: "left alone", 4: "one "}
    assert {r.doc_id: bytes(r.text).decode() for r in found.collect()} == want
    assert ids == {i: library.encode_ordinary(t) for i, t in want.items()}
