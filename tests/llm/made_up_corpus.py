"""Made-up documents that the tests of the corpus operators share."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, start int, fingerprint string"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up prose: numbered words with changing white space and case."""
    return "".join(rng.choice(["Wort", "mot", "word", "é"]) + str(rng.randrange(vocabulary)) + rng.choice([" ", " ", "\n", "  \t"])
                   for _ in range(n))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """Made-up documents with copies, near copies, shared passages and odd rows; extra columns have clashing names."""
    rng = random.Random(5)
    passage = words(rng, 80)
    texts = [words(rng, rng.choice([1, 2, 3, 40, 120, 400])) for _ in range(60)]
    texts += [texts[3], texts[3], texts[9] + " more", words(rng, 60) + passage + words(rng, 50), passage + words(rng, 30), passage]
    texts += ["ab " * 300, "x" * 900, None, None, "", " \n ", "naïve café " * 40, words(rng, 30_000), "\x00 nul \x1c"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 3 else None, 1, "x", 7, "y") for i, t in enumerate(texts)]
    return rows + [rows[12], rows[12], (None, words(rng, 50), None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
