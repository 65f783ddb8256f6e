"""Documents made up for the tests of the corpus operators, odd ones included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, run int, hash string, shard int, found string"


def prose(seed: int, words: int) -> str:
    """Invented text of a small vocabulary."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "su", "ne", "va"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """``(doc_id, text)``: copies, near copies, shared passages, and texts without content."""
    base = [prose(k, 40 + k) for k in range(30)]
    texts = [
        *base,
        *[base[0]] * 5,  # copies
        base[1].replace("ka", "KA", 1),
        base[2] + " " + base[3],
        None, None, "", " \n\t ", "!?!", "é", "one", "One", "two words", "ﬁ   x y",
        "x" * 5_000,  # no spaces
        prose(99, 30_000),  # very long
        "  two  spaces  ", base[4] + "\n" + base[4],
    ]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table; its further columns have names that the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", None, 1, 7, "x", 3, "y") for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def documents(make_documents, rows):
    return make_documents(rows)
