"""Phrases against a plain count of every phrase of every language."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from syncledger.llm import phrases
from syncledger.llm.phrases import mine_phrases

SCHEMA = "doc_id long, lang string, text string, n long, a string, word int"


def plain_phrases(rows, min_count, top):
    """``(lang, rank, phrase, a, l, r, n, score)`` from full counts in one table."""
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            counts[lang or "und", None] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", words[k : k + size]) for k in range(len(words) - size + 1))
    found = {}
    for (lang, phrase), a in counts.items():
        if phrase is None or len(phrase) < 2 or a < min_count:
            continue
        longer = [n for (other, p), n in counts.items() if other == lang and p and len(p) == 3 == len(phrase) + 1 and phrase in (p[:2], p[1:])]
        if any(n >= min_count and 2 * n >= a for n in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((floor(Fraction(10**6 * a * a, l * r)), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, counts[lang, None], -score)
        for lang, all_ in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(all_)[:top], 1)
    }


@pytest.mark.parametrize(("sample", "part"), [(16, 2_000_000), (2, 50), (10**9, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, sample, part):
    """With a good sample, a poor one, and none: what it misses is found in later passes."""
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    monkeypatch.setattr(phrases, "WORDS_PER_PART", part)
    rng = random.Random(sample)
    words = ["ka", "Lo", "mi", "é", "ﬁx", "x-y", "(a", "b)", "ne", "va", "\u2028", "0"]
    lines = ["new york city, new york", "New York city hall. York city", "a\tb  c\r\nd", "one two three four!"]
    texts = [(rng.choice(["en", "de", None]), " ".join(rng.choices([*words, *lines, "."], k=rng.randint(0, 30)))) for _ in range(300)]
    texts += [("en", None), ("xx", ""), ("xx", " . "), *[("de", "the same text again")] * 50]
    table = spark.createDataFrame([(k, lang, text, 1, "x", 2) for k, (lang, text) in enumerate(texts)], SCHEMA).repartition(4)
    found = [tuple(r) for r in mine_phrases(table, top=40).collect()]
    expected = plain_phrases(texts, 10, 40)
    assert set(found) == expected and len(found) == len(expected) > 40


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_are_sent_by_slot():
    """A task sends a row for each slot, however many phrases it counted."""
    words = np.random.default_rng(1).integers(1, 2**63, (2, 50_000), np.uint64)
    twice = [np.tile(column, 2) for column in words]
    first, counts = phrases.tallied(twice)
    sent = [row for batch in phrases.packed([column[first] for column in twice], counts) for row in batch.to_pylist()]
    assert len(sent) == len({row["slot"] for row in sent}) <= 1 << phrases.SLOT_BITS
    found = np.concatenate([np.frombuffer(row["numbers"], np.uint64).reshape(3, -1) for row in sent], axis=1)
    assert set(zip(*found.tolist())) == {(a, b, 2) for a, b in zip(*words.tolist())}


def test_phrases_that_share_a_hash_are_told_apart():
    a, b = np.array([5, 6, 5, 6], np.uint64), np.array([9, 1, 9, 1], np.uint64)
    a[1::2] = phrases.pair_key(phrases.pair_key(a[:1], b[:1]), b[1:2])  # made up so that both pairs have one hash
    first, counts = phrases.tallied([a, b], np.array([1, 2, 3, 4], np.uint64))
    assert {(int(b[k]), int(n)) for k, n in zip(first, counts)} == {(9, 4), (1, 6)}
