"""Fingerprints against a plain edit distance, and texts with known differences."""

import random

from pyspark.sql import functions as F

from syncledger.llm.fingerprints import CHUNKS, add_fingerprints, common_length, fingerprint, likeness, likeness_of
from tests.llm.conftest import prose


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b):
            row[k + 1] = before[k] + 1 if x == y else max(before[k + 1], row[k])
    return row[-1]


def test_common_length_is_that_of_the_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randint(0, 70)) for _ in range(2))
        assert common_length(a, b) == plain_common(a, b)


def test_edits_cost_what_they_touch():
    for seed, words in ((1, 12), (2, 100), (3, 3_000), (4, 300_000)):
        text = prose(seed, words)
        middle = len(text) // 2
        start = fingerprint(text)
        assert likeness(start, start) == 1
        assert likeness(start, fingerprint(text[:middle] + "," + text[middle:])) > (0.8 if words > 50 else 0.6)
        assert likeness(start, fingerprint("A longer beginning. " + text)) > 0.6
        assert 0.3 < likeness(start, fingerprint(text[:middle] + prose(seed + 50, words)[:middle])) < 0.8
        assert likeness(start, fingerprint(prose(seed + 90, words))) < 0.25


def test_every_text_has_a_bounded_fingerprint(documents, rows):
    found = {r["doc_id"]: r for r in add_fingerprints(documents).collect()}
    assert len(found) == len(rows)
    by_text = {}
    for i, text in rows:
        assert found[i]["n_chars"] == len(text or "")
        assert by_text.setdefault(text or "", found[i]["fingerprint"]) == found[i]["fingerprint"]
        size, *signatures = found[i]["fingerprint"].split(":")
        assert int(size) < 64 and all(len(s) <= 2 * CHUNKS for s in signatures)
        assert bool(text) == bool(signatures[0])
    assert len(set(by_text.values())) == len(by_text)


def test_likeness_of_columns(spark):
    a, b = fingerprint("one text"), fingerprint(prose(5, 4_000))
    rows = spark.createDataFrame([(a, a), (a, b), (a, None), (fingerprint(""), fingerprint(None))], "a string, b string")
    assert [r[0] for r in rows.select(likeness_of("a", "b")).collect()] == [1.0, 0.0, None, 1.0]


def test_an_empty_table_has_no_fingerprints(documents):
    assert add_fingerprints(documents.where(F.lit(False))).collect() == []
