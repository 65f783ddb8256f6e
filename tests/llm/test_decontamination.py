"""Benchmark phrases found in documents, against a search of every window in every document."""

import re

from syncledger.llm.decontamination import find_contamination


def plain_search(rows, items, window):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = {}
    for i, text in rows:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for start in range(len(words) - size + 1):
                    if words[start : start + size] == own[k : k + size]:
                        hit.update(range(start, start + size))
                        names.add(name)
        found[i] = (len(words), len(hit), sorted(n for n in names if n))
    return found


def test_every_occurrence_is_found(spark, make_documents, rows, monkeypatch):
    texts = dict(rows)
    words = texts[7].split()
    shared = " ".join(words[5:25])
    # Benchmark items made up for the test; some share words with the documents.
    items = [
        ("q1", shared), ("q2", "two words"), ("q3", ""), ("q4", None), ("q5", "not in any document at all"),
        ("q6", texts[8]), (None, " ".join(texts[9].split()[:13])), ("q7", shared.upper()), ("q8", "é"),
    ]
    own = [(i, t) for i, t in rows if t is None or len(t) < 10_000] + [(900, f"before, {shared.title()}! after"), (901, "Two-words two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = plain_search(own, items, 13)
    for block_bytes in (32 << 20, 300):
        monkeypatch.setattr("syncledger.llm.decontamination.BLOCK_BYTES", block_bytes)
        found = find_contamination(make_documents(own), benchmark).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected


def test_words_that_only_stand_near_each_other_are_told_apart(spark, make_documents):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id int, text string")
    rows = [(1, "delta x gamma y beta alpha"), (2, "alpha beta gamma delta"), (3, "alpha " + "x " * 50 + "beta gamma delta")]
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_contamination(make_documents(rows), benchmark).collect()}
    assert found == {1: ([], ["1"]), 2: (["1"], []), 3: ([], [])}


def test_an_edited_passage_from_any_part_of_an_item_is_near(spark, make_documents):
    words = [f"word{k}" for k in range(60)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    rows = [(start, " ".join(reversed(words[start : start + 13]))) for start in (0, 20, 47)] + [(100, "word1 word30 word59")]
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in find_contamination(make_documents(rows), benchmark).collect()}
    assert found == {0: ([], ["1"]), 20: ([], ["1"]), 47: ([], ["1"]), 100: ([], [])}


def test_an_empty_benchmark_finds_nothing(spark, documents):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert {r["n_hit"] for r in find_contamination(documents, benchmark).collect()} == {0}
