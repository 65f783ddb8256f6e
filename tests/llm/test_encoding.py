"""Encoding must give the ids of the vocabulary's own library, and decode to the text again."""

import random

import pytest
import sentencepiece

from syncledger.llm import subwords


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.Vocabulary.load(subwords.model_path())


def test_documents_round_trip(vocabulary, documents, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.model_path())
    encoded = subwords.encode(documents, vocabulary)
    found = {r["doc_id"]: (r["ids"], r["text"]) for r in subwords.decode(encoded, vocabulary).collect()}
    assert found == {i: (None if text is None else library.encode(text), text) for i, text in rows}


def test_lattices_of_units_give_the_same_ids(spark, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.model_path())
    rng = random.Random(1)
    pieces = [piece for piece in vocabulary.pieces if " " not in piece]
    units = {"".join(rng.choices(pieces, k=rng.randint(1, 5)))[:50] for _ in range(3_000)} | {"中x", "😀", "\n\n", "a\tb"}
    table = spark.createDataFrame([(u,) for u in units], "unit string")
    found = {r["unit"]: r["ids"] for r in subwords.encode_units(table, vocabulary).collect()}
    assert found == {unit: library.encode(unit) for unit in units}


@pytest.mark.parametrize("part", [5, 1 << 20])
def test_spaces_and_parts(vocabulary, monkeypatch, part):
    monkeypatch.setattr(subwords, "PART", part)
    encoder, rng = subwords.Encoder({}, vocabulary.model), random.Random(2)
    for _ in range(2_000):
        text = "".join(rng.choices(["a", "the", " ", "  ", "é", "\n", "中", "x1"], k=rng.randint(0, 14)))
        assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_the_table_of_common_units_keeps_its_bound(spark):
    counts = spark.createDataFrame([(f"u{k}", 1 + k // 10) for k in range(1_000)], "unit string, n long")
    found = {r["unit"] for r in subwords.most_common(counts, 100).collect()}
    assert 0 < len(found) <= 100 and "u999" in found
