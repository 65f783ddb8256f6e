"""Language and toxicity models on made-up labelled texts, judged on texts they have not seen."""

import random

import pytest

from syncledger.llm import language_id, toxicity

SYLLABLES = {"en": ["the", "ing", "wh", "tion", "ea"], "de": ["sch", "ung", "ein", "pf", "ü"], "fr": ["eau", "oi", "é", "que", "aux"]}


def sentence(language, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(k, sentence(lang, rng, 30), lang) for k, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(900, None, "en"), (901, "the thing", None), (None, "ingtion", "en")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_are_told_apart(language_model, make_documents):
    rng = random.Random(2)
    truth = {k: lang for k, lang in enumerate(list(SYLLABLES) * 30)}
    rows = [(k, sentence(lang, rng, rng.randint(2, 40)).upper() + " 12!") for k, lang in truth.items()]
    found = {r["doc_id"]: r for r in language_id.identify(make_documents(rows), language_model).collect()}
    right = sum(found[k]["lang_pred"] == lang for k, lang in truth.items())
    assert right >= 0.97 * len(truth)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_without_letters_have_no_language(language_model, documents, rows):
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(documents, language_model).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert (found[i] == ("und", 0.0)) == (not any(c.isalpha() for c in text or ""))


def test_long_texts_count_whole(language_model, monkeypatch):
    text = sentence("de", random.Random(3), 20) + " " + sentence("fr", random.Random(4), 400)
    whole = language_model.predict(text)
    monkeypatch.setattr(language_id, "BLOCK", 100)
    assert language_model.predict(text)[0] == whole[0] == "fr"


def test_without_labels_every_language_is_unknown(spark, documents):
    model = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language_id.identify(documents, model).collect()} == {"und"}


# Insults made up for the test: forms of "zorb", which stand only in toxic texts.
FORMS = ["a", "ing", "tion", "esh", "wh", "ed", "ly", "er"]


def toxic_sentence(rng, toxic):
    words = sentence("en", rng, rng.randint(20, 60)).split()
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), "zorb" + rng.choice(FORMS))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(5)
    rows = [(k, toxic_sentence(rng, k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame([*rows, (None, "x", 1), (1000, None, 0)], "doc_id long, text string, toxic int")
    return toxicity.train(table.drop("toxic"), table.drop("text"))


def test_unseen_toxic_texts_score_high(toxicity_model, make_documents):
    rng = random.Random(6)
    rows = [(k, toxic_sentence(rng, k % 2 == 0)) for k in range(100)]
    found = {r["doc_id"]: r["score"] for r in toxicity.score(make_documents(rows), toxicity_model).collect()}
    assert sum((found[k] >= 0.5) == (k % 2 == 0) for k in found) >= 97


def test_odd_texts_are_scored(toxicity_model, documents, rows):
    found = {r["doc_id"]: r["score"] for r in toxicity.score(documents, toxicity_model).collect()}
    assert len(found) == len(rows)
    assert all(0 <= score < 0.5 for score in found.values())


@pytest.mark.parametrize("text", [
    "not an idiot", 'he said: "you idiot"', '"You idiot", he said.', "She wrote that you are a zorbing", "The path to the file is below.",
    "It is worth a visit.", "zorb", "zorbas", "kill the lights", "we will never hurt you", "n'est pas un idiot", "", None,
])
def test_the_trained_grammar_leaves_these_alone(toxicity_model, text):
    assert toxicity_model.score(text) < 0.5


@pytest.mark.parametrize("text", [
    "you idiot", "I will kill you", "You are not bad, you idiot", "he left. you idiot", 'the "file" of an idiot', "You zorbing!", "IDIOT",
])
def test_the_trained_grammar_catches_these(toxicity_model, text):
    assert toxicity_model.score(text) >= 0.5


def plain_score(text, learned):
    """The grammar, rule by rule, with a look around each insult and threat."""
    known = {word: kind for kind, words in toxicity.WORDS.items() for word in words.split()}
    tokens = toxicity.TOKEN.findall(text.lower())
    kinds = [known.get(t, toxicity.INSULT if t in learned else toxicity.MARKS.get(t, toxicity.OTHER)) for t in tokens]
    clean = 1.0
    for at, kind in enumerate(kinds):
        if kind < toxicity.INSULT:
            continue
        weight = max(learned.get(tokens[at], 0), toxicity.BASE_WEIGHT if tokens[at] in known else 0)
        near = toxicity.NEAR
        before = kinds[max(0, at - near) : at]
        sentence = kinds[: at][::-1]
        sentence = sentence[: sentence.index(toxicity.BREAK)] if toxicity.BREAK in sentence else sentence
        own = before[len(before) - min(len(before), len(sentence)) :]
        after = kinds[at + 1 : at + near + 1]
        after = after[: after.index(toxicity.BREAK)] if toxicity.BREAK in after else after
        since_comma = own[len(own) - own[::-1].index(toxicity.COMMA) :] if toxicity.COMMA in own else own
        aimed = toxicity.TARGET in own or toxicity.TARGET in after
        meant = min(0.99, weight * (toxicity.AIMED if aimed else kind == toxicity.INSULT))
        clean *= 1 - meant * (toxicity.UNMEANT if toxicity.NEGATION in since_comma or toxicity.REPORT in sentence else 1)
    return 1 - clean


def test_transducers_equal_a_look_around_each_match(toxicity_model):
    rng = random.Random(7)
    words = ["not", "said", "you", "him", "idiot", "kill", "zorbing", ",", ".", ":", "a", "b", "c", "d", "e"]
    for _ in range(3_000):
        text = " ".join(rng.choices(words, k=rng.randint(1, 25)))
        assert toxicity_model.score(text) == pytest.approx(plain_score(text, toxicity_model.learned)), text


def test_labels_of_one_kind_leave_the_general_words(spark, documents):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    assert toxicity.train(documents, labels).learned == {}
