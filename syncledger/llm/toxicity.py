"""Toxicity scoring with a weighted finite-state grammar over clauses.

A lexical transducer turns each word into a symbol: insult, threat, target, negation or verb of
saying. It knows a few general words, and those that labelled documents teach it, each with a
weight. Transducers for negation, report and target then read the symbols in one pass and mark
every insult and threat with what holds where it stands. The marks decide what a match is worth,
so "you idiot", "not an idiot" and 'he said: "you idiot"' are told apart; training can weigh
words, but can't change that. A document's score is the chance that one of its matches is meant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, identified_texts, in_batches
from syncledger.session import materialize

OTHER, BREAK, COMMA, QUOTE, NEGATION, REPORT, TARGET, INSULT, THREAT = range(9)

# General words of the grammar in English, German, French and Spanish.
WORDS = {
    NEGATION: "not never no nobody isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says told called quoted wrote claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    TARGET: "you your you're he she they him her them du dich ihr euch er sie tu toi vous elle ils tú usted ustedes ellos ella",
    INSULT: "idiot idiots stupid moron loser pathetic scum trash dumb jerk trottel dummkopf arschloch imbécile connard crétin estúpido imbécil gilipollas",
    THREAT: "kill hurt destroy beat shoot stab töten umbringen verprügeln tuer frapper détruire matar golpear destruir",
}
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;:,\n\"“”„«»]")
MARKS = dict.fromkeys(".!?;\n", BREAK) | dict.fromkeys(",", COMMA) | dict.fromkeys('"“”„«»', QUOTE) | {":": OTHER}
SPOKEN = re.compile(b"[^\\x00]")
PART = 1 << 20
BASE_WEIGHT = 0.8  # of the general insults and threats
SURE, CHANCE, LEAST_SHARE = 4.2, 16.0, 0.02
LIKELY, FEW, BEGINNING, RELATED = 2.5, 3, 4, 6
DOUBT = 8
NEAR = 4  # words over which a negation or a target reaches
QUOTED = 60  # words after which an open quote is taken for a stray sign
UNMEANT = 0.05  # what is left of a match that is negated or reported
AIMED = 1.2  # what a target adds to an insult


def tokens_of(text: str | None) -> Iterator[list[str]]:
    """Lower-case words and clause ends of a text, a bounded part of it at a time, cut at spaces where there are any."""
    text, start = text or "", 0
    while start < len(text):
        end = start + PART
        if end < len(text):
            space = text.find(" ", end, end + PART)
            end = space if space > 0 else end
        yield TOKEN.findall(text[start:end].lower())
        start = end


class Lexicon(dict):
    """The symbols of words, and the weights of insults and threats."""

    def __init__(self, learned: dict[str, float]) -> None:
        super().__init__(MARKS)
        self.weights = dict(learned)
        for symbol, words in WORDS.items():
            self.update(dict.fromkeys(words.split(), symbol))
            if symbol >= INSULT:
                self.weights.update({word: max(BASE_WEIGHT, learned.get(word, 0.0)) for word in words.split()})
        self.update({word: INSULT for word in learned if word not in self})

    def __missing__(self, word: str) -> int:
        return OTHER


@dataclass
class Match:
    """An insult or threat, and what the transducers found where it stands."""

    at: int
    insult: bool
    weight: float
    negated: bool
    reported: bool
    aimed: bool

    def meant(self) -> float:
        """The chance that the match is meant; a threat needs a target."""
        weight = self.weight * (AIMED if self.aimed else float(self.insult))
        return min(0.99, weight) * (UNMEANT if self.negated or self.reported else 1.0)


def read(symbols: bytes, weights: Iterator[float]) -> list[Match]:
    """Run the transducers over the symbols of a text; ``weights`` are those of its insults and threats in order.

    A negation reaches ``NEAR`` words, but not past a comma. A target counts up to ``NEAR`` words before or
    after. A verb of saying reports the rest of its sentence, and a quote that it opens or follows.
    """
    matches, never = [], -QUOTED
    negation = target = never
    saying = False
    opened, closed, first_quoted = None, never, 0
    for found in SPOKEN.finditer(symbols):
        at, symbol = found.start(), symbols[found.start()]
        if opened is not None and at - opened > QUOTED:
            opened = None
        if symbol == BREAK:
            negation = target = never
            saying = saying and opened is not None
        elif symbol == COMMA:
            negation = never
        elif symbol == QUOTE:
            if opened is None:
                opened, first_quoted = at, len(matches)
            else:
                opened, closed = None, at
        elif symbol == NEGATION:
            negation = at
        elif symbol == REPORT:
            saying = True
            if at - closed <= NEAR:
                for match in matches[first_quoted:]:
                    match.reported |= match.at < closed
        elif symbol == TARGET:
            target = at
            for match in reversed(matches):
                if at - match.at > NEAR or BREAK in symbols[match.at : at]:
                    break
                match.aimed = True
        else:
            matches.append(Match(at, symbol == INSULT, next(weights), at - negation <= NEAR, saying, at - target <= NEAR))
    return matches


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights."""

    learned: dict[str, float]

    def score(self, text: str | None, lexicon: Lexicon | None = None) -> float:
        """The chance that some match of a text is meant."""
        lexicon, clean = lexicon or Lexicon(self.learned), 1.0
        for tokens in tokens_of(text):
            symbols = bytes(map(lexicon.__getitem__, tokens))
            if INSULT in symbols or THREAT in symbols:
                weights = (lexicon.weights[word] for word, symbol in zip(tokens, symbols, strict=True) if symbol >= INSULT)
                for match in read(symbols, weights):
                    clean *= 1 - match.meant()
        return 1 - clean


def learned_words(sample: DataFrame) -> dict[str, float]:
    """Insults: words that stand in far more toxic than clean documents.

    ``sample`` has ``text`` and ``toxic``. A word counts by itself if its excess would hardly come about by
    chance (log-odds over ``SURE``, log-likelihood ratio over ``CHANCE``) and it stands in at least
    ``LEAST_SHARE`` of the toxic documents, so that the words of a few near copies do not. With less
    evidence (log-odds over ``LIKELY``, ``FEW`` toxic documents) it counts if ``RELATED`` such words begin alike, as forms of one insult do. Only whole words are learned, so that no other word is taken for an insult because of its first
    letters. A word's weight is the share of toxic documents among those that have it and ``DOUBT`` clean ones.
    """
    schema = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                seen[toxic].update({word for tokens in tokens_of(text) for word in tokens if word not in MARKS})
        words = list(seen[True] | seen[False])
        yield batch_of(schema, words, [seen[True][w] for w in words], [seen[False][w] for w in words])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return {}
    share = n_toxic / (n_toxic + n_clean)
    found = F.col("toxic") + F.col("clean")
    excess = sum(
        F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / (found * expected))).otherwise(0.0)
        for kind, expected in (("toxic", share), ("clean", 1 - share))
    )
    odds = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("clean") + 0.5) / n_clean)
    likely = materialize(
        in_batches(sample).mapInArrow(count, "word string, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((odds > LIKELY) & (F.col("toxic") >= FEW))
        .withColumn("sure", (odds > SURE) & (excess > CHANCE) & (F.col("toxic") >= LEAST_SHARE * n_toxic))
    )
    beginnings = F.transform(F.sequence(F.lit(BEGINNING), F.length("word") - 1), lambda k: F.col("word").substr(F.lit(1), k))
    begun = likely.where(F.length("word") > BEGINNING).select("word", F.explode(beginnings).alias("beginning"))
    families = begun.groupBy("beginning").count().where(F.col("count") >= RELATED)
    related = begun.join(families, "beginning").select("word").distinct().withColumn("related", F.lit(True))
    rows = likely.join(related, "word", "left").where("sure OR related").select(
        "word", (F.col("toxic") / (found + DOUBT)).alias("weight")
    ).collect()
    return {row["word"]: row["weight"] for row in rows}


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    rows_per_class: int = 6_000,
) -> ToxicityModel:
    """Learn words from about ``rows_per_class`` toxic and as many clean documents.

    They are chosen by the hash of their id from all labelled ones. Without documents of
    both kinds the general words remain.
    """
    known = labels.select(F.col(id_column).alias("labelled_id"), (F.col(label_column) == 1).alias("toxic")).dropna().distinct()
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    n = F.when(F.col("toxic"), F.lit(sizes.get(True, 1))).otherwise(F.lit(sizes.get(False, 1)))
    chosen = known.where(F.pmod(F.xxhash64("labelled_id"), n) < rows_per_class)
    texts = identified_texts(documents, id_column, text_column)
    sample = (
        texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
        .dropDuplicates().repartition(16)
    )
    return ToxicityModel(learned_words(sample))


def score(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1) for every document, its whole text read.

    A text without insults or threats, NULL and empty ones included, gets 0.
    Repeated rows get a row each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.learned)
        for batch in batches:
            scores = [model.score(text, lexicon) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = identified_texts(documents, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return in_batches(texts).mapInArrow(scored, f"doc_id {kind}, score double")
