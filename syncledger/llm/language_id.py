"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, every run of other characters than letters becomes one space, and
the 1-, 2- and 3-grams are hashed into a fixed number of buckets. The model is a matrix of
log-probabilities (buckets x languages), small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, identified_texts, in_batches

BUCKET_BITS = 15
BLOCK = 1 << 20
MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letters_of(text: str) -> np.ndarray:
    """Code points of the text's words in lower case, each word followed by one space; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = letter_table()[codes]
    if not letter.any():
        return codes[:0]
    after = np.zeros_like(letter)
    after[1:] = letter[:-1]
    return np.where(letter, codes, np.uint32(32))[letter | after]


def ngram_buckets(codes: np.ndarray) -> np.ndarray:
    """Bucket numbers of all 1-, 2- and 3-grams, each length hashed with its own multipliers."""
    codes = np.concatenate(([np.uint32(32)], codes)).astype(np.uint32)
    hashed, grams = np.zeros_like(codes), []
    for n, multiplier in enumerate(MULTIPLIERS, 1):
        hashed = hashed[: len(codes) - n + 1] * np.uint32(31) + codes[n - 1 :] * multiplier
        grams.append(hashed >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(grams)


def blocks_of(text: str) -> Iterator[np.ndarray]:
    """N-gram buckets of a text, a bounded part of it at a time."""
    for start in range(0, len(text), BLOCK):
        codes = letters_of(text[start : start + BLOCK])
        if len(codes):
            yield ngram_buckets(codes)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log-probabilities of buckets (one column per language)."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0.0 without letters or languages."""
        total, seen = self.priors.copy(), False
        for buckets in blocks_of(text or ""):
            counts = np.bincount(buckets, minlength=1 << BUCKET_BITS)
            used = np.flatnonzero(counts)
            total += counts[used] @ self.log_probabilities[used]
            seen = True
        if not seen or not self.languages:
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(
    labelled: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    rows_per_language: int = 10_000,
) -> LanguageModel:
    """Fit the model to labelled documents.

    About ``rows_per_language`` documents of each language are used, chosen by the hash of
    their id; a language with fewer gives all. Rows without text or language teach nothing.
    """
    rows = labelled.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = rows.groupBy(F.col("lang").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    sizes = rows.sparkSession.createDataFrame(sizes.collect(), sizes.schema)
    chosen = (
        rows.join(F.broadcast(sizes), F.col("lang") == F.col("language"))
        .where(F.pmod(F.xxhash64("doc_id"), F.col("n")) < rows_per_language)
        .select("lang", "text")
        .repartition(32)
    )
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for buckets in blocks_of(text):
                    own = counts.setdefault(language, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                    own += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for language, own in counts.items():
            used = np.flatnonzero(own)
            yield batch_of(schema, [language] * len(used), used, own[used])

    counts = (
        in_batches(chosen).mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    documents = {row["language"]: row["n"] for row in sizes.collect()}
    languages = tuple(sorted(set(counts["lang"].to_pylist())))
    matrix = np.full((1 << BUCKET_BITS, len(languages)), 0.5)
    place = {language: k for k, language in enumerate(languages)}
    columns = np.array([place[x] for x in counts["lang"].to_pylist()], dtype=int)
    matrix[counts["bucket"].to_numpy().astype(int), columns] += counts["n"].to_numpy()
    priors = np.log(np.array([documents[x] for x in languages], dtype=float))
    return LanguageModel(languages, priors, np.log(matrix / matrix.sum(axis=0)) if languages else matrix)


def identify(
    documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, its whole text read.

    ``lang_pred`` is one of the model's languages, or ``und`` (score 0) for a text that is
    NULL, empty or without a letter. Repeated rows get a row each.
    """
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text) for text in batch["text"].to_pylist()]
            scored = batch_of(schema, [x[0] for x in found], [x[1] for x in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *scored.columns], ["doc_id", *schema.names])

    texts = identified_texts(documents, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return in_batches(texts).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
