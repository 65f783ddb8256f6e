"""Benchmark decontamination with a positional inverted index of the training documents.

The index holds, for each document, the positions of every word that occurs in the
benchmark; it is stored, each document's postings in one row, so that looking up a phrase
moves no postings between machines. A phrase is found from its rarest word on: the list of
that word gives candidate starts, and each further list, shifted by the word's offset in
the phrase, removes those that it does not confirm. What is left are exact occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, identified_texts, in_batches
from syncledger.llm.words import plain_words
from syncledger.session import materialize

BLOCK_BYTES = 32 << 20
NEAR_TERMS = 4
POSTINGS = "struct<n_words: long, terms: binary, counts: binary, positions: binary>"
FOUND = "struct<spans: array<struct<first: int, after: int>>, items: array<string>, near: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return [word for part in plain_words(text) for word in part]


@dataclass
class Phrases:
    """The windows of a block of benchmark items, as arrays of term numbers (one row per window)."""

    vocabulary: dict[bytes, int]
    names: list[str | None]
    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        owners, lengths, rows = [], [], []
        for number, (_, text) in enumerate(items):
            codes = [vocabulary.setdefault(word, len(vocabulary)) for word in words_of(text)]
            size = min(window, len(codes))
            for start in range(len(codes) - size + 1 if codes else 0):
                owners.append(number)
                lengths.append(size)
                rows.append(codes[start : start + size] + codes[start : start + 1] * (window - size))
        length = np.array(lengths, dtype=np.int64)
        offsets = np.tile(np.arange(window, dtype=np.int64), (len(rows), 1))
        offsets[offsets >= length[:, None]] = 0
        terms = np.array(rows, dtype=np.int64).reshape(-1, window)
        return cls(vocabulary, [name for name, _ in items], np.array(owners, dtype=np.int64), length, terms, offsets)

    def rarest_first(self, frequency: np.ndarray) -> Phrases:
        """The windows with their terms in order of rising frequency, sorted by their rarest term."""
        order = np.argsort(frequency[self.terms], axis=1, kind="stable")
        terms, offsets = (np.take_along_axis(x, order, axis=1) for x in (self.terms, self.offsets))
        rows = np.argsort(terms[:, 0], kind="stable")
        return Phrases({}, self.names, self.item[rows], self.length[rows], terms[rows], offsets[rows])


def postings(vocabulary: dict[bytes, int]):
    """A column function: a text's number of words, and the positions of the known ones, grouped by term."""

    def index(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            parts = [np.array([vocabulary.get(word, -1) for word in part], dtype=np.int32) for part in plain_words(text)]
            codes = np.concatenate(parts)
            known = np.flatnonzero(codes >= 0).astype(np.int32)
            order = np.argsort(codes[known], kind="stable")
            terms, counts = np.unique(codes[known], return_counts=True)
            rows.append((len(codes), terms.tobytes(), counts.astype(np.int32).tobytes(), known[order].tobytes()))
        return pd.DataFrame(rows, columns=["n_words", "terms", "counts", "positions"])

    return F.pandas_udf(index, POSTINGS)


def term_frequencies(index: DataFrame, column: str, size: int) -> np.ndarray:
    """How often each of ``size`` terms occurs in all documents."""
    schema = pa.schema([("term", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for terms, counts in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                total[np.frombuffer(terms, np.int32)] += np.frombuffer(counts, np.int32)
        used = np.flatnonzero(total)
        yield batch_of(schema, used, total[used])

    counted = (
        in_batches(index.select(f"{column}.terms", f"{column}.counts"), 4096).mapInArrow(count, "term int, n long")
        .groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    )
    frequency = np.zeros(size, dtype=np.int64)
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return frequency


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] ... starts[i] + counts[i] - 1`` for every i, one after another."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())


class Postings:
    """One document's postings as a sorted array of (term, position) keys."""

    def __init__(self, terms: bytes, counts: bytes, positions: bytes) -> None:
        self.terms = np.frombuffer(terms, np.int32).astype(np.int64)
        self.counts = np.frombuffer(counts, np.int32).astype(np.int64)
        self.positions = np.frombuffer(positions, np.int32).astype(np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.keys = np.repeat(self.terms << 32, self.counts) + self.positions

    def within(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term occurs at a position from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (terms << 32) + np.maximum(low, 0))
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= (terms << 32) + high) & (high >= 0)

    def candidates(self, rarest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows sorted by rarest term: every row whose term occurs, with each position of that term."""
        low, high = np.searchsorted(rarest, self.terms), np.searchsorted(rarest, self.terms, side="right")
        used = np.flatnonzero(high > low)
        pairs = (high - low)[used] * self.counts[used]
        nth = runs(np.zeros(len(used), dtype=np.int64), pairs)
        counts = np.repeat(self.counts[used], pairs)
        return np.repeat(low[used], pairs) + nth // counts, self.positions[np.repeat(self.firsts[used], pairs) + nth % counts]


def lookup(phrases: Phrases, near_words: int):
    """A column function: where phrases occur in a document's postings, and which items occur only loosely."""
    # Neighbouring windows of an item mostly share their rarest terms; one of them is enough for the loose search.
    tells_more = np.zeros(len(phrases.item), dtype=bool)
    tells_more[np.unique(np.column_stack([phrases.item, phrases.terms[:, :NEAR_TERMS]]), axis=0, return_index=True)[1]] = True

    def find(indexed: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for terms, counts, positions in zip(indexed["terms"], indexed["counts"], indexed["positions"], strict=True):
            document = Postings(terms, counts, positions)
            window, position = document.candidates(phrases.terms[:, 0])
            row, near = window[tells_more[window]], position[tells_more[window]]
            start = position - phrases.offsets[window, 0]
            for k in range(1, phrases.terms.shape[1]):
                if not len(window):
                    break
                at = start + phrases.offsets[window, k]
                kept = document.within(phrases.terms[window, k], at, at)
                window, start = window[kept], start[kept]
            spans = []
            for first, after in sorted(set(zip(start.tolist(), (start + phrases.length[window]).tolist(), strict=True))):
                if spans and first <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(after, spans[-1][1]))
                else:
                    spans.append((first, after))
            exact = set(phrases.item[window].tolist())

            for k in range(1, min(NEAR_TERMS, phrases.terms.shape[1])):
                if not len(row):
                    break
                kept = document.within(phrases.terms[row, k], near - near_words, near + near_words)
                row, near = row[kept], near[kept]
            loose = set(phrases.item[row].tolist()) - exact
            names = phrases.names
            rows.append((
                [{"first": a, "after": b} for a, b in spans],
                sorted({names[i] for i in exact if names[i] is not None}),
                sorted({names[i] for i in loose if names[i] is not None}),
            ))
        return pd.DataFrame(rows, columns=["spans", "items", "near"])

    return F.pandas_udf(find, FOUND)


def covered(spans: Column) -> Column:
    """Number of words in the union of spans."""
    start = F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda done, span: F.struct(
            F.greatest(done["to"], span["after"]).alias("to"),
            (done["n"] + F.greatest(span["after"] - F.greatest(span["first"], done["to"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )


def search_block(texts: DataFrame, phrases: Phrases, near_words: int) -> DataFrame:
    """``texts`` with ``n_words``, and the ``spans``, ``items`` and ``near`` items that these phrases have there."""
    carried = [c for c in texts.columns if c != "text"]
    index = materialize(in_batches(texts).select(*carried, postings(phrases.vocabulary)("text").alias("indexed")))
    ranked = phrases.rarest_first(term_frequencies(index, "indexed", len(phrases.vocabulary)))
    found = in_batches(index).select(*carried, F.col("indexed.n_words").alias("n_words"), lookup(ranked, near_words)("indexed").alias("found"))
    return found.select(*carried, "n_words", "found.*")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    near_words: int = 26,
) -> DataFrame:
    """What every document shares with the benchmark.

    Returns ``doc_id, n_words, spans, n_hit, items, near_items``: the document's words, the
    stretches of words inside any occurrence of ``window`` consecutive item words (of a
    shorter item: all its words), their number of words, the ids of the items found so, and
    those of items of which only the rarest words of a window stand within ``near_words`` of each other.
    A NULL or empty text has no words, an item without words is never found, one without an
    id is found but not named. Repeated rows get a row each.

    A benchmark of more than ``BLOCK_BYTES`` of text is searched in blocks of about that size, one
    after another: the matches of a block are stored before the next one is loaded.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("name"), F.col(item_text_column).alias("words")).where("words IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    texts = identified_texts(documents, id_column, text_column)

    def search(rows: DataFrame, number: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(n_blocks)) == number)
        return search_block(rows, Phrases.of([tuple(row) for row in block.collect()], window), near_words)

    if n_blocks == 1:
        found = search(texts, 0)
    else:
        rows = materialize(texts.withColumn("row", F.monotonically_increasing_id()))
        # every document has a row in the first block's matches, and in others only if something was found
        stored = [materialize(search(rows, k).where(F.lit(k == 0) | (F.size("items") + F.size("near") + F.size("spans") > 0))) for k in range(n_blocks)]
        found = reduce(DataFrame.unionByName, stored).groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")],
        )
    return found.select(
        "doc_id", "n_words", "spans", covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"), F.array_sort(F.array_except("near", "items")).alias("near_items"),
    )


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` of a document stands in benchmark text."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
