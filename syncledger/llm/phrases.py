"""Phrases of two and three words that occur together more than their parts suggest, by Toivonen's method.

A phrase can only be frequent if its parts are. A sample of the documents proposes frequent words
and pairs. A pass over all documents then counts, exactly, the proposed phrases and their border:
every phrase that was not proposed although all its parts were. If a border phrase turns out to
be frequent, phrases that contain it were not counted, and a further pass counts those, until
no such phrase is left. The proposals are held as one bit each of a table of hashes, whose
size is bounded: a bit set by chance makes a pass count a phrase too many, never one too few.

Most counted phrases are rare, so a pass has about as many counts as words. Tasks send them as
arrays, one for each slot of hashes, and each slot's arrays are summed where they meet; only
frequent phrases become rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, in_batches
from syncledger.llm.words import parts_of
from syncledger.session import materialize

UNKNOWN = "und"
BREAKS = b".,;:!?\n\v\f\r"
FOLDED = bytes(range(65, 91)) + BREAKS + b"\t"
TRANSLATED = bytes.maketrans(FOLDED, FOLDED[:26].lower() + b"." * len(BREAKS) + b" ")
WORDS_PER_PART = 2_000_000
NAMES_HELD = 500_000
ROWS_SENT = 256
SLOT_BITS = 11
SAMPLE = 16
PARTS = 64
LEAST_BITS, MOST_BITS = 20, 29
BITS_PER_ROW = 32_768
COUNTS = pa.schema([
    ("a", pa.int64()), ("b", pa.int64()), ("c", pa.int64()), ("lang", pa.string()), ("word", pa.string()),
    ("proposed", pa.bool_()), ("n", pa.int64()),
])
COUNT_COLUMNS = "a long, b long, c long, lang string, word string, proposed boolean, n long"
PACKED = pa.schema([
    ("slot", pa.int32()), ("size", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary()),
])
PACKED_COLUMNS = "slot int, size int, lang string, words binary, numbers binary"


def pair_key(a, b):
    """A hash of two words' hashes, for arrays."""
    return a ^ (b << np.uint64(21)) ^ (b >> np.uint64(43))


def pair_key_of(a: Column, b: Column) -> Column:
    """``pair_key`` of columns."""
    return a.bitwiseXOR(F.shiftleft(b, 21)).bitwiseXOR(F.shiftrightunsigned(b, 43))


@dataclass
class Proposals:
    """Hashes of words and pairs that may be frequent, one bit each."""

    bits: int
    table: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each hash may be proposed."""
        at = keys >> np.uint64(64 - self.bits)
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    @classmethod
    def of(cls, phrases: DataFrame) -> Proposals:
        """The words and pairs of a table of counts; at least 16 bits a phrase up to a table of 64 MB."""
        keys = phrases.where("c = 0").select(F.when(F.col("b") == 0, F.col("a")).otherwise(pair_key_of(F.col("a"), F.col("b"))).alias("key"))
        bits = min(MOST_BITS, max(LEAST_BITS, (16 * keys.count()).bit_length()))
        at = F.shiftrightunsigned("key", 64 - bits)
        rows = keys.groupBy(F.floor(at / BITS_PER_ROW).cast("long").alias("row")).agg(
            F.bitmap_construct_agg(at % BITS_PER_ROW).alias("table")
        )
        table = np.zeros(1 << bits >> 3, dtype=np.uint8)
        for row in rows.toLocalIterator():
            start = row["row"] * BITS_PER_ROW // 8
            table[start : start + BITS_PER_ROW // 8] = np.frombuffer(row["table"], np.uint8)
        return cls(bits, table)


class Names(dict):
    """Hashes of one language's words, each made once; a word's language is part of its hash."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})
        self.lang = lang

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(self.lang.encode() + b"\n" + word, 42) or 1
        return key


def words_of(text: str, names: Names) -> Iterator[np.ndarray]:
    """Hashes of a text's words, 0 where a piece ends."""
    for part in parts_of(text.encode(), frozenset(BREAKS)):
        words = part.translate(TRANSLATED).replace(b".", b" . ").split()
        yield np.fromiter(map(names.__getitem__, words), np.uint64, len(words))
        yield np.zeros(1, np.uint64)


def key_of(phrases: Sequence[np.ndarray]) -> np.ndarray:
    """A hash of each phrase, from the arrays of its words' hashes."""
    return reduce(pair_key, phrases)


def tallied(phrases: Sequence[np.ndarray], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct phrase first stands, in order of their hashes, and the sum of its ``counts`` (1 for each place)."""
    keys = key_of(phrases)
    order = np.argsort(keys)

    def starts(*columns: np.ndarray) -> np.ndarray:
        new = np.zeros(len(order), bool)
        new[:1] = True
        for column in columns:
            ordered = column[order]
            new[1:] |= ordered[1:] != ordered[:-1]
        return np.flatnonzero(new)

    at = starts(*phrases)
    if len(phrases) > 1 and len(at) != len(starts(keys)):  # two phrases share a hash
        order = np.lexsort((*phrases, keys))
        at = starts(*phrases)
    if counts is None:
        return order[at], np.diff(np.append(at, len(order)))
    return order[at], np.add.reduceat(counts[order], at) if len(at) else counts


def packed(phrases: Sequence[np.ndarray], counts: np.ndarray, lang: str | None = None, written: Sequence[bytes] = ()) -> Iterator[pa.RecordBatch]:
    """Phrases in order of their hashes, and their counts, as one row of ``PACKED`` for each slot; words also as they are written."""
    numbers = np.stack([*phrases, counts.astype(np.uint64)])
    limits = np.arange(1, 1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)
    ends = [0, *np.searchsorted(key_of(phrases), limits).tolist(), len(counts)]
    filled = [(slot, start, end) for slot, (start, end) in enumerate(pairwise(ends)) if end > start]
    for k in range(0, len(filled), ROWS_SENT):
        rows = filled[k : k + ROWS_SENT]
        yield batch_of(
            PACKED, [slot for slot, _, _ in rows], [len(phrases)] * len(rows), [lang] * len(rows),
            [b"\n".join(written[start:end]) for _, start, end in rows], [numbers[:, start:end].tobytes() for _, start, end in rows],
        )


def count_phrases(
    texts: DataFrame, now: Proposals | None, before: Sequence[Proposals] = (), longest: int = 3, min_count: int = 1
) -> DataFrame:
    """Exact counts, from ``min_count`` on, of all phrases whose parts are all in ``now``, but not all in one of ``before``.

    Without ``now`` every phrase of up to ``longest`` words counts; without ``before`` so does every
    word. A phrase has its words' hashes in ``a, b, c``, 0 for none; a word also its ``lang`` and
    ``word``. A row with three zeros has the number of all words of its ``lang``.
    """

    def both(known: np.ndarray) -> np.ndarray:
        return known[:-1] & known[1:]

    def new(parts: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Places where two neighbouring parts are in ``now``, and were in none of ``before``."""
        wanted = real & both(now.has(parts)) if now else real.copy()
        for earlier in before:
            wanted &= ~both(earlier.has(parts))
        return np.flatnonzero(wanted)

    def word_rows(words: np.ndarray, names: dict[str, Names]) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(words, return_counts=True)
        for lang, held in names.items():
            written, keys = list(held), np.fromiter(held.values(), np.uint64, len(held))
            order = np.argsort(keys)
            order = order[keys[order] != 0]
            n = counts[np.searchsorted(found, keys[order])]
            yield from packed([keys[order]], n, lang, [written[k] for k in order.tolist()])
            yield from packed([np.array([held[b""]], np.uint64)], n.sum(keepdims=True), lang, [b""])  # all words of the language

    def places(words: np.ndarray, at: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        phrases = [words[at + k] for k in range(size)]
        first, counts = tallied(phrases)
        yield from packed([column[first] for column in phrases], counts)

    def count(words: np.ndarray, names: dict[str, Names]) -> Iterator[pa.RecordBatch]:
        if not before:
            yield from word_rows(words, names)
        real = both(words != 0)
        yield from places(words, new(words, real), 2)
        if longest > 2:
            yield from places(words, new(pair_key(words[:-1], words[1:]), both(real)), 3)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, held = {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                known = names.setdefault(lang, Names(lang))
                for part in words_of(text, known):
                    parts.append(part)
                    held += len(part)
                if held > WORDS_PER_PART or sum(map(len, names.values())) > NAMES_HELD:
                    yield from count(np.concatenate(parts), names)
                    names, parts, held = {}, [], 0
        if parts:
            yield from count(np.concatenate(parts), names)

    def summed(slot: pa.Table) -> pa.Table:
        """The frequent phrases of a slot."""
        found = []
        for size in (1, 2, 3):
            rows = slot.filter(pc.equal(slot["size"], size))
            if not len(rows):
                continue
            numbers = [np.frombuffer(row, np.uint64).reshape(size + 1, -1) for row in rows["numbers"].to_pylist()]
            *phrases, counts = np.concatenate(numbers, axis=1)
            first, n = tallied(phrases, counts)
            lang = word = pa.nulls(len(first), pa.string())
            if size == 1:
                lang = rows["lang"].take(np.repeat(np.arange(len(rows)), [row.shape[1] for row in numbers])[first]).combine_chunks()
                written = b"\n".join(rows["words"].to_pylist()).split(b"\n")
                word = pa.array([written[k].decode() for k in first.tolist()], pa.string())
            phrases = [column[first] for column in phrases]
            total = pc.equal(word, "").fill_null(False).to_numpy(zero_copy_only=False)
            proposed = total | now.has(key_of(phrases)) if now and size < 3 else total
            hashes = [np.where(total, 0, column.view(np.int64)) for column in phrases] + [np.zeros(len(first), np.int64)] * (3 - size)
            batch = batch_of(COUNTS, *hashes, lang, word, proposed, n.astype(np.int64))
            found.append(batch.filter(pa.array((n >= min_count) | total)))
        return pa.Table.from_batches(found, COUNTS)

    return in_batches(texts.select("lang", "text")).mapInArrow(read, PACKED_COLUMNS).groupBy("slot").applyInArrow(summed, COUNT_COLUMNS)


def frequent_phrases(texts: DataFrame, sampled: Column, min_count: int) -> DataFrame:
    """The counts, as ``count_phrases`` returns them, of every phrase that occurs ``min_count`` times, and of all words of each language."""
    sample = count_phrases(texts.where(sampled), None, longest=2, min_count=min(2, min_count))
    now, before, passes = Proposals.of(materialize(sample.where("a <> 0"))), [], []
    while True:
        passes.append(materialize(count_phrases(texts, now, before, min_count=min_count)))
        if passes[-1].where(~F.col("proposed") & (F.col("c") == 0)).isEmpty():
            return reduce(DataFrame.unionByName, passes)
        before.append(now)
        now = Proposals.of(reduce(DataFrame.unionByName, passes).where("a <> 0"))


def cut(whole: Column, k: int, left: Column, right: Column) -> Column:
    """``score, k, l, r`` of a phrase cut after its first ``k`` words, in exact arithmetic."""
    whole, times = whole.cast("decimal(15,0)"), left.cast("decimal(15,0)") * right.cast("decimal(15,0)")
    score = F.call_function("div", whole * whole * F.lit(1_000_000), times)
    return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))


def mine_phrases(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
    min_count: int = 10, covered: int = 50, top: int = 2000,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two or three words.

    A-Z count as lower case. Punctuation and line breaks end a piece, blanks and tabs a word; a phrase
    lies within a piece. It occurs ``a`` times, at least ``min_count``. Its score, a * a / (l * r) in
    millionths, compares that with its two parts at the weakest cut. A pair goes if some three words
    around it occur in ``covered`` percent of its places or more. Ties go to the more frequent
    phrase, then to the alphabet; ``n`` counts the language's words.

    A NULL text has no words, a NULL language is ``und``; repeated rows count as often as they occur.
    One document in ``SAMPLE``, by its id, is read to propose phrases; all are counted.
    """
    texts = documents.select(
        F.coalesce(lang_column, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.col(id_column).alias("doc_id"),
    )
    counts = frequent_phrases(texts, F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0, min_count)
    words = counts.where("a <> 0 AND b = 0").select("a", "lang", "word", "n")
    triples = counts.where("c <> 0").select("a", "b", "c", F.col("n").alias("whole"))

    second = words.select(F.col("a").alias("b"), F.col("word").alias("second"), F.col("n").alias("n_second"))
    pairs = materialize(
        counts.where("b <> 0 AND c = 0").select("a", "b", F.col("n").alias("whole"))
        .join(words.withColumnRenamed("word", "first"), "a").join(second, "b")
        .select("a", "b", "lang", "first", "second", "whole", F.col("n").alias("n_first"), "n_second")
    )
    around = triples.select("a", "b", "whole").union(triples.select("b", "c", "whole")).groupBy("a", "b").agg(F.max("whole").alias("around"))
    left_pairs = pairs.join(around, ["a", "b"], "left").where(
        F.coalesce(100 * F.col("around") < covered * F.col("whole"), F.lit(True))
    ).select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), F.col("whole").alias("a"),
             cut(F.col("whole"), 1, F.col("n_first"), F.col("n_second")).alias("cut"))

    start = pairs.select("a", "b", "lang", "first", "second", F.col("whole").alias("n_start"), "n_first")
    end = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("second").alias("third"), F.col("whole").alias("n_end"), F.col("n_second").alias("n_third"))
    longer = triples.join(start, ["a", "b"]).join(end, ["b", "c"]).select(
        "lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), F.col("whole").alias("a"),
        F.least(
            cut(F.col("whole"), 1, F.col("n_first"), F.col("n_end")), cut(F.col("whole"), 2, F.col("n_start"), F.col("n_third")),
        ).alias("cut"),
    )
    # the best of each language are among the best of each part of its phrases
    found = left_pairs.unionByName(longer).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("a = 0").select("lang", "n")
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
