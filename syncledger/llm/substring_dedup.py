"""Removing passages that an earlier document already has.

A passage is repeated if a window of consecutive words also starts in a document with a
smaller id. Windows are compared by 64-bit hashes of their word sequences. Each task first
settles the windows that several of its own documents share, so that a window leaves it
once however often it occurs there. The rest meet in shards by hash; a shard finds each
window's first document and sends the windows to remove to the places of the others, where
they meet the texts. Shards and places hold about ``SHARD_BYTES`` of text each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, identified_texts, in_batches
from syncledger.llm.words import spaced_words

CHUNK_WORDS = 1_500_000
SHARD_BYTES = 16 << 20
REPEATED = pa.schema([("place", pa.int64()), ("ids", pa.binary()), ("hashes", pa.binary())])
CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
FACTOR, MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return [word for part in spaced_words(text) for word in part]


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Hashes of all windows of consecutive words; none for fewer words."""
    size = len(words) - window + 1
    if size <= 0:
        return np.zeros(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    hashed = codes[:size].copy()
    for k in range(1, window):
        hashed *= FACTOR
        hashed ^= codes[k : k + size]
        hashed *= MIX
        hashed ^= hashed >> np.uint64(31)
    return hashed


def first_of_each(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows by (hash, id), and for each row in that order the smallest id with its hash."""
    by_id = np.argsort(ids, kind="stable")
    order = by_id[np.argsort(hashes[by_id], kind="stable")]
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else order
    return order, np.repeat(ids[order][starts], np.diff(np.append(starts, len(ordered))))


def place_of(doc_id: int, places: int) -> int:
    """The place of a document among ``places``, as ``pmod(xxhash64(doc_id), places)`` in SQL."""
    hashed = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    return (hashed - (hashed >> 63 << 64)) % places


def split_by(keys: np.ndarray, owners: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each key with its owners, in order so that they compress well, and their hashes."""
    order = np.lexsort((owners, keys))
    for part in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(part):
            yield int(keys[part[0]]), owners[part], hashes[part]


def repeated_windows(texts: DataFrame, window: int, shards: int) -> DataFrame:
    """``place, ids, hashes``: windows that also start in a document with a smaller id, packed by the place of their document."""
    names = ["shard", "settled", "ids", "hashes"]

    def rows(shard: int, settled: bool, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([shard], pa.int64()), pa.array([settled]), pa.array([ids.tobytes()]), pa.array([hashes.tobytes()])]
        return pa.RecordBatch.from_arrays(columns, names)

    def settle(ids: list[int], found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        owners, hashes = np.repeat(np.array(ids, dtype=np.int64), [len(x) for x in found]), np.concatenate(found)
        order, first = first_of_each(hashes, owners)
        owners, hashes = owners[order], hashes[order]
        later = owners > first
        if later.any():
            # tasks that share their passages still send these to different shards
            yield rows(place_of(ids[0], shards), True, owners[later], hashes[later])
        new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        owners, hashes = owners[new], hashes[new]
        for shard, own, part in split_by(hashes % np.uint64(shards), owners, hashes):
            yield rows(shard, False, own, part)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                hashes = window_hashes(words_of(text), window)
                if len(hashes):
                    ids.append(doc_id)
                    found.append(hashes)
                    held += len(hashes)
                if held > CHUNK_WORDS:
                    yield from settle(ids, found)
                    ids, found, held = [], [], 0
        if found:
            yield from settle(ids, found)

    def resolve(table: pa.Table) -> pa.Table:
        settled = np.array(table["settled"].to_pylist())
        parts = [
            (np.frombuffer(ids, np.int64), np.frombuffer(hashes, np.uint64))
            for ids, hashes in zip(table["ids"].to_pylist(), table["hashes"].to_pylist(), strict=True)
        ]
        known = [part for part, done in zip(parts, settled, strict=True) if done]
        open_ = [part for part, done in zip(parts, settled, strict=True) if not done]
        if open_:
            owners, hashes = (np.concatenate(x) for x in zip(*open_, strict=True))
            order, first = first_of_each(hashes, owners)
            later = owners[order] > first
            known.append((owners[order][later], hashes[order][later]))
        owners, hashes = (np.concatenate(x) for x in zip(*known, strict=True))
        ids, of = np.unique(owners, return_inverse=True)
        places = np.array([place_of(i, shards) for i in ids.tolist()], dtype=np.int64)[of]
        packed = [(place, own.tobytes(), part.tobytes()) for place, own, part in split_by(places, owners, hashes)]
        return pa.Table.from_batches([batch_of(REPEATED, *zip(*packed, strict=True))] if packed else [], REPEATED)

    return (
        in_batches(texts.where("doc_id IS NOT NULL"), 64).mapInArrow(collect, "shard long, settled boolean, ids binary, hashes binary")
        .groupBy("shard").applyInArrow(resolve, "place long, ids binary, hashes binary")
    )


def remove_repeats(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 13
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document, ``kept`` its text without repeated passages.

    Words stand between ASCII white space; a word goes if any window of ``window`` words
    over it also starts in a document with a smaller id, judged on the texts as given. The
    kept words are joined by single spaces. A NULL or empty text has no words, and one of
    fewer words than a window loses none. Ids are integers; a row with a NULL id neither
    loses words nor makes others lose any, and rows repeated with one id keep their own words.
    """
    texts = identified_texts(documents, id_column, text_column).withColumn("doc_id", F.col("doc_id").cast("long"))
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(shards))

    def cut(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        owners = np.frombuffer(b"".join(repeated["ids"].to_pylist()), np.int64)
        hashes = np.frombuffer(b"".join(repeated["hashes"].to_pylist()), np.uint64)
        known = {owner: part for owner, _, part in split_by(owners, owners, hashes)}
        rows = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist(), strict=True):
            words = words_of(text)
            left = words
            if doc_id in known:
                starts = np.flatnonzero(np.isin(window_hashes(words, window), known[doc_id]))
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                gone[starts] += 1
                gone[starts + window] -= 1
                left = [word for word, over in zip(words, np.cumsum(gone).tolist(), strict=False) if not over]
            rows.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
        return pa.Table.from_batches([batch_of(CUT, *zip(*rows, strict=True))] if rows else [], CUT)

    return (
        texts.withColumn("place", place).groupBy("place").cogroup(repeated_windows(texts, window, shards).groupBy("place"))
        .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    )
