"""Fingerprints that show how much of two documents is alike (context-triggered piecewise hashing).

A hash rolls over the bytes of a text, and where it ends in enough one bits a chunk ends. So
chunks depend on what stands around them, not on their position, and an edit changes only the
chunks it touches. A fingerprint lists two characters a chunk. The number of one bits, the
block size, doubles the length of chunks with each step: a text gets the smallest one at which
it has fewer than ``CHUNKS`` boundaries, and signatures at that one and the next two, so that
texts of different lengths still have a block size in common.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from syncledger.llm.frames import identified_texts, in_batches

CHUNKS = 64
SIZES = 3
CONTEXT = 4
ROLLED = 32
PART = 1 << 20
DIGITS = string.ascii_letters + string.digits + "+/"
TOKENS = [a + b for a in DIGITS for b in DIGITS]
MIX, MORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def least_hash(size: int) -> np.uint64:
    """The smallest hash that begins with ``size`` one bits."""
    return np.uint64((1 << 64) - (1 << (64 - size)))


def boundaries(data: bytes, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The smallest block size from ``size`` on with fewer than ``CHUNKS`` boundaries, their ends and hashes."""
    padded = bytes(ROLLED - 1) + data
    ends, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for start in range(0, len(data), PART):
        length = min(PART, len(data) - start)
        rolled = np.ndarray((length + 24,), "<u8", padded, offset=start, strides=(1,)) * MIX
        for width in (8, 16):  # two neighbouring windows make one of twice the width
            rolled ^= rolled >> np.uint64(32)
            rolled = rolled[width:] * MORE + rolled[:-width]
        rolled ^= rolled >> np.uint64(32)
        rolled *= MIX
        found = np.flatnonzero(rolled >= least_hash(size))
        ends, hashes = np.append(ends, found + start + 1), np.append(hashes, rolled[found])
        while len(ends) >= CHUNKS:
            size += 1
            kept = hashes >= least_hash(size)
            ends, hashes = ends[kept], hashes[kept]
    return size, ends, hashes


def fingerprint(text: str | None) -> str:
    """``size:signature:signature:signature`` of a whole text; NULL counts as empty."""
    data = (text or "").encode()
    guess = max(0, (len(data) // CHUNKS).bit_length() - 4)
    size, ends, hashes = boundaries(data, guess)
    if guess and len(ends) < CHUNKS // 2:  # a monotonous text: a smaller size may do
        size, ends, hashes = boundaries(data, 0)
    parts = [str(size)]
    for larger in range(size, size + SIZES):
        cuts = ends[hashes >= least_hash(larger)].tolist()
        if data and (not cuts or cuts[-1] < len(data)):
            cuts.append(len(data))
        chunks = zip([0, *cuts], cuts, strict=False)
        parts.append("".join(TOKENS[zlib.crc32(data[max(0, a - CONTEXT) : b]) & 4095] for a, b in chunks))
    return ":".join(parts)


def common_length(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit a token of ``a``."""
    places: dict[str, int] = {}
    for k, token in enumerate(a):
        places[token] = places.get(token, 0) | 1 << k
    every = (1 << len(a)) - 1
    row = every
    for token in b:
        met = row & places.get(token, 0)
        row = ((row + met) | (row - met)) & every
    return len(a) - row.bit_count()


def likeness(a: str | None, b: str | None) -> float | None:
    """How alike two fingerprints are, from 0 to 1: one less their edit distance (chunks taken
    out and put in) a chunk, at the smallest block size they share; 0 without one."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    size = max(int(size_a), int(size_b))
    if size - min(int(size_a), int(size_b)) >= SIZES:
        return 0.0
    left, right = ([s[k : k + 2] for k in range(0, len(s), 2)] for s in (of_a[size - int(size_a)], of_b[size - int(size_b)]))
    distance = len(left) + len(right) - 2 * common_length(left, right)
    return 1 - distance / max(1, len(left) + len(right))


@F.pandas_udf(StringType())
def fingerprint_of(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column."""
    return text.map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprint columns are; NULL where one is NULL."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


def add_fingerprints(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every row, from its whole text.

    Equal texts have equal fingerprints. A NULL text counts as empty; an empty text's
    fingerprint has no chunks and is like no other. Repeated rows and rows with a NULL id each
    give a row. Compare fingerprints with ``likeness_of``.
    """
    texts = in_batches(identified_texts(documents, id_column, text_column))
    text = F.coalesce("text", F.lit(""))
    return texts.select("doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint_of(text).alias("fingerprint"))

