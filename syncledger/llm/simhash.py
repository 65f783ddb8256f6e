"""Near-duplicate detection by SimHash fingerprints and a hierarchical index in Gray order.

Two 64-bit fingerprints that differ in at most ``d`` bits agree on at least two of ``d + 2``
blocks of bits. So the index has, for every choice of two blocks, an upper node for each bit
pattern found there. Below it the fingerprints are sorted by Gray rank, which places codes
that differ in few bits side by side, and are cut into nodes of neighbours with many common
bits. Two nodes are compared by the common bits of both first: if those already differ in
more than ``d`` places, the whole pair of groups is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.components import connected_components
from syncledger.llm.frames import identified_texts, in_batches
from syncledger.llm.words import spaced_words
from syncledger.session import materialize

SEED = 42
NODE = 64
CODES_PER_BATCH = 4096


def shingle_hashes(text: str | None, length: int) -> Iterator[np.ndarray]:
    """Hashes of all shingles of ``length`` words, A-Z in lower case; a shorter text is one shingle."""
    before: list[bytes] = []
    hashed = False
    for found in spaced_words(text, lower=True):
        words = before + found
        if len(words) >= length:
            shingles = zip(*(words[k:] for k in range(length)), strict=False)
            yield np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=np.uint64)
            hashed = True
            before = words[len(words) - length + 1 :]
        else:
            before = words
    if before and not hashed:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(before), SEED)], dtype=np.uint64)


def fingerprint(text: str | None, length: int) -> int:
    """The 64-bit SimHash: a bit is 1 where over half of the shingles' hashes have it. No words give 0."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, length):
        total += len(hashes)
        for start in range(0, len(hashes), 1 << 14):
            part = np.ascontiguousarray(hashes[start : start + (1 << 14)], dtype="<u8")
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int32)
    packed = np.packbits(2 * ones > total, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) of every document's whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([fingerprint(text, shingle) for text in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], codes], ["doc_id", "fingerprint"])

    texts = identified_texts(documents, id_column, text_column)
    return in_batches(texts.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(
        hashed, "doc_id long, fingerprint long"
    )


def gray_rank(code: Column) -> Column:
    """Position of a code in the sequence of Gray codes, shifted so that signed order is the order of ranks."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def block_masks(distance: int) -> list[int]:
    """One mask (a signed long) for every choice of two of ``distance + 2`` blocks of bits."""
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def nodes_of(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the nodes of ``NODE`` neighbouring codes, the bits on which each node's codes agree, and a code of each."""
    starts = np.arange(0, len(codes), NODE)
    differing = np.bitwise_or.reduceat(codes ^ np.repeat(codes[starts], NODE)[: len(codes)], starts)
    return starts, ~differing, codes[starts]


def close_pairs(left: np.ndarray, right: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of (unsigned) codes of ``left`` and ``right`` that differ in at most ``distance`` bits."""
    if len(left) <= NODE and len(right) <= NODE:
        return np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= distance)
    (starts_l, same_l, code_l), (starts_r, same_r, code_r) = nodes_of(left), nodes_of(right)
    apart = (code_l[:, None] ^ code_r[None, :]) & same_l[:, None] & same_r[None, :]
    found = []
    for i, j in zip(*np.nonzero(np.bitwise_count(apart) <= distance), strict=True):
        a, b = starts_l[i], starts_r[j]
        x, y = close_pairs(left[a : a + NODE], right[b : b + NODE], distance)
        found.append((x + a, y + b))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts_l[:0], starts_l[:0])


def as_stars(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked position to the first one that it reaches: as few links, with the same components."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            linked = np.flatnonzero(label != np.arange(size))
            return linked, label[linked]


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between ids whose codes differ in at most ``distance`` bits, or that such links connect.

    ``codes`` has distinct ``fingerprint`` values with one ``doc_id`` each. Sorted rows reach
    the tasks in batches; a pattern's codes within one batch are compared there, and
    patterns that may go on in another batch are kept as leaves, which are then compared
    pair by pair where their common bits allow it.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("level"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("pattern")) for k, m in enumerate(block_masks(distance))])
    order = ["level", "pattern", "rank"]
    ordered = (
        codes.withColumn("rank", gray_rank(F.col("fingerprint"))).withColumn("node", F.explode(masks))
        .select("node.level", "node.pattern", "rank", "fingerprint", "doc_id")
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, pattern, _, code, ids = (np.asarray(c) for c in batch.columns)
            cuts = np.flatnonzero((level[1:] != level[:-1]) | (pattern[1:] != pattern[:-1])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(ids)]))
            a, b = [ids[:0]], [ids[:0]]
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                own = code[start:end].view(np.uint64)
                x, y = as_stars(end - start, *close_pairs(own, own, distance))
                a.append(ids[start:end][x])
                b.append(ids[start:end][y])
            a, b = np.concatenate(a), np.concatenate(b)
            leaves = sorted({0, len(starts) - 1})
            none, lists = [None] * len(a), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array([*a, *[None] * len(leaves)], pa.int64()),
                pa.array([*b, *[None] * len(leaves)], pa.int64()),
                pa.array([*none, *(level[starts[k]] for k in leaves)], pa.int32()),
                pa.array([*none, *(pattern[starts[k]] for k in leaves)], pa.int64()),
                pa.array([*none, *(code[starts[k] : ends[k]] for k in leaves)], lists),
                pa.array([*none, *(ids[starts[k] : ends[k]] for k in leaves)], lists),
            ], ["a", "b", "level", "pattern", "codes", "ids"])

    found = materialize(in_batches(ordered, CODES_PER_BATCH).mapInArrow(
        compare, "a long, b long, level int, pattern long, codes array<long>, ids array<long>"
    ))

    first = F.element_at("codes", 1)
    differing = F.aggregate("codes", F.lit(0).cast("long"), lambda seen, x: seen.bitwiseOR(x.bitwiseXOR(first)))
    leaves = found.where("codes IS NOT NULL").select(
        "level", "pattern", "codes", "ids", first.alias("code"), F.bitwise_not(differing).alias("same"),
        F.element_at("ids", 1).alias("leaf"),
    )
    other = leaves.select(*[F.col(c).alias(f"other_{c}") for c in leaves.columns])
    apart = F.col("code").bitwiseXOR(F.col("other_code")).bitwiseAND(F.col("same")).bitwiseAND(F.col("other_same"))
    met = leaves.join(
        other,
        (F.col("level") == F.col("other_level")) & (F.col("pattern") == F.col("other_pattern"))
        & (F.col("leaf") < F.col("other_leaf")) & (F.bit_count(apart) <= distance),
    ).select("codes", "ids", "other_codes", "other_ids")

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, ids, other_codes, other_ids in zip(*(c for c in batch.columns), strict=True):
                left, right = (np.asarray(c.values).view(np.uint64) for c in (codes, other_codes))
                x, y = close_pairs(left, right, distance)
                both = np.concatenate((np.asarray(ids.values), np.asarray(other_ids.values)))
                a, b = as_stars(len(both), x, y + len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(both[a]), pa.array(both[b])], ["a", "b"])

    return found.where("a IS NOT NULL").select("a", "b").union(in_batches(met, 32).mapInArrow(compare_leaves, "a long, b long"))


def group_near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the document's own included.
    ``fingerprint`` has 16 hexadecimal digits. Texts without words (NULL, empty) all have
    fingerprint zero and are linked like any other. Ids are integers; a row with a NULL id
    gets its group's ``component_id`` but links no groups. Repeated rows get a row each.
    """
    coded = materialize(fingerprints(documents, id_column=id_column, text_column=text_column, shingle=shingle))
    groups = coded.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    groups = materialize(groups)
    components = connected_components(near_links(groups.drop("n"), distance))
    named = (
        groups.join(components, F.col("doc_id") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("code"), F.coalesce("component", "doc_id").alias("component_id"))
    )
    return coded.join(named, F.col("fingerprint") == F.col("code"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
