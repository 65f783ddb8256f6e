"""Splitting a corpus into shards of nearly equal size without separating equal texts.

Texts are placed on a line by their hash, and the line is cut into many short stretches; a
stretch is the smallest unit that moves, so equal texts always share a shard. The shards
are contiguous runs of stretches that keep the largest shard as small as possible: a binary
search finds the least capacity with which filling shard after shard uses no more than the
wanted number, and the line is cut where that filling cuts it.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import identified_texts
from syncledger.operators.numbering import number_rows

STRETCHES_PER_SHARD = 4096
ROW_BYTES = 8


def fill(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Fill shards one by one up to ``capacity``; the first unit of each, or None if units are left over.

    ``ends`` are the running totals of the units' sizes.
    """
    firsts, first = [], 0
    for _ in range(shards):
        firsts.append(first)
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity, lo=first)
        if first == len(ends):
            return firsts + [first] * (shards - len(firsts))
    return None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """The first unit of each of ``shards`` contiguous runs whose largest total is as small as possible."""
    if not sizes:
        return [0] * shards
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return fill(ends, low, shards)


def shard_by_size(
    documents: DataFrame, shards: int, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 bytes plus 8 (a NULL text has none), ``shard`` runs from 0
    to ``shards - 1`` and ``slot`` numbers the rows of a shard from 0 without gaps. Equal
    texts share a shard, so a text with very many copies may make one shard larger than the
    rest. Only the sizes of the stretches, a fixed number per shard, pass through the
    driver. Rows with a NULL id and repeated rows get a slot each; an empty table gives an
    empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    stretches = shards * STRETCHES_PER_SHARD
    text = F.coalesce("text", F.lit(""))
    rows = identified_texts(documents, id_column, text_column).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(stretches)).cast("int").alias("stretch"),
    )
    numbered = number_rows(rows, [F.col("stretch"), F.col("doc_id")], "position")
    totals = [(0, 0)] * stretches
    for row in numbered.groupBy("stretch").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect():
        totals[row["stretch"]] = (row["bytes"], row["n"])
    firsts = minimax_cuts([size for size, _ in totals], shards)
    rows_before = [0, *accumulate(n for _, n in totals)]
    shard = sum((F.col("stretch") >= first).cast("int") for first in firsts[1:]) if shards > 1 else F.lit(0)
    start = F.element_at(F.array(*[F.lit(rows_before[first]).cast("long") for first in firsts]), F.col("shard") + 1)
    return (
        numbered.withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - 1 - start).alias("slot"))
    )
