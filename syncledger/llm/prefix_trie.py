"""The trie of all conversation prefixes: which conversations share their first turns, and what sharing saves.

A conversation is a path of turns, each a digest of role and text with the length of the text.
The distinct paths are sorted over the whole corpus, so that a shard holds a stretch of the trie
however many conversations begin alike. In its task, a shard numbers its turns densely and packs
its trie in two arrays: the child of state ``s`` by turn ``t`` is ``base[s] + t``, and ``check``
names its parent. Only the nodes above a shard's first and last path can reach into other shards;
their figures add up over the shards, and all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from syncledger.llm.frames import batch_of
from syncledger.session import materialize

TURN = 24  # bytes of a turn in a path: 16 of its digest, 8 with the length of its text
IDS_PER_SEGMENT = 4096
BLOCK, BLOCKS = 1024, 64  # siblings are tried at so many slots, so many times, before they go to the end
NOBODY = hashlib.sha256(b"").hexdigest()
NODES = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("ends_sha256", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()),
])
NODE_COLUMNS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "ends_sha256 string, key binary, parent_key binary"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``: every conversation's turns in order, ``TURN`` bytes each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    placed = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"), turn.alias("digits")).alias("at"))
    if conversations is not None:
        placed = placed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    digits = F.transform(F.array_sort(F.collect_list("at")), lambda at: at["digits"])
    return placed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(digits, "")).alias("path"))


class DoubleArray:
    """A trie in two arrays: ``base[s] + t`` is the child of state ``s`` by turn ``t`` if ``check`` of it is ``s``."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self.low = self.top = 1  # no slot before low is free, none from top on is taken

    def reach(self, end: int) -> None:
        """Make room for slots up to ``end``."""
        more = max(0, end - len(self.check))
        if more:
            more = max(more, len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        self.reach(self.top + count)
        slots = self.low + np.flatnonzero(self.check[self.low : self.top + count] < 0)[:count]
        self.low = int(slots[0])
        return slots

    def add_only_children(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Slots of children without siblings: any free ones will do."""
        slots = self.free(len(parents))
        self.base[parents], self.check[slots] = slots - turns, parents
        self.low, self.top = int(slots[-1]) + 1, max(self.top, int(slots[-1]) + 1)
        return slots

    def add_siblings(self, parent: int, turns: np.ndarray) -> np.ndarray:
        """Slots of one parent's children, which keep the distances of their turns: the first free
        places that fit, or else the end."""
        span = turns - turns[0]
        start = self.top
        for low in range(self.low, min(self.top, self.low + BLOCKS * BLOCK), BLOCK):
            self.reach(low + BLOCK + int(span[-1]) + 1)
            fits = low + np.flatnonzero(self.check[low : low + BLOCK] < 0)
            if low == self.low and not len(fits):
                self.low += BLOCK
            for step in span[1:].tolist():
                fits = fits[self.check[fits + step] < 0]
                if not len(fits):
                    break
            else:
                start = int(fits[0])
                break
        self.reach(start + int(span[-1]) + 1)
        slots = start + span
        self.base[parent], self.check[slots] = start - turns[0], parent
        self.top = max(self.top, int(slots[-1]) + 1)
        return slots


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> DoubleArray:
    """The trie of sorted, distinct paths: path ``k`` has ``turns[starts[k]:][:lengths[k]]``."""
    trie = DoubleArray(len(turns) + 2)
    state = np.zeros(len(starts), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        at = np.flatnonzero(lengths > depth)
        parent, turn = state[at], turns[starts[at] + depth]
        new = np.append(True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1]))
        parents, codes = parent[new], turn[new]
        families = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(families, len(parents)))
        slots = np.zeros(len(parents), np.int64)
        for family, size in zip(families[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            slots[family : family + size] = trie.add_siblings(int(parents[family]), codes[family : family + size])
        alone = families[sizes == 1]
        if len(alone):
            slots[alone] = trie.add_only_children(parents[alone], codes[alone])
        state[at] = slots[np.cumsum(new) - 1]
    return trie


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of a path, from the empty one on."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.digest()]
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN])
        keys.append(digest.digest())
    return keys


def nodes_of(paths: list[bytes], members: list[int], least: list[int], ends: list[str], seen: int, extends: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's sorted, distinct paths, level by level.

    ``seen`` is the depth down to which the first path runs along the last one of the shard
    before (-1 without one): nodes down to there were counted as nodes in that shard. ``extends`` tells that
    the first path continues that path, which was counted as a leaf there.
    """
    lengths = np.array([len(p) // TURN for p in paths])
    starts = np.append(0, np.cumsum(lengths)[:-1])
    units = np.frombuffer(b"".join(paths), dtype=f"S{TURN}")
    text_bytes = np.frombuffer(b"".join(paths), dtype=">i8").reshape(-1, 3)[:, 2].astype(np.int64)
    turns = np.unique(units, return_inverse=True)[1].reshape(-1).astype(np.int64)
    trie = pack(turns, starts, lengths)
    weight, smallest, closing = np.array(members), np.array(least), np.array(ends, dtype=object)
    first, last = prefix_keys(paths[0]), prefix_keys(paths[-1])

    levels, place = [], np.zeros(len(trie.check), np.int64)
    state = np.zeros(len(paths), np.int64)
    for depth in range(int(lengths.max()) + 1):
        at = np.flatnonzero(lengths >= depth)
        if depth:
            step = trie.base[state[at]] + turns[starts[at] + depth - 1]
            if (trie.check[step] != state[at]).any():
                raise AssertionError("a path left the trie")
            state[at] = step
        new = np.flatnonzero(np.append(True, state[at][1:] != state[at][:-1]))
        slots, head = state[at][new], at[new]
        place[slots] = np.arange(len(slots))
        n = np.add.reduceat(weight[at], new)
        own = np.ones(len(slots), np.int64)
        own[0] -= at[0] == 0 and depth <= seen
        size = text_bytes[starts[head] + depth - 1] if depth else np.zeros(1, np.int64)
        key = np.full(len(slots), None, dtype=object)
        if at[-1] == len(paths) - 1:
            key[-1] = last[depth]
        if at[0] == 0:
            key[0] = first[depth]
        levels.append({
            "conv_id": np.minimum.reduceat(smallest[at], new), "n": n, "own": own, "key": key,
            "parent": place[trie.check[slots]] if depth else None, "saved": (n - own) * size,
            "ends": np.where(lengths[head] == depth, closing[head], None), "children": np.zeros(len(slots), np.int64),
            "all_children": np.zeros(len(slots), np.int64), "first": at[0] == 0,
        })
    for upper, lower in zip(levels, levels[1:], strict=False):
        np.add.at(upper["children"], lower["parent"], lower["own"])
        np.add.at(upper["all_children"], lower["parent"], 1)
    for level in levels:
        level["leaves"] = (level["all_children"] == 0).astype(np.int64)
    for upper, lower in zip(levels[-2::-1], levels[:0:-1], strict=True):
        np.add.at(upper["leaves"], lower["parent"], lower["leaves"])
        np.add.at(upper["saved"], lower["parent"], lower["saved"])
    for depth, level in enumerate(levels):
        if extends and depth <= seen:
            level["leaves"][0] -= 1
        above = levels[depth - 1] if depth else None
        yield batch_of(
            NODES, level["conv_id"], np.full(len(level["n"]), depth), above["conv_id"][level["parent"]] if depth else [None],
            level["n"], level["children"], level["leaves"], level["saved"], level["ends"].tolist(), level["key"].tolist(),
            above["key"][level["parent"]].tolist() if depth else [None],
        )


def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather a shard's rows, sorted by path and then by id, and yield its nodes."""
    paths, members, least, ends, digest, seam = [], [], [], [], None, None
    for batch in batches:
        rows = (batch[c].to_pylist() for c in ("path", "ids", "members", "least", "seen", "extends"))
        for path, ids, count, smallest, seen, extends in zip(*rows, strict=True):
            seam = seam or (seen, extends)
            if paths and path == paths[-1]:
                digest.update(b"," + ids.encode())
                members[-1] += count
                least[-1] = min(least[-1], smallest)
                continue
            if paths:
                ends.append(digest.hexdigest())
            digest = hashlib.sha256(ids.encode())
            paths.append(path)
            members.append(count)
            least.append(smallest)
    if paths:
        yield from nodes_of(paths, members, least, [*ends, digest.hexdigest()], *seam)


@F.pandas_udf(LongType())
def common_turns(a: pd.Series, b: pd.Series) -> pd.Series:
    """The number of turns that two paths have in common from their start; -1 without a first path."""

    def common(a: bytes | None, b: bytes) -> int:
        if a is None:
            return -1
        size = min(len(a), len(b))
        differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
        return (int(differ[0]) if len(differ) else size) // TURN

    return pd.Series([common(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def with_seams(segments: DataFrame, shard: Column) -> DataFrame:
    """Each shard's rows with what its first path shares with the last path of the shard before: two small values a shard."""
    edges = segments.groupBy(shard.alias("shard")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    seen = common_turns("before", "first")
    seams = edges.select("shard", seen.alias("seen"), F.coalesce(F.octet_length("before") == seen * TURN, F.lit(False)).alias("extends"))
    return segments.withColumn("shard", shard).join(F.broadcast(seams), "shard")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct sequence of first turns of any conversation, the empty one included.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; ``conversations`` may add ids
    that have no turns. Turns are ordered by ``turn``, NULL first, ties by their content; repeated
    rows are turns of their own; a NULL role or text counts as empty; rows with a NULL ``conv_id``
    belong to no conversation. A conversation's turns meet in one row, of 24 bytes a turn.

    Returns ``conv_id`` (the smallest member; with ``depth`` it names the node), ``depth``,
    ``parent_conv_id`` (the smallest member of the parent), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (below or at the node), ``saved_bytes`` (text that need not be stored or read
    again, over the subtree) and ``ends_sha256`` (of the ids of the members that end there, in
    order, joined by commas). Without conversations there are no nodes.
    """
    segment = F.floor(F.col("conv_id") / IDS_PER_SEGMENT)
    segments = conversation_paths(turns, conversations).groupBy("path", segment.alias("segment")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("least"),
    )
    segments = materialize(segments.repartitionByRange("path").sortWithinPartitions("path", "segment"))
    nodes = materialize(with_seams(segments, F.spark_partition_id()).mapInArrow(read_shard, NODE_COLUMNS))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    across = nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"),
        *sums, F.max("ends_sha256").alias("ends_sha256"), F.first("parent_key").alias("parent_key"),
    )
    within = nodes.where("key IS NULL")
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("whole_parent"))
    below = across.unionByName(within.where("parent_key IS NOT NULL")).join(parents, "parent_key", "left")
    found = within.where("parent_key IS NULL").unionByName(
        below.withColumn("parent_conv_id", F.col("whole_parent")).drop("whole_parent")
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
    )
