"""Shards: the smallest possible largest shard, and gapless slots."""

import random
import zlib
from itertools import combinations

import pytest

from syncledger.llm.sharding import minimax_cuts, shard_by_size


def test_cuts_are_minimax():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True))
        best = min(largest(cuts) for n in range(min(shards, len(sizes))) for cuts in combinations(range(1, len(sizes)), n))
        found = minimax_cuts(sizes, shards)
        assert len(found) == shards and found == sorted(found) and found[0] == 0
        assert largest(found[1:]) == best


def test_documents_are_placed_once(make_documents):
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices("abcdé ", k=rng.randint(0, 200)))) for k in range(600)]
    rows += [(1000 + k, "the same text") for k in range(20)] + [(2000, None), (2001, ""), (None, "x"), (7, rows[7][1])]
    found = shard_by_size(make_documents(rows), 5).collect()
    assert sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in found) == sorted(-1 if i is None else i for i, _ in rows)
    by_shard, shard_of = {}, {}
    texts = {i: text or "" for i, text in rows}
    for r in found:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        by_shard.setdefault(r["shard"], []).append(r)
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
    assert sorted(by_shard) == list(range(5))
    for shard in by_shard.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
    sizes = [sum(r["size"] for r in shard) for shard in by_shard.values()]
    assert max(sizes) < 1.05 * sum(sizes) / 5


def test_at_least_one_shard(documents):
    with pytest.raises(ValueError):
        shard_by_size(documents, 0)
