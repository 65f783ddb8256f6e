"""The prefix trie against a plain dictionary of prefixes."""

import hashlib
import random

import numpy as np
import pytest

from syncledger.llm.prefix_trie import pack, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, key int"


def plain_trie(conversations):
    """``(conv_id, depth) -> figures`` of the conversations given as id -> list of (role, text)."""
    members, ends = {}, {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
        ends.setdefault(tuple(turns), []).append(i)
    nodes = {}
    for node in members:
        below = [n for n in members if n[: len(node)] == node]
        nodes[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(members[node]),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
    return nodes


def found_nodes(df):
    rows = df.collect()
    found = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_nodes_equal_those_of_a_plain_trie(spark, seed):
    rng = random.Random(seed)
    turns = [(r, t) for r in ("user", "assistant") for t in ("a", "bé", "")]
    conversations = {i: rng.choices(turns, k=rng.randint(0, 5)) for i in rng.sample(range(-500, 60_000), 120)}
    conversations |= {70_000 + i: [turns[0], turns[1], ("user", str(i % 40))] for i in range(60)}  # one hot beginning
    conversations |= {80_000 + 3_000 * i: [turns[3]] * 30 for i in range(9)}  # copies, far apart
    rows = [(i, k, *turn, "x", 1) for i, c in conversations.items() for k, turn in enumerate(c)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert found_nodes(found) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, 5, "", ""), (None, 0, "user", "x"), (3, 1, "u", "serx")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    user = ("user", "x")
    assert found_nodes(prefix_trie(table)) == plain_trie({1: [("", ""), user, user], 2: [("", "")], 3: [("u", "serx")]})
    assert prefix_trie(table.where("false")).collect() == []


def test_scattered_siblings_fit_in_the_arrays():
    rng = random.Random(9)
    paths = sorted({tuple(rng.choices(range(0, 3_000, 7), k=rng.randint(1, 3))) for _ in range(4_000)} | {(5, k) for k in range(200)})
    lengths = np.array([len(p) for p in paths])
    turns, starts = np.array([t for p in paths for t in p]), np.append(0, np.cumsum(lengths)[:-1])
    trie = pack(turns, starts, lengths)
    ends = {}
    for path in paths:
        state = 0
        for turn in path:
            child = trie.base[state] + turn
            assert trie.check[child] == state and child
            state = int(child)
        assert ends.setdefault(state, path) == path
    assert (trie.check >= 0).sum() == 1 + len({p[:d] for p in paths for d in range(1, len(p) + 1)})
    assert len(trie.check) < 4 * len(turns) + 8_000
