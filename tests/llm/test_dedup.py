"""Exact, near and passage deduplication against plain Python statements of their rules."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from syncledger.llm import simhash
from syncledger.llm.components import connected_components
from syncledger.llm.exact_dedup import group_copies
from syncledger.llm.substring_dedup import remove_repeats


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_are_grouped(documents, rows, keep):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    best = min if keep == "smallest" else max
    expected = {}
    for text, ids in groups.items():
        for i in ids:
            expected[i] = (best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
    found = {r[0]: tuple(r[1:]) for r in group_copies(documents, keep=keep).collect()}
    assert found == expected


def test_a_heavy_text_is_spread_and_merged(make_documents):
    rows = [(i, "same text") for i in range(400)] + [(1000 + i, f"text {i}") for i in range(20)]
    found = {r["doc_id"]: r for r in group_copies(make_documents(rows)).collect()}
    assert {(r["keep_id"], r["group_size"]) for i, r in found.items() if i < 1000} == {(0, 400)}
    assert [i for i, r in found.items() if i < 1000 and r["kept"]] == [0]
    assert all(r["kept"] and r["group_size"] == 1 for i, r in found.items() if i >= 1000)


def test_repeated_rows_and_null_ids_keep_exactly_one(make_documents):
    found = group_copies(make_documents([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 2, False), (0, 2, True), (5, 3, False), (5, 3, False), (5, 3, True),
    ]


def test_normalised_texts_are_compared(make_documents):
    found = group_copies(make_documents([(1, "Aa"), (2, "aA")]), normalise=F.lower).collect()
    assert {r["group_size"] for r in found} == {2}


def plain_fingerprint(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + length]) for k in range(len(words) - length + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(links, nodes):
    """Smallest reachable node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_near_copies_share_a_component(documents, rows):
    codes = {i: plain_fingerprint(text, 3) for i, text in rows}
    links = [(a, b) for a in codes for b in codes if a < b and (codes[a] ^ codes[b]).bit_count() <= 3]
    components = components_of(links, codes)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.group_near_duplicates(documents).collect()}
    assert found == {i: (f"{codes[i]:016x}", components[i]) for i in codes}


def test_fingerprints_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    text = " ".join(f"w{k % 37}" for k in range(500))
    monkeypatch.setattr("syncledger.llm.words.PART", 50)
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("batch", [7, 4096])
def test_every_close_pair_of_codes_is_connected(spark, monkeypatch, batch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2)
    codes = {int(c) for c in centres}
    for centre in centres[:20]:
        code = int(centre)
        for _ in range(30):
            code ^= 1 << int(rng.integers(0, 64))
            codes.add(code)
    codes = sorted(codes)
    monkeypatch.setattr(simhash, "CODES_PER_BATCH", batch)
    signed = [(c - (1 << 64) if c >> 63 else c, k) for k, c in enumerate(codes)]
    table = spark.createDataFrame(signed, "fingerprint long, doc_id long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(table, 3)).collect()}
    links = [(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 3]
    assert {k: found.get(k, k) for k in range(len(codes))} == components_of(links, range(len(codes)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 100), (200, 201), (201, 200)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 200: 200, 201: 200}


def without_repeats(rows, window):
    """Kept words per document, every window looked up in all earlier documents."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {
            k + j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for j in range(window)
        }
        kept[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return kept


@pytest.mark.parametrize("chunk", [100, 1_500_000])
def test_repeated_passages_go(documents, rows, monkeypatch, chunk):
    monkeypatch.setattr("syncledger.llm.substring_dedup.CHUNK_WORDS", chunk)
    monkeypatch.setattr("syncledger.llm.substring_dedup.SHARD_BYTES", 20_000)
    found = {r[0]: tuple(r[1:]) for r in remove_repeats(documents, window=13).collect()}
    assert found == without_repeats(rows, 13)
