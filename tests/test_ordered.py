"""Segmented running windows and global numbering against plain sequential scans."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from syncledger.operators.numbering import number_rows


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    base = datetime(2030, 1, 1)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.1 else base + timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 5)
        # one hot key holds most rows
        rows.append(("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}", t, f"f{rnd.randint(0, 2)}", i, v))
    return rows


def _key(r):
    return (r[1] is None, r[1] or datetime.min, r[2], r[3])


def test_number_rows(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "k string, time timestamp, source_file string, entry_index int, v int").repartition(5)
    out = number_rows(df, [F.asc_nulls_last("time"), F.asc("source_file"), F.asc("entry_index")]).collect()
    got = {r.entry_index: r.seq for r in out}
    want = {r[3]: i for i, r in enumerate(sorted(rows, key=_key), 1)}
    assert got == want


def test_sorted_entries_come_back_in_order(spark, small_dir):
    from syncledger.plans import jobs

    seqs = [r.seq for r in jobs.run_sorted_entries(spark, small_dir).collect()]
    assert seqs == list(range(1, len(seqs) + 1))
