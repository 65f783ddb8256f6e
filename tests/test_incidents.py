"""Incidents: the best cut against all cuts of short series, and made-up entries with one bad evening."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from syncledger.plans.incidents import error_incidents, level_stretches

ENTRY = "time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int, log_group string"


def best_cut(counts):
    """The least cost over all cuts, then the fewest stretches, then the earliest ends."""
    n = len(counts)
    penalty = 2 * float(np.var(counts)) * math.log(n)
    options = []
    for size in range(n):
        for cuts in combinations(range(1, n), size):
            edges = [0, *cuts, n]
            spread = sum(float(np.var(counts[a:b])) * (b - a) for a, b in zip(edges, edges[1:]))
            options.append((round(spread + penalty * (size + 1), 6), size, edges[1:]))
    return min(options)[2]


def test_stretches_equal_the_best_of_all_cuts():
    rng = random.Random(1)
    series = [[rng.choice([0, 0, 1, 9, rng.randint(0, 30)]) for _ in range(rng.randint(1, 11))] for _ in range(150)]
    for counts in [*series, [0], [5, 5, 5], [0, 1, 0], [0, 0, 9, 9, 0, 0], [1, 2] * 5]:
        assert [end for _, end in level_stretches(np.array(counts))] == best_cut(counts)


def entry(hour, n, group, message, level="INFO"):
    return (datetime(2024, 1, 1) + timedelta(hours=hour, seconds=n), f"r{n}", level, message, "f", n, group)


def test_an_evening_with_errors_is_one_incident(spark):
    failure = "Balances are not in sync {{ userId: 'u{}', subscriptionBalance: 1, paymentBalance: -2 }}"
    rows = [entry(h, 0, "a", "fine") for h in range(72)] + [entry(h, 1, "a", "odd error") for h in range(0, 72, 9)]
    rows += [entry(h, 10 + n, "a", failure.format(n % 3), "ERROR") for h in range(40, 44) for n in range(12)]
    rows += [entry(h, n, "b", "late error") for h in (0, 47) for n in range(40 if h else 1)]  # lasts to the end
    rows += [entry(0, 0, "quiet", "fine"), (None, "r", "ERROR", "no time", "f", 1, "a")]
    found = sorted(tuple(r) for r in error_incidents(spark.createDataFrame(rows, ENTRY)).collect())
    start = datetime(2024, 1, 2, 16)
    assert found == [
        ("a", start, start + timedelta(hours=4), 48, 12.0, 48, 3),
        ("b", datetime(2024, 1, 2, 23), None, 40, 40.0, 0, 0),
    ]
    assert error_incidents(spark.createDataFrame([], ENTRY)).collect() == []
