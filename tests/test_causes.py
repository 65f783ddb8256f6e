"""Causes and precursors of failures against exhaustive plain-Python searches, and error families."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from syncledger.plans.causes import ATTRIBUTES, failure_causes, failure_precursors
from syncledger.plans.families import error_message_families
from syncledger.plans.models import hourly_error_model

TRANSACTION = "request_id string, user_id string, type string, source string, action string, currency string, time timestamp"
ENTRY = "time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int"
ERROR = "time timestamp, message string, source_file string, entry_index int"


def plain_causes(rows, failed, least, lift):
    counts = defaultdict(lambda: [0, 0])
    for row in rows:
        values = [row[2], row[3], row[4], row[5], row[6] and f"{row[6]:%H}"]
        full = [(name, value or "UNKNOWN") for name, value in zip(ATTRIBUTES, values)]
        for size in range(6):
            for part in combinations(full, size):
                counts[part][0] += 1
                counts[part][1] += row[:2] in failed
    n, hits = counts[()]
    found = {}
    for part, (t, f) in counts.items():
        above = [counts[part[:k] + part[k + 1:]] for k in range(len(part))]
        if part and t >= least and f and f * n >= lift * hits * t and all(f * t2 > f2 * t for t2, f2 in above):
            found[tuple(dict(part).get(name) for name in ATTRIBUTES)] = (t, f, f / t, (f / t) / (hits / n))
    return found


def test_causes_equal_an_exhaustive_search(spark):
    rng = random.Random(3)
    rows = []
    for k in range(1500):
        rows.append((
            None if k % 50 == 0 else f"r{k}", f"u{k % 9}", rng.choice(["DEBIT", "CREDIT", None]), rng.choice(["app", "web"]),
            rng.choice(["TRIP", "TOPUP", "REFUND"]), rng.choice(["SAR", "AED", "UNKNOWN"]), datetime(2024, 1, 1, rng.choice([3, 4, 20])),
        ))
    likely = lambda r: 0.7 if r[3] == "web" and r[4] == "REFUND" else 0.4 if r[6].hour == 20 else 0.05
    failed = {(r[0], r[1]) for r in rows if r[0] and rng.random() < likely(r)}
    errors = spark.createDataFrame([*failed, *list(failed)[:5], (None, "u0"), ("r1", "nobody")], "request_id string, user_id string")
    table = spark.createDataFrame(rows, TRANSACTION)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in failure_causes(table, errors).collect()}
    expected = plain_causes(rows, failed, 20, 1.5)
    assert found.keys() == expected.keys() and (None, "web", "REFUND", None, None) in found
    assert all(found[c] == pytest.approx(expected[c]) for c in found)
    assert failure_causes(table, errors.limit(0)).collect() == []


# Log messages made up for the test, with the label that each should get.
MESSAGES = {
    "Start syncing { id: 't1', newBalance: 5 }": "transaction",
    "Start syncing { id: 't2', newBalance: -5.5 }": "overdraft",
    "Lookup  done { code: 1 }": "Lookup done",
    "Retry after error\nstack": "Retry after error",
    "wallet 77 slow": "wallet",
    "12 things": "",
}
FAILURE = "Balances are not in sync { userId: 'u1', subscriptionBalance: 1, paymentBalance: -2 }"


def test_precursors_equal_an_exhaustive_search(spark):
    rng = random.Random(4)
    rows, requests = [], {}
    for r in range(120):
        messages = rng.choices(list(MESSAGES), k=rng.randint(0, 7)) + ["Lookup done"] * (9 if r % 40 == 0 else 0)
        fails = rng.random() < (0.6 if any("-5.5" in m for m in messages) else 0.2)
        labels = [MESSAGES.get(m, m) for m in messages]
        requests[r] = ([x for x in labels if x], fails)
        after = ["Lookup done", FAILURE] if fails else []
        for k, message in enumerate([*messages, *([FAILURE] if fails else []), *after]):
            rows.append((datetime(2024, 1, 1) + timedelta(seconds=k), f"r{r}", "ERROR" if message == FAILURE else "INFO", message, "f", k))
        if not messages and not fails:
            requests.pop(r)
    rows += [(None, "r1", None, "no level", "f", 99), (datetime(2024, 1, 1), None, "INFO", "no request", "f", 98)]
    counts = {True: Counter(), False: Counter()}
    for labels, fails in requests.values():
        counts[fails].update({c for size in range(1, 5) for c in combinations(labels, size)})
    least = max(2, 0.05 * sum(fails for _, fails in requests.values()))
    expected = {" > ".join(c): (n, counts[False][c], n / (n + counts[False][c])) for c, n in counts[True].items() if n >= least}
    found = {r["sequence"]: tuple(r)[1:] for r in failure_precursors(spark.createDataFrame(rows, ENTRY).repartition(3)).collect()}
    assert found == expected and len(found) > 50
    assert failure_precursors(spark.createDataFrame(rows[-2:], ENTRY)).collect() == []


def test_free_words_share_a_family(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(3, 9)))
    messages = [f"Unhandled rejection: {' '.join(word() for _ in range(rng.randint(1, 4)))} (see log)" for _ in range(60)]
    messages += [f"Wallet {k} of '{word()}' is locked {{\n  more" for k in range(30)]
    messages += ["Request failed", "Request failed again"] * 20 + ["Unhandled", ""]
    rows = [(datetime(2024, 1, 1, 0, k % 60), m, "f", k) for k, m in enumerate(messages)]
    found = {r["template"]: (r["errors"], r["variants"], r["example"]) for r in error_message_families(spark.createDataFrame(rows, ERROR)).collect()}
    assert {t: n for t, (n, *_) in found.items()} == {
        "Unhandled rejection: <*> (see log)": 60, "Wallet <*> of <*> is locked": 30, "Request failed": 20,
        "Request failed again": 20, "Unhandled": 1, "": 1,
    }
    assert found["Wallet <*> of <*> is locked"][2].startswith("Wallet 0 of")
    assert re.match("Unhandled rejection: ", found["Unhandled rejection: <*> (see log)"][2])
    assert error_message_families(spark.createDataFrame([], ERROR)).collect() == []


def test_one_extreme_hour_in_three_weeks_is_an_anomaly(spark):
    start = datetime(2024, 1, 1)  # a Monday
    rows = [(start + timedelta(hours=h), "error", "f", h) for h in range(0, 21 * 24, 2)]
    peak = [(start + timedelta(days=7 * week, hours=9), "error", "f", n) for week in range(3) for n in range(80 + week)]
    extreme = [(start + timedelta(days=9, hours=14), "error", "f", n) for n in range(500)]
    scored = {r["hour"]: r for r in hourly_error_model(spark.createDataFrame(rows + peak + extreme, ERROR)).collect()}
    assert len(scored) == 21 * 24 - 1
    assert [hour for hour, r in scored.items() if r["anomaly"]] == [start + timedelta(days=9, hours=14)]
    alone = hourly_error_model(spark.createDataFrame(extreme, ERROR)).collect()
    assert [(r["error_count"], r["z_score"], r["anomaly"]) for r in alone] == [(500, None, False)]
