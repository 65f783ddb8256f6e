"""Daily accounts against plain Python over made-up transactions."""

import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from syncledger.plans import daily

TRANSACTION = (
    "transaction_id string, request_id string, user_id string, currency string, type string, amount decimal(20,6), "
    "old_balance decimal(20,6), new_balance decimal(20,6), time timestamp, source_file string, entry_index int"
)
FIELDS = [part.split()[0] for part in TRANSACTION.replace("(20,6)", "").split(", ")]


def made_up(n, seed=1):
    """Transactions as dicts: some logged twice, some incomplete, some starting from a stale balance."""
    rng, rows, balance = random.Random(seed), [], defaultdict(Decimal)
    for k in range(n):
        user, currency = rng.choice(["a", "b", "", "c", None]), rng.choice(["SAR", "AED", None])
        amount, kind = Decimal(rng.randint(1, 90)) / 4, rng.choice(["DEBIT", "CREDIT", "debit", None])
        old = balance[user, currency] + (7 if rng.random() < 0.1 else 0)
        new = old - amount if kind == "DEBIT" else old + amount
        balance[user, currency] = new
        time = None if rng.random() < 0.03 else datetime(2024, 1, 1) + timedelta(hours=3 * k, minutes=rng.randint(0, 400))
        row = [f"t{k}", f"r{k}", user, currency, kind, amount, old, new, time, "f", k]
        if rng.random() < 0.1:
            row[rng.choice([5, 6, 7])] = None
        rows.append(dict(zip(FIELDS, row)))
        if rng.random() < 0.1:
            rows.append(rows[-1] | {"entry_index": n + k, "time": time and time + timedelta(days=1)})
    return rows


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], TRANSACTION)


def in_order(rows):
    return sorted(rows, key=lambda r: (r["time"] is None, r["time"] or datetime.min, r["source_file"], r["entry_index"]))


def test_ranges_are_answered_from_stored_days(spark, scratch):
    rows = made_up(300)
    failed = {(r["request_id"], r["user_id"]) for r in rows[::5] if r["user_id"] is not None}
    table, errors = frame(spark, rows), spark.createDataFrame([*failed, *failed, (None, "a")], "request_id string, user_id string")
    path = os.path.join(scratch, "days")
    daily.store_days(daily.day_summaries(table.limit(40), errors), path)  # an incomplete first run
    daily.store_days(daily.day_summaries(table, errors), path)
    days = spark.read.parquet(path)
    asked = spark.createDataFrame([(date(2023, 5, 1), date(2023, 5, 3)), (date(2024, 1, 1), date(2024, 12, 31))], "first_day date, last_day date")
    found = daily.range_totals(days, daily.trailing_ranges(days).union(asked)).collect()
    timed = [r for r in rows if r["time"]]
    span = (max(r["time"] for r in timed).date() - min(r["time"] for r in timed).date()).days + 1
    assert len(found) == 3 * span + 2
    for r in found:
        own = [t for t in timed if r["first_day"] <= t["time"].date() <= r["last_day"]]
        amounts = [t["amount"] for t in own if t["amount"] is not None]
        assert r["transactions"] == len(own)
        assert r["users"] == len({t["user_id"] for t in own} - {None})
        assert r["failed_users"] == len({t["user_id"] for t in own if (t["request_id"], t["user_id"]) in failed})
        if amounts:
            assert sum(a < r["median_amount"] for a in amounts) <= 0.55 * len(amounts)
            assert sum(a <= r["median_amount"] for a in amounts) >= 0.45 * len(amounts)
        else:
            assert r["median_amount"] is None


def test_liability_at_the_end_of_each_day(spark):
    rows = made_up(120, seed=2)
    found = {(r["day"], r["currency"]): tuple(r)[2:] for r in daily.wallet_liability_by_day(frame(spark, rows)).collect()}
    known = [r | {"currency": r["currency"] or "UNKNOWN"} for r in in_order(rows) if None not in (r["user_id"], r["new_balance"], r["time"])]
    last, expected = max(r["time"].date() for r in known), {}
    for currency in {r["currency"] for r in known}:
        own = [r for r in known if r["currency"] == currency]
        day = own[0]["time"].date()
        while day <= last:
            held = {r["user_id"]: r["new_balance"] for r in own if r["time"].date() <= day}.values()
            expected[day, currency] = (len(held), sum(b for b in held if b > 0), sum(b for b in held if b < 0), sum(b < 0 for b in held))
            day += timedelta(days=1)
    assert found == expected


def test_wallets_are_replayed(spark):
    rows = made_up(400, seed=3)
    table = frame(spark, rows)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in daily.ledger_reconciliation(table).collect()}
    whole = [r for r in in_order(rows) if None not in (r["user_id"], r["amount"], r["old_balance"], r["new_balance"])]
    assert daily.incomplete_transactions(table).count() == len(rows) - len(whole)
    wallets, seen = defaultdict(list), set()
    for r in whole:
        if r["transaction_id"] not in seen:
            wallets[r["user_id"], r["currency"] or "UNKNOWN"].append(r)
        seen.add(r["transaction_id"])
    expected = {}
    for wallet, own in wallets.items():
        opening, total, since = own[0]["old_balance"], Decimal(0), []
        for r in own:
            total += {"DEBIT": -r["amount"], "CREDIT": r["amount"]}.get(r["type"], r["new_balance"] - r["old_balance"])
            since += [r["time"]] if r["new_balance"] != opening + total else []
        closing = own[-1]["new_balance"]
        stale = sum(b["old_balance"] - a["new_balance"] for a, b in zip(own, own[1:]))
        expected[wallet] = (len(own), opening, total, opening + total, closing, closing - opening - total, stale, since[0] if since else None)
    assert found == expected
