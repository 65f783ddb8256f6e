"""Reports on a few made-up transactions and sync errors, with results worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from syncledger.operators.entries import parse_entries
from syncledger.operators.extract import extract_errors, extract_sync_errors, records_of
from syncledger.plans import histories, insights, quality

TRANSACTION = (
    "transaction_id string, request_id string, user_id string, time timestamp, currency string, type string, amount decimal(20,6), "
    "old_balance decimal(20,6), new_balance decimal(20,6), payment_balance decimal(20,6), action string, source_file string, entry_index int"
)
SYNC_ERROR = (
    "request_id string, user_id string, time timestamp, subscription_balance decimal(20,6), payment_balance decimal(20,6), "
    "source_file string, entry_index int"
)


def at(minute, month=1):
    return None if minute is None else datetime(2024, month, 1, 0, minute)


def tx(name, request, user, minute, currency, kind, amount, old, new, paid, action="ORDER", month=1):
    number = lambda x: None if x is None else D(x)
    return (name, request, user, at(minute, month), currency, kind, number(amount), number(old), number(new), number(paid), action, "f", ord(name))


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        tx("a", "r1", "u1", 1, "SAR", "DEBIT", 5, 10, 5, 5),
        tx("b", "r2", "u1", 3, "SAR", "DEBIT", 7, 5, -2, -2),
        tx("c", "r3", "u1", 4, "SAR", "DEBIT", 1, -2, -3, 0),
        tx("d", "r4", "u1", 6, "SAR", "CREDIT", 10, -3, 7, 7),
        tx("e", "r5", "u1", None, None, "CREDIT", 1, None, -1, None),
        tx("f", "r9", "u2", 1, "AED", "DEBIT", 2, 9, 3, 3),
        tx("g", "r10", "u3", 9, "AED", "CREDIT", 2, 1, 3, 3, None),
        tx("h", "r11", "u2", 1, "AED", None, 1, 4, 1, 1, month=3),
    ]
    return spark.createDataFrame(rows, TRANSACTION)


@pytest.fixture(scope="module")
def sync_errors(spark):
    rows = [
        ("r2", "u1", at(2), D(5), D(-2), "f", 1), ("r3", "u1", at(5), D(1), D(1), "f", 2),
        ("r10", "u3", at(7), D(4), D(1), "f", 3), ("r10", "u3", at(8), D(4), D(2), "f", 4),
    ]
    return spark.createDataFrame(rows, SYNC_ERROR)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_histories_of_affected_users(transactions, sync_errors):
    found = histories.affected_user_histories(transactions, sync_errors).where("user_id = 'u1'").orderBy("seq")
    columns = ["seq", "transaction_id", "failed", "overdraft", "failures_so_far", "overdraft_since"]
    assert [tuple(r) for r in found.select(*columns).collect()] == [
        (1, "a", False, False, 0, None), (2, None, True, True, 1, at(2)), (3, "b", True, True, 1, at(2)), (4, "c", True, True, 1, at(2)),
        (5, None, True, False, 2, at(2)), (6, "d", False, False, 2, at(2)), (7, "e", False, True, 2, at(2)),
    ]
    assert {r["user_id"] for r in histories.affected_user_histories(transactions, sync_errors).collect()} == {"u1", "u3"}


def test_overdraft_episodes(transactions, sync_errors):
    found = histories.overdraft_episodes(transactions, sync_errors)
    assert sorted(map(tuple, found.collect())) == [
        ("u1", "SAR", 1, at(3), at(6), 2, D(-3), 1, at(2)), ("u1", "UNKNOWN", 1, None, None, 1, D(-1), 2, at(5)),
    ]


def test_only_unsettled_mismatches_are_open(transactions, sync_errors):
    found = histories.open_balance_mismatches(transactions, sync_errors)
    assert [tuple(r) for r in found.collect()] == [("u3", 2, at(7), at(8), D(4), D(2), D(2))]


def test_losses_with_all_subtotals(transactions, sync_errors):
    found = rows_of(histories.loss_pivot(insights.failed_with_time(transactions, sync_errors)), "*")
    assert (None, None, None, 3, 2, D(8), D(2)) in found
    assert ("2024-01", "SAR", "ORDER", 2, 1, D(8), D(0)) in found and (None, None, "UNKNOWN", 1, 1, D(0), D(2)) in found
    assert len(found) == 2 + 2 + 2 + 2 + 2 + 2 + 1 + 1
    assert histories.loss_pivot(insights.failed_with_time(transactions, sync_errors.limit(0))).count() == 0


def test_report_by_day(transactions, sync_errors):
    found = histories.balance_sync_by_day(records_of(transactions=transactions, sync_errors=sync_errors))
    assert rows_of(found, "*") == [
        (date(2024, 1, 1), "u1", "SAR", 4, 2, D(8), D(0), at(2)), (date(2024, 1, 1), "u3", "AED", 1, 1, D(0), D(2), at(7)),
    ]


def test_latency_deciles(spark):
    line = "2024-01-01T00:00:0{}.000Z REPORT RequestId: {}\tDuration: {} ms\tBilled Duration: 999 ms\n\n"
    text = "".join(line.format(*x) for x in [(1, "q1", 10), (2, "q2", "20.00"), (3, "q3", 20), (4, "q4", 30.5), (5, "q4", 3)])
    text += "2024-01-01T00:00:06.000Z\t2024-01-01T00:00:06.000Z\tq3\tERROR\tuserId: 'u' subscriptionBalance: 1 paymentBalance: 2\n"
    entries = parse_entries(spark.createDataFrame([("f", text)], "source_file string, text string"))
    found = histories.request_latency_report(entries, extract_sync_errors(extract_errors(entries), "exact"))
    assert rows_of(found, "*") == [
        ("q1", D(10), 0, 1, 0.0), ("q2", D(20), 0, 3, 0.5), ("q3", D(20), 1, 3, 0.5), ("q4", D("30.5"), 0, 8, 0.0),
    ]


def test_merged_sources_hold_each_entry_once(spark):
    text = "2024-01-01T00:00:00.000Z a b\n\n2024-01-01T00:00:00.000Z a  b\n"
    entries = parse_entries(spark.createDataFrame([("f", text), ("g", text[:30])], "source_file string, text string"))
    found = histories.merge_entries(entries, entries.limit(1))
    assert sum(r["copies"] for r in found.collect()) == 4
    assert sorted(r["message"] for r in found.collect()) == ["b"]


def test_payment_trends(transactions):
    assert rows_of(insights.payment_trends(transactions), "*") == [
        ("u1", "SAR", "2024-01", 4, D(13), D(10), D(7), None), ("u2", "AED", "2024-01", 1, D(2), D(0), D(3), None),
        ("u2", "AED", "2024-03", 1, D(0), D(0), D(1), D(-2)), ("u3", "AED", "2024-01", 1, D(0), D(2), D(3), None),
    ]


def test_users_in_overdraft(spark, transactions):
    rows = [tx("x", "r", "u", 1, "SAR", "DEBIT", 1, 6, 5, 5), tx("y", "r", "u", 2, "SAR", "DEBIT", 6, 5, -1, 0), tx("z", "r", "u", 3, "SAR", "DEBIT", 1, -1, -2, 0)]
    found = insights.users_in_overdraft(spark.createDataFrame(rows, TRANSACTION).union(transactions))
    assert rows_of(found, "*") == [("u", "SAR", D(-2), at(3), at(2)), ("u1", "UNKNOWN", D(-1), None, None)]


def test_balance_continuity_breaks(transactions):
    found = insights.balance_continuity_breaks(transactions.union(transactions))
    assert rows_of(found, "*") == [("u2", "AED", "h", at(1, 3), "f", D(4), D(3), D(1))]


def test_error_spikes(spark):
    counts = [("2023-11", 1), ("2023-12", 1), ("2024-02", 10), ("2024-03", 1), ("2024-04", 1), ("2024-05", 0)]
    found = insights.error_spikes(spark.createDataFrame(counts, "month string, error_count long"))
    # mean 2, variance (1+1+4+64+1+1+4)/7
    assert [(r["month"], r["error_count"], r["rank"], r["spike"]) for r in found.collect()] == [
        ("2023-11", 1, 2, False), ("2023-12", 1, 2, False), ("2024-01", 0, 3, False), ("2024-02", 10, 1, True), ("2024-03", 1, 2, False),
        ("2024-04", 1, 2, False), ("2024-05", 0, 3, False),
    ]
    assert found.where("spike").first()["z_score"] == pytest.approx(8 / (76 / 7) ** 0.5)


def test_validate_transactions(transactions):
    assert rows_of(quality.validate_transactions(transactions), "transaction_id", "reason") == [
        ("e", "missing_currency"), ("f", "balance_mismatch"), ("h", "missing_type"),
    ]
