"""Transactions, errors and sync failures under both rule sets, against plain-Python statements."""

import os

from syncledger.operators.entries import parse_entries
from syncledger.operators.extract import extract_errors, extract_sync_errors, extract_transactions


def _key(r):
    return (r["source_file"], r["entry_index"])


def _entries(spark, *lines):
    text = "\n\n".join(lines) + "\n\n"
    return parse_entries(spark.createDataFrame([("e.gz", text)], "source_file string, text string"))


def test_two_dumps_in_one_entry_give_one_row(spark):
    # made-up entry holding two transaction dumps
    entries = _entries(spark, "2030-01-01T00:00:00.000Z 2030-01-01T00:00:00.000Z\tr\tINFO\tbatch "
                              "{ id: 'a', amount: 1, currency: 'SAR' } { id: 'b', amount: 2, type: 'DEBIT' }")
    rows = extract_transactions(entries, "exact").collect()
    assert len(rows) == 1
    assert (rows[0].transaction_id, str(rows[0].amount), rows[0].currency, rows[0].type) == ("a", "1.000000", "SAR", "DEBIT")


def test_sync_fields_in_another_order_are_not_a_sync_error(spark):
    entries = _entries(
        spark,
        "2030-01-01T00:00:00.000Z 2030-01-01T00:00:00.000Z\tr\tERROR\tBalances are not in sync "
        "{ paymentBalance: 1, userId: 'u', subscriptionBalance: 2 }",
        "2030-01-01T00:00:01.000Z 2030-01-01T00:00:01.000Z\tr\tERROR\tBalances are not in sync "
        "{ userId: 'u',\n subscriptionBalance: 2.5,\n paymentBalance: 1 }",
    )
    errors = extract_errors(entries)
    assert errors.count() == 2
    parity = extract_sync_errors(errors, "parity").collect()
    exact = extract_sync_errors(errors, "exact").collect()
    assert len(parity) == 1 and str(parity[0].subscription_balance) == "2.000000"
    assert len(exact) == 1 and str(exact[0].subscription_balance) == "2.500000"


def test_first_currency_and_lower_case_types(spark):
    from syncledger.plans.reports import balance_sync_report

    tx = "2030-01-01T00:00:0{s}.000Z 2030-01-01T00:00:0{s}.000Z\tr{r}\tINFO\t{{ id: 't{s}', userId: '{u}', {extra} amount: 3 }}"
    err = "2030-01-01T00:00:0{s}.000Z 2030-01-01T00:00:0{s}.000Z\tr{r}\tERROR\t{{ userId: '{u}', subscriptionBalance: 1, paymentBalance: 0 }}"
    entries = _entries(
        spark,
        tx.format(s=1, r=1, u="u1", extra="type: 'debit',"),
        tx.format(s=2, r=1, u="u1", extra="currency: 'KWD', type: 'DEBIT',"),
        tx.format(s=3, r=2, u="u1", extra="currency: 'SAR', type: 'DEBIT',"),
        err.format(s=4, r=1, u="u1"),
        tx.format(s=5, r=3, u="u2", extra=""),
        err.format(s=6, r=3, u="u2"),
    )
    report = {r.user_id: r for r in balance_sync_report(
        extract_transactions(entries, "parity"), extract_sync_errors(extract_errors(entries), "parity"), "parity"
    ).collect()}
    assert report["u1"].currency == "KWD" and report["u1"].total_transactions == 3
    assert report["u1"].total_error_transactions == 2 and str(report["u1"].total_debit_loss) == "3.000000"
    assert report["u2"].currency == "0" and str(report["u2"].total_debit_loss) == "0.000000"
