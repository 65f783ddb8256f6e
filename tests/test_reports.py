"""The balance-sync reports, reasons, timelines and failed transactions on made-up logs."""

import os
from decimal import Decimal
import pytest

from syncledger.operators.entries import parse_entries
from syncledger.plans import insights, reports
from syncledger.plans.logset import LogSet

# Made-up transactions and sync errors covering link fan-out, NULL requests, CREDIT, lower
# case types, and a user whose first currency is preceded by a missing one.
TX = """{ts} {ts}\t{req}\tINFO\tStart syncing the balance {{
    id: '{id}',
    type: '{type}',
    action: '{action}',
    userId: '{user}',
    {cur}amount: {amount},
    oldBalance: {old},
    newBalance: {new}
}}
"""
ERR = """{ts} {ts}\t{req}\tERROR\tBalances are not in sync {{
  userId: '{user}',
  subscriptionBalance: {sub},
  paymentBalance: {pay}
}}
"""


def _text():
    rows = []
    t = 0

    def ts():
        nonlocal t
        t += 1
        return f"2030-0{1 + t % 3}-01T00:00:{t:02d}.000Z"

    rows.append(TX.format(ts=ts(), req="r1", id="t1", type="DEBIT", action="ORDER", user="u1", cur="", amount="5", old="10", new="5"))
    rows.append(TX.format(ts=ts(), req="r1", id="t2", type="DEBIT", action="ORDER", user="u1", cur="currency: 'KWD',\n    ", amount="2.5", old="5", new="2.5"))
    rows.append(ERR.format(ts=ts(), req="r1", user="u1", sub="2", pay="-1"))
    rows.append(ERR.format(ts=ts(), req="r1", user="u1", sub="2", pay="1"))
    rows.append(ERR.format(ts=ts(), req="r1", user="u1", sub="3", pay="1"))
    rows.append(TX.format(ts=ts(), req="r2", id="t3", type="CREDIT", action="TOP_UP", user="u2", cur="currency: 'SAR',\n    ", amount="7", old="1", new="8"))
    rows.append(TX.format(ts=ts(), req="r2", id="t4", type="credit", action="FEE", user="u2", cur="currency: 'BHD',\n    ", amount="1", old="8", new="9"))
    rows.append(ERR.format(ts=ts(), req="r2", user="u2", sub="9", pay="8"))
    rows.append(TX.format(ts=ts(), req="r3", id="t5", type="DEBIT", action="ORDER", user="u3", cur="", amount="4", old="1", new="-3"))
    rows.append(ERR.format(ts=ts(), req="r3", user="u3", sub="-3", pay="1.5"))
    rows.append(ERR.format(ts=ts(), req="r4", user="u4", sub="1", pay="1"))
    # entries without a request id on either side (made-up, like the service's lines without one)
    rows.append(f"2030-02-02T00:00:00.000Z START RequestId: r5 Version: 1\n")
    rows.append("2030-02-02T00:00:01.000Z INFO id: 't6', userId: 'u5', type: 'DEBIT', amount: 3, action: 'REFUND'\n")
    rows.append("2030-02-02T00:00:02.000Z ERROR sync error userId: 'u5', subscriptionBalance: 1, paymentBalance: 0\n")
    return "\n".join(rows)


@pytest.fixture(scope="module")
def logs(spark):
    objects = spark.createDataFrame([("x.gz", _text())], "source_file string, text string")
    return LogSet(parse_entries(objects))


def test_balance_sync_exact(logs):
    got = {(r.user_id, r.currency): r for r in
           reports.balance_sync_report(logs.transactions("exact"), logs.sync_errors("exact"), "exact").collect()}
    assert set(got) == {("u1", "UNKNOWN"), ("u1", "KWD"), ("u2", "SAR"), ("u2", "BHD"), ("u3", "UNKNOWN")}
    assert got[("u1", "KWD")].total_error_transactions == 1
    assert got[("u2", "SAR")].total_credit_loss == Decimal("7")
    assert got[("u2", "BHD")].total_credit_loss == Decimal("0")  # lower-case type adds nothing
    assert got[("u3", "UNKNOWN")].total_debit_loss == Decimal("4")


def test_loss_by_currency_sums_match(logs):
    report = reports.balance_sync_report(logs.transactions("parity"), logs.sync_errors("parity"), "parity")
    losses = reports.loss_by_currency(report).collect()
    total = sum(r.total_debit_loss for r in report.collect())
    assert sum(r.total_debit_loss for r in losses) == total


def test_overdraft_timeline_and_failed(logs):
    timeline = insights.overdraft_timeline(logs.sync_errors("exact")).collect()
    u1 = sorted([r for r in timeline if r.user_id == "u1"], key=lambda r: r.seq)
    assert [r.seq for r in u1] == [1, 2, 3]
    assert u1[0].onset_time is not None and u1[2].onset_time == u1[0].time
    assert u1[0].seconds_since_previous is None and u1[1].seconds_since_previous is not None
    failed = insights.failed_transactions(logs.transactions("exact"), logs.sync_errors("exact")).collect()
    assert sorted(r.transaction_id for r in failed) == ["t1", "t2", "t3", "t4", "t5"]
