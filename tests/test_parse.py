"""Log text and log lines to entries, against a plain-Python statement of the grammar."""

import os
from pyspark.sql import functions as F

from syncledger.operators.entries import parse_entries

# Made-up log text for the tests, in the service's entry grammar.
SAMPLE = (
    "XRAY TraceId: 1-abc\tSampled: true\t\n\n"
    "2030-01-31T09:15:00.250Z INIT_START Runtime Version: nodejs:20\tRuntime Version ARN: arn:x\n\n"
    "2030-01-31T09:15:01.000Z START RequestId: req-1 Version: $LATEST\r\n\r\n"
    "2030-01-31T09:15:01.100Z 2030-01-31T09:15:01.100Z\treq-1\tINFO\tStart syncing the balance {\n"
    "  transaction: {\n    id: 'tx-1',\n    type: 'DEBIT',\n    userId: 'u-1',\n    currency: 'KWD',\n"
    "    amount: 2.25,\n    oldBalance: -40.5,\n    newBalance: 37.75\n  }\n}\n\n"
    "2030-01-31T09:15:01.200Z 2030-01-31T09:15:01.200Z\treq-1\tERROR\tBalances are not in sync {\n"
    "  userId: 'u-1',\n  subscriptionBalance: -37.75,\n  paymentBalance: 12\n}\n\n"
    "2030-13-31T09:15:01.300Z APP\t2030-01-31T09:15:01.300Z\treq-1\tWARN\ttransient error, prepaid: 'x'\n\n"
    "2030-01-31T09:15:01.400Z 2030-01-31T09:15:01.400Z\treq-1\tINFO\tTypeError and error_code are fine\n\n"
    "2030-01-31T09:15:02.000Z END RequestId: req-1\n\n"
    "2030-01-31T09:15:02.001Z REPORT RequestId: req-1\tDuration: 1.00 ms\t\nXRAY TraceId: 1-def\t\n\n"
    '2030-01-31T09:15:02.002Z {"_aws":{"Timestamp":1},"latency":3}\n'
)


def _rows(df):
    return sorted([r.asDict() for r in df.collect()], key=lambda r: (r["source_file"], r["entry_index"]))


def test_empty_input_keeps_columns(spark):
    empty = spark.createDataFrame([], "source_file string, text string")
    out = parse_entries(empty)
    assert out.count() == 0
    assert out.columns == ["time", "category", "req_id", "ver", "secondary_time", "secondary_req_id", "level",
                           "message", "source_file", "entry_index"]
    assert dict(out.dtypes)["entry_index"] == "int"


def test_header_flag(spark):
    objects = spark.createDataFrame([("a.gz", SAMPLE)], "source_file string, text string")
    flagged = parse_entries(objects, header_flag=True).where(F.col("time").isNull())
    reasons = {r.entry_index: r.header_matched for r in flagged.collect()}
    assert reasons == {0: False, 5: True}
