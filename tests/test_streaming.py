"""Streaming ingest: restarts, redelivered events, and the streamed report against batch."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from syncledger.operators.extract import extract_errors, extract_sync_errors, extract_transactions, link_records
from syncledger.plans.histories import balance_sync_by_day
from syncledger.plans.reports import balance_sync_from_records, balance_sync_report
from syncledger.streaming import accounts, jobs, links
from syncledger.streaming.events import event_entries


def _event(n, minute, message):
    t = datetime(2030, 1, 1, 0, minute, 0)
    return (f"{n:06d}", "/fn/sync", "2030/01/01/[$LATEST]abc", t, t, message)


# Made-up delivered events: a transaction and its sync error, plus other lines.
EVENTS = [
    _event(1, 1, "START RequestId: r1 Version: $LATEST"),
    _event(2, 2, "2030-01-01T00:02:00.000Z\tr1\tINFO\tStart syncing { id: 't1', type: 'DEBIT', userId: 'u1', amount: 5, currency: 'SAR' }"),
    _event(3, 3, "2030-01-01T00:03:00.000Z\tr1\tERROR\tBalances are not in sync { userId: 'u1', subscriptionBalance: -2.5, paymentBalance: 1 }"),
    _event(4, 4, "2030-01-01T00:04:00.000Z\tr2\tWARN\ta transient error"),
]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, jobs.EVENTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_survives_restart_and_redelivery(spark, scratch):
    source = os.path.join(scratch, "events")
    table, ckpt = os.path.join(scratch, "entries"), os.path.join(scratch, "ckpt")
    changes, report_ckpt = (os.path.join(scratch, n) for n in ("changes", "ckpt-report"))

    def run():
        jobs.ingest_events(jobs.read_events(spark, source + "/*"), table, ckpt).awaitTermination()
        accounts.maintain_balance_sync(jobs.read_entry_stream(spark, table), changes, report_ckpt).awaitTermination()

    _write(spark, EVENTS[:2], source, "part1")
    run()
    assert accounts.balance_sync_report(spark, changes).count() == 0
    # a second delivery repeats an event and adds the rest; both jobs restart from their checkpoints
    _write(spark, [EVENTS[1]] + EVENTS[2:] + [EVENTS[3]], source, "part2")
    run()
    row = accounts.balance_sync_report(spark, changes).first()
    assert (row.user_id, row.currency, row.total_transactions, row.total_error_transactions) == ("u1", "SAR", 1, 1)
    assert str(row.total_debit_loss) == "5.000000"
    stored = jobs.entries_report(spark, table)
    assert sorted(r.event_id for r in stored.collect()) == ["000001", "000002", "000003", "000004"]
    row = stored.where("event_id = '000002'").first()
    assert row.secondary_req_id == "r1" and row.level == "INFO" and row.entry_index is None


def test_stream_report_equals_batch_report(spark, small_dir, scratch):
    source = spark.read.parquet(os.path.join(small_dir, "log_events.parquet"))
    table, ckpt = os.path.join(scratch, "entries"), os.path.join(scratch, "ckpt")
    events = jobs.read_events(spark, f"{small_dir}/log_events.parque[t]")
    jobs.ingest_events(events, table, ckpt).awaitTermination()
    changes = os.path.join(scratch, "changes")
    accounts.maintain_balance_sync(jobs.read_entry_stream(spark, table), changes, os.path.join(scratch, "ckpt2")).awaitTermination()
    entries = event_entries(source.dropDuplicates(["event_id"]))
    batch = balance_sync_report(
        extract_transactions(entries, "exact"), extract_sync_errors(extract_errors(entries), "exact"), "exact"
    )
    assert sorted(accounts.balance_sync_report(spark, changes).select(batch.columns).collect()) == sorted(batch.collect())
    assert stored_count(spark, table) == source.select("event_id").distinct().count()


def stored_count(spark, table):
    return spark.read.parquet(table).select(F.countDistinct("event_id")).first()[0]


def folder_sizes(path):
    return {d: sum(os.path.getsize(os.path.join(path, d, f)) for f in os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("batch=")}


def entry_rows(spark, events):
    return event_entries(spark.createDataFrame(events, jobs.EVENTS)).withColumn("day", F.to_date("time"))


def test_a_batch_writes_only_what_it_changes(spark, scratch):
    """A quiet start, a large history, then small batches: in any order of arrival the report equals a batch run over everything."""
    table, changes, versions = (os.path.join(scratch, n) for n in ("entries", "changes", "versions"))
    transaction = "2030-01-01T00:02:00.000Z\t{}\tINFO\tStart {{ id: '{}', type: 'DEBIT', userId: '{}', amount: 5.5, currency: 'SAR' }}"
    failure = "2030-01-01T00:03:00.000Z\t{}\tERROR\tBalances are not in sync {{ userId: '{}', subscriptionBalance: -2.5, paymentBalance: 1 }}"
    history = [_event(1000 + k, k % 50, transaction.format(f"r{k}", f"t{k}", f"u{k % 900}")) for k in range(6_000)]
    history += [_event(9000 + k, 55, failure.format(f"r{k * 7}", f"u{k * 7 % 900}")) for k in range(700)]
    batches = [
        [_event(1, 1, "START RequestId: r1 Version: $LATEST"), _event(2, 2, "END RequestId: r1")],
        history,
        [_event(20, 4, failure.format("r1", "u1")), _event(21, 5, transaction.format("r1", "t1", "u1")), _event(22, 1, failure.format("late", "u9"))],
        [_event(30, 6, transaction.format("late", "t9999", "u9")), _event(31, 2, failure.format("r1", "u1")), _event(32, 2, failure.format("r2", "nobody"))],
    ]
    for k, events in enumerate(batches):
        entry_rows(spark, events).write.mode("append").partitionBy("day").parquet(table)
        stream = lambda: jobs.read_entry_stream(spark, table)
        accounts.maintain_balance_sync(stream(), changes, os.path.join(scratch, "ckpt-changes")).awaitTermination()
        accounts.maintain_transactions(stream(), versions, os.path.join(scratch, "ckpt-versions")).awaitTermination()
        if k == 0:
            assert accounts.balance_sync_report(spark, changes).count() == accounts.latest_transactions(spark, versions).count() == 0
    for path in (changes, versions):
        sizes = [size for _, size in sorted(folder_sizes(path).items())]
        assert len(sizes) == 4 and max(sizes[2:]) < sizes[1] / 4
    entries = entry_rows(spark, [event for batch in batches for event in batch])
    records = link_records(entries, "exact", "ts")
    columns = ["user_id", "currency", "total_transactions", "total_error_transactions", "total_debit_loss", "total_credit_loss", "first_error_time"]
    expected = balance_sync_from_records(records, "exact").select(columns).collect()
    assert sorted(accounts.balance_sync_report(spark, changes).select(columns).collect()) == sorted(expected) and len(expected) > 500
    by_day = balance_sync_by_day(records).select("day", *columns).collect()
    assert sorted(accounts.balance_sync_report(spark, changes, by_day=True).select("day", *columns).collect()) == sorted(by_day)
    again = accounts.latest_transactions(spark, versions).where("transaction_id = 't1'").first()
    assert again["occurrences"] == 2 and again["time"] == datetime(2030, 1, 1, 0, 5)


def test_balances_are_linked_by_joins(spark, scratch):
    """Spark's own joins hold the state; a Python call for each request and user would take most of the time."""
    entry_rows(spark, EVENTS).write.partitionBy("day").parquet(f"{scratch}/entries")
    stream = jobs.read_entry_stream(spark, f"{scratch}/entries")
    query = accounts.maintain_balance_sync(stream, f"{scratch}/changes", f"{scratch}/ckpt")
    query.awaitTermination()
    operators = {operator["operatorName"] for progress in query.recentProgress for operator in progress["stateOperators"]}
    assert operators == {"dedupe", "symmetricHashJoin"}
    assert accounts.balance_sync_report(spark, f"{scratch}/changes").count() == 1


EVENT_COLUMNS = [part.split()[0] for part in jobs.EVENTS.split(", ")]


def plain_links(entries, bound, lateness):
    """Every pair, then what is left, from the event entries as one list."""
    arrived = {r["event_id"]: (r["ingest_time"] - r["time"]).total_seconds() > lateness for r in entries.collect()}
    records = link_records(entries, "exact", "ts", keep=("event_id",)).collect()
    sides = {kind: [r for r in records if r["kind"] == kind] for kind in "ts"}
    found = {
        ("link", s["event_id"], t["event_id"], s["user_id"], s["request_id"], s["time"])
        for s in sides["s"] for t in sides["t"]
        if s["request_id"] and s["request_id"] == t["request_id"] and s["user_id"] == t["user_id"]
        and abs((s["time"] - t["time"]).total_seconds()) <= bound and not arrived[s["event_id"]] and not arrived[t["event_id"]]
    }
    linked = {row[1] for row in found}
    found |= {("unmatched", s["event_id"], None, s["user_id"], s["request_id"], s["time"]) for s in sides["s"] if s["event_id"] not in linked and not arrived[s["event_id"]]}
    ids = {kind: {r["event_id"] for r in rows} for kind, rows in sides.items()}
    return found | {("late", i if i in ids["s"] else None, i if i in ids["t"] else None, None, None, None) for i in ids["s"] | ids["t"] if arrived[i]}


def test_failures_are_linked_as_they_arrive(spark, small_dir, scratch):
    """In three deliveries, each followed by a restart: the same links as over all events at once."""
    stored = spark.read.parquet(os.path.join(small_dir, "log_events.parquet"))
    latest = stored.agg(F.max("ingest_time")).first()[0]
    failure = "2030-01-01T00:03:00.000Z\tr-{}\tERROR\tBalances are not in sync {{ userId: 'u', subscriptionBalance: 1, paymentBalance: 2 }}"
    # made-up failures: one that no transaction explains, delivered twice, and one that comes two days late
    alone = ("alone", "/fn/sync", "s", latest - timedelta(hours=3), latest - timedelta(hours=3), failure.format("alone"))
    late = ("late", "/fn/sync", "s", latest - timedelta(days=2, hours=1), latest - timedelta(hours=1), failure.format("late"))
    source = stored.select(*EVENT_COLUMNS).union(spark.createDataFrame([alone, alone, late], jobs.EVENTS))
    cuts = [r[0] for r in source.select("ingest_time").orderBy("ingest_time").collect()]
    third = len(cuts) // 3
    parts = [source.where(F.col("ingest_time") < cuts[third]), source.where(F.col("ingest_time").between(cuts[third], cuts[2 * third])), source.where(F.col("ingest_time") > cuts[2 * third])]
    folder, incoming = os.path.join(scratch, "links"), os.path.join(scratch, "incoming")
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(incoming, f"part{k}"))
        for query in links.maintain_links(jobs.read_events(spark, incoming + "/*"), folder, os.path.join(scratch, "ckpt")):
            query.awaitTermination()
    rows = [tuple(r) for r in links.failure_links(spark, folder).collect()]
    expected = plain_links(event_entries(source.dropDuplicates(["event_id"])), 600, 86_400)
    assert set(rows) == expected and len(rows) == len(expected)
    assert {row[0] for row in rows} == {"link", "unmatched", "late"}
