"""Writers, incremental ingest, approximate bounds, balance chains and streams against batch."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from syncledger.operators.extract import extract_errors, extract_sync_errors, extract_transactions
from syncledger.plans import approx, families, insights, jobs, models, quality
from syncledger.plans.logset import LogSet
from syncledger.streaming import accounts
from syncledger.streaming import jobs as sjobs
from syncledger.streaming.events import event_entries
from syncledger.streaming.incremental import ingest_new_objects, ingested_entries


@pytest.fixture(scope="module")
def logs(spark, small_dir):
    return LogSet.from_tables(spark, small_dir)


def _set(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_incremental_ingest_over_several_runs(spark, small_dir, scratch):
    objects = spark.read.parquet(os.path.join(small_dir, "log_files.parquet"))
    times = sorted(r.modified_at for r in objects.select("modified_at").collect())
    for cutoff in (times[len(times) // 3], times[2 * len(times) // 3]):
        ingest_new_objects(objects, scratch, cutoff)
    # a run that stopped after writing entries, before its objects were listed as done
    spark.read.parquet(f"{scratch}/entries/run=1").write.parquet(f"{scratch}/entries/run=3")
    assert ingest_new_objects(objects, scratch) > 0
    assert ingest_new_objects(objects, scratch) == 0
    expected = _set(jobs.run_read_log_folder(spark, small_dir))
    assert _set(ingested_entries(spark, scratch)) == expected
    assert _set(jobs.run_incremental_file_ingest(spark, small_dir, scratch)) == expected


def test_run_reports_writes_nothing_without_entries(spark, scratch):
    root = os.path.join(scratch, "tables")
    empty = spark.createDataFrame([], "source_file string, text string, modified_at timestamp")
    empty.write.parquet(os.path.join(root, "log_files.parquet"))
    out = os.path.join(scratch, "reports")
    assert jobs.run_reports(spark, root, out).count() == 0
    assert not os.path.exists(out)


def test_run_reports_and_parsed_tables(spark, small_dir, scratch):
    out = os.path.join(scratch, "reports")
    rows = {r.report: r.rows for r in jobs.run_reports(spark, small_dir, out).collect()}
    assert set(rows) == {"balance_sync_report", "errors_over_time", "top_error_reasons", "loss_by_currency"}
    assert rows["balance_sync_report"] == jobs.run_balance_sync_report(spark, small_dir).count()
    assert os.path.isdir(os.path.join(out, "report_chart_data"))
    parsed = os.path.join(scratch, "parsed")
    for _ in range(2):  # a rerun replaces, never appends
        counts = jobs.run_write_parsed_tables(spark, small_dir, parsed)
    totals = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert totals["read_log_folder"] == jobs.run_entry_count(spark, small_dir).first().entries
    assert totals["extract_errors"] == jobs.run_extract_errors(spark, small_dir).count()


def test_round_trip(spark, small_dir, scratch):
    result = jobs.run_export_log_folder_round_trip(spark, small_dir, os.path.join(scratch, "export"))
    assert result.where("not ok").count() == 0 and result.count() > 0


def test_approximate_forms(logs):
    sync = logs.sync_errors("exact")
    exact = {r.month: (r.users, r.sync_errors) for r in insights.affected_users_per_month(sync).collect()}
    for r in approx.approx_affected_users_per_month(sync).collect():
        users, errors = exact[r.month]
        assert r.sync_errors == errors and abs(r.users - users) <= max(1, 0.05 * users)
    failed = insights.failed_transactions(logs.transactions("exact"), sync)
    amounts = defaultdict(list)
    for r in failed.where("amount is not null").collect():
        amounts[r.currency or "UNKNOWN"].append(r.amount)
    for r in approx.approx_loss_quantiles(failed).collect():
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.failed == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
    top = approx.approx_top_error_reasons(logs.errors, k=5).collect()
    exact_reasons = Counter()
    for r in insights.errors_by_reason(logs.errors).collect():
        exact_reasons[r.reason] += r.errors
    assert [(r.reason, r.errors) for r in top] == sorted(exact_reasons.items(), key=lambda kv: (-kv[1], kv[0]))[:5]


def test_balance_chains_match_plain_walk(spark):
    # made-up transactions of one user: two chains and a transaction without a predecessor
    rows = [
        ("a", "u", "SAR", "0", 10, 0, 10), ("b", "u", "SAR", "1", 20, 10, 8), ("c", "u", "SAR", "2", 30, 8, 5),
        ("d", "u", "SAR", "3", 40, 99, 1), ("e", "u", "SAR", "4", 50, 1, 0), ("f", "u", "SAR", "5", 60, 10, 3),
    ]
    df = spark.createDataFrame(
        [(t, u, c, "f.gz", int(i), None, None, None, None, None, None,
          None, None, None, None, None, None) for t, u, c, i, *_ in rows], "transaction_id string, user_id string, "
        "currency string, source_file string, entry_index int, type string, source string, action string, "
        "payment_balance decimal(20,6), update_payment_balance boolean, metadata string, amount decimal(20,6), "
        "vat decimal(20,6), old_balance decimal(20,6), new_balance decimal(20,6), request_id string, time timestamp",
    )
    values = {t: (o, n, s) for t, _, _, _, s, o, n in rows}
    df = df.withColumn("old_balance", F.udf(lambda t: values[t][0], "int")("transaction_id").cast("decimal(20,6)")) \
        .withColumn("new_balance", F.udf(lambda t: values[t][1], "int")("transaction_id").cast("decimal(20,6)")) \
        .withColumn("time", F.timestamp_seconds(F.udf(lambda t: values[t][2], "int")("transaction_id")))
    got = {r.transaction_id: (r.previous_transaction_id, r.chain_root_transaction_id, r.chain_position)
           for r in models.balance_chains(df).collect()}
    order = [r[0] for r in sorted(rows, key=lambda r: r[4])]
    parent = {}
    for i, t in enumerate(order):
        earlier = [p for p in order[:i] if values[p][1] == values[t][0]]
        parent[t] = earlier[-1] if earlier else None
    want = {}
    for t in order:
        root, depth = t, 1
        while parent[root] is not None:
            root, depth = parent[root], depth + 1
        want[t] = (parent[t], root, depth)
    assert got == want


def test_streams_equal_batch(spark, small_dir, scratch):
    events = spark.read.parquet(os.path.join(small_dir, "log_events.parquet"))
    entries = event_entries(events.dropDuplicates(["event_id"]))
    table, ckpt = os.path.join(scratch, "entries"), os.path.join(scratch, "ckpt")
    sjobs.ingest_events(sjobs.read_events(spark, f"{small_dir}/log_events.parque[t]"), table, ckpt).awaitTermination()

    def stream_to(name, aggregate):
        out = os.path.join(scratch, name)
        sjobs.maintain_aggregate(sjobs.read_entry_stream(spark, table), aggregate, out,
                                 os.path.join(scratch, "ckpt-" + name)).awaitTermination()
        return spark.read.parquet(out)

    assert _set(stream_to("months", sjobs.monthly_error_counts)) == _set(sjobs.monthly_error_counts(entries))
    assert _set(stream_to("late", sjobs.late_event_counts)) == _set(sjobs.late_event_counts(entries))

    windows = os.path.join(scratch, "windows")
    sjobs.maintain_sync_error_windows(sjobs.read_entry_stream(spark, table), os.path.join(scratch, "sync"), windows,
                                      os.path.join(scratch, "ckpt-w")).awaitTermination()
    sync = extract_sync_errors(extract_errors(entries), "exact").where("time is not null").collect()
    want = defaultdict(lambda: [0, set()])
    for r in sync:
        start = r.time - timedelta(minutes=r.time.minute % 10, seconds=r.time.second, microseconds=r.time.microsecond)
        want[start][0] += 1
        want[start][1].add(r.user_id)
    got = {r.window_start: (r.sync_errors, r.users) for r in sjobs.windows_report(spark, windows).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}

    upserts = os.path.join(scratch, "transactions")
    accounts.maintain_transactions(sjobs.read_entry_stream(spark, table), upserts, os.path.join(scratch, "ckpt-t")).awaitTermination()
    tx = extract_transactions(entries, "exact", keep=("event_id",)).where("transaction_id != ''").collect()
    latest = {}
    seen = Counter()
    for r in tx:
        seen[r.transaction_id] += 1
        if r.transaction_id not in latest or (r.time, r.event_id) > (latest[r.transaction_id].time, latest[r.transaction_id].event_id):
            latest[r.transaction_id] = r
    got = {r.transaction_id: (r.new_balance, r.occurrences) for r in accounts.latest_transactions(spark, upserts).collect()}
    assert got == {k: (v.new_balance, seen[k]) for k, v in latest.items()}


def test_quality_shapes_cover_all_entries(logs):
    shapes = {r.shape: r.entries for r in quality.entry_shapes(logs.entries).collect()}
    assert sum(shapes.values()) == logs.entries.count()
    assert {"START", "END", "REPORT", "application"} <= set(shapes)


def test_models_run(logs):
    hourly = models.hourly_error_model(logs.errors)
    assert hourly.agg(F.sum("error_count")).first()[0] == logs.errors.where("time is not null").count()
    clusters = families.error_message_families(logs.errors)
    assert clusters.agg(F.sum("errors")).first()[0] == logs.errors.count()
    scores = models.user_anomaly_scores(logs.transactions("exact"), logs.sync_errors("exact"))
    assert scores.where("score < 0").count() == 0


def test_custom_header_must_define_all_fields(spark):
    from syncledger.operators.entries import parse_entries

    objects = spark.createDataFrame([("a.gz", "2030-01-01T00:00:00.000Z START\n")], "source_file string, text string")
    with pytest.raises(ValueError):
        parse_entries(objects, pattern=r"^(\S+)", groups={"time": 1})


def test_csv_report_sink_writes_a_header(spark, scratch):
    import glob

    from syncledger.sources.sinks import write_table

    report = spark.createDataFrame([("SAR", 1.5)], "currency string, total_debit_loss double")
    path = write_table(report, os.path.join(scratch, "loss"), fmt="csv")
    files = [open(f).read().splitlines() for f in glob.glob(os.path.join(path, "part-*.csv"))]
    assert files and all(lines[0] == "currency,total_debit_loss" for lines in files if lines)
    assert [row for lines in files for row in lines[1:]] == ["SAR,1.5"]
    write_table(report, path, fmt="csv")  # writing again replaces
    assert spark.read.option("header", "true").csv(path).count() == 1
