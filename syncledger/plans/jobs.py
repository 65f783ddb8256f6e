"""Jobs over a folder of log tables.

Each ``run_*`` function takes a session and the folder that holds the ``log_files``,
``log_lines`` and ``log_events`` Parquet tables, and returns the job's result as a
DataFrame. Jobs that store a table write it under the session's shared folder
(``session.table_dir``) and return what was stored.
"""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.operators.entries import parse_entries
from syncledger.operators.extract import is_error
from syncledger.operators.lines import entries_from_lines
from syncledger.plans import approx, bursts, causes, daily, families, histories, history_rules, incidents, insights, pseudonyms, quality, reports
from syncledger.plans.logset import LogSet, spread
from syncledger.session import materialize, run_dir, table_dir, use_utc
from syncledger.sources.large_files import read_large_log_files
from syncledger.sources.log_objects import load_table, log_objects_from_table, read_log_folder, readable, skipped_objects
from syncledger.sources.sinks import write_and_read, write_table
from syncledger.streaming.events import event_entries
from syncledger.streaming.tables import read_or_empty


def _logs(spark: SparkSession, root: str) -> LogSet:
    use_utc(spark)
    return LogSet.from_tables(spark, root)


def _parsed_once(spark: SparkSession, root: str) -> LogSet:
    """For jobs that read several tables derived from the entries: the entries that are
    transactions or errors are checkpointed once, and every table is extracted from them."""
    logs = _logs(spark, root)
    return LogSet(materialize(relevant_entries(logs.entries)))


# Parsing and reading


def run_parse_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of every delivered object, whatever its name."""
    use_utc(spark)
    return parse_entries(spread(load_table(spark, root, "log_files")))


def run_read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """The batch entry job: entries of the gzipped log objects, stored as the entries table
    partitioned by the UTC day of their time (so later reads prune by date).

    Objects whose text is not readable are skipped and listed in the ``unreadable_objects`` table.
    """
    from syncledger.sources.log_objects import unreadable_objects

    logs = _logs(spark, root)
    write_and_read(unreadable_objects(load_table(spark, root, "log_files")), table_dir(spark, "unreadable_objects"))
    stored = write_and_read(logs.entries.withColumn("day", F.to_date("time")), table_dir(spark, "entries"), ["day"])
    return stored.drop("day")


def run_parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Entries assembled from the table of single log lines."""
    use_utc(spark)
    return entries_from_lines(load_table(spark, root, "log_lines"))


def run_entries_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per gzipped log object: entries, timed entries and their time range (0 for an empty object)."""
    use_utc(spark)
    objects = load_table(spark, root, "log_files").where(F.col("source_file").endswith(".gz"))
    return quality.entries_per_file(spread(objects.select("source_file", F.when(readable(), F.col("text")).alias("text"))))


def run_entry_count(spark: SparkSession, root: str) -> DataFrame:
    """How many entries a run parsed; the report job writes nothing when it is zero."""
    return quality.entry_count(_logs(spark, root).entries)


def run_sorted_entries(spark: SparkSession, root: str) -> DataFrame:
    """All entries in time order (NULL times last, then file and position) with a 1-based position."""
    # a distributed sort reads its input twice: the text is parsed once before it
    return quality.sorted_entries(write_and_read(_logs(spark, root).entries, run_dir(spark, "entries")))


def run_quarantine_unparsed_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries without a valid time, written to their own table."""
    use_utc(spark)
    objects = spread(log_objects_from_table(load_table(spark, root, "log_files")))
    flagged = parse_entries(objects, header_flag=True)
    return write_and_read(quality.quarantine_unparsed_entries(flagged), table_dir(spark, "quarantined_entries"))


def run_entry_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Entries per line shape (cold start, start, end, report, metric, application), to check parsing coverage."""
    return quality.entry_shapes(_logs(spark, root).entries)


def run_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries and errors per normalised log level, to watch error and warning volume."""
    return quality.level_counts(_logs(spark, root).entries)


def run_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request: time range, entries, transactions, errors and sync errors."""
    return quality.request_summary(_logs(spark, root).entries)


# Extraction


def run_extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions under the established rules (unanchored names, unsigned whole balances)."""
    return _logs(spark, root).transactions("parity")


def run_extract_transactions_exact(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with anchored names and signed, fractional numbers."""
    return _logs(spark, root).transactions("exact")


def run_extract_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error entries: level ERROR in any case, or the whole word error in the message."""
    return _logs(spark, root).errors


def run_extract_sync_errors(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sync failures under the established unsigned integer rule."""
    return _logs(spark, root).sync_errors("parity")


def run_extract_sync_errors_exact(spark: SparkSession, root: str) -> DataFrame:
    """Balance-sync failures keeping negative and fractional balances, so overdrafts are kept."""
    return _logs(spark, root).sync_errors("exact")


def run_duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids logged more than once (retries, re-delivered exports)."""
    return quality.duplicate_transactions(_logs(spark, root).transactions("exact"))


def run_validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions failing a completeness or balance check, written to a quarantine table."""
    failed = quality.validate_transactions(_logs(spark, root).transactions("exact"))
    return write_and_read(failed, table_dir(spark, "transaction_quarantine"))


# Reports


def balance_sync(logs: LogSet, mode: str) -> DataFrame:
    """The balance-sync report of a parsed log set under ``mode``, from one pass of tagged records."""
    return reports.balance_sync_from_records(logs.records(mode, "ts"), mode)


def run_balance_sync_report(spark: SparkSession, root: str) -> DataFrame:
    """Affected users with failed transactions and losses as established, stored as a table."""
    report = balance_sync(_logs(spark, root), "parity")
    return write_and_read(report, table_dir(spark, "balance_sync_report"))


def run_balance_sync_report_exact(spark: SparkSession, root: str) -> DataFrame:
    """The corrected balance-sync report per user and currency, stored as a table."""
    report = balance_sync(_logs(spark, root), "exact")
    return write_and_read(report, table_dir(spark, "balance_sync_report_exact"))


def run_errors_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of all error entries (the trend chart's data), stored as a table."""
    monthly = reports.errors_over_time(_logs(spark, root).errors)
    return write_and_read(monthly, table_dir(spark, "errors_over_time")).orderBy("month")


def run_sync_errors_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of balance-sync failures only."""
    return insights.sync_errors_over_time(_logs(spark, root).sync_errors("exact"))


def run_top_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Error x transaction pairs per action of the same request, stored as a table."""
    logs = _logs(spark, root)
    reasons = reports.top_error_reasons_from_records(logs.records("parity", "te"), "parity")
    stored = write_and_read(reasons, table_dir(spark, "top_error_reasons"))
    return stored.orderBy(F.desc("error_count"), "action")


def run_top_error_reasons_exact(spark: SparkSession, root: str) -> DataFrame:
    """Each error once, under the action of its request's latest transaction not after it."""
    logs = _logs(spark, root)
    return reports.top_error_reasons_from_records(logs.records("exact", "te"), "exact")


def run_loss_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit loss per currency over the balance-sync report, stored as a table."""
    losses = reports.loss_by_currency(balance_sync(_logs(spark, root), "parity"))
    return write_and_read(losses, table_dir(spark, "loss_by_currency")).orderBy("currency")


def run_loss_by_currency_exact(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit loss per currency over the corrected report."""
    return reports.loss_by_currency(balance_sync(_logs(spark, root), "exact"))


def run_report_chart_data(spark: SparkSession, root: str) -> DataFrame:
    """The data behind the monthly line, reasons pie and loss columns, as one long table."""
    logs = _parsed_once(spark, root)
    return reports.report_chart_data(
        reports.errors_over_time(logs.errors),
        reports.top_error_reasons_from_records(logs.records("parity", "te"), "parity"),
        reports.loss_by_currency(balance_sync(logs, "parity")),
    )


# Insights


def run_overdraft_events(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that break an overdraft rule, one row per transaction and rule."""
    return insights.overdraft_events(_logs(spark, root).transactions("exact"))


def run_overdraft_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sync failures in order, with gaps and the onset of overdraft."""
    return insights.overdraft_timeline(_logs(spark, root).sync_errors("exact"))


def run_failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each failed transaction with its request's first sync error and the balance gap."""
    logs = _parsed_once(spark, root)
    return insights.failed_transactions(logs.transactions("exact"), logs.sync_errors("exact"))


def run_errors_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Errors per type (sync or other) and reason line."""
    return insights.errors_by_reason(_logs(spark, root).errors)


def run_error_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Months flagged when their error count is unusually high against all months in the range."""
    return insights.error_spikes(reports.errors_over_time(_logs(spark, root).errors))


def run_payment_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per user, currency and month: activity, debits, credits, closing balance and its change."""
    return insights.payment_trends(_logs(spark, root).transactions("exact"))


def run_transaction_sync_links(spark: SparkSession, root: str) -> DataFrame:
    """The raw transaction x sync-error pairs of the same request and user."""
    logs = _parsed_once(spark, root)
    return insights.transaction_sync_links(logs.transactions("parity"), logs.sync_errors("parity"))


def run_error_transaction_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per request: errors, transactions with an action, and the pairs they make."""
    logs = _logs(spark, root)
    return insights.error_transaction_fanout_from_records(logs.records("parity", "te"))


def run_user_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per user: transactions, first currency and distinct currencies."""
    return insights.user_transaction_totals(_logs(spark, root).transactions("exact"))


def run_monthly_loss_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Failed-sync loss per month of the transaction and currency."""
    logs = _parsed_once(spark, root)
    return insights.monthly_loss_by_currency(
        insights.failed_with_time(logs.transactions("exact"), logs.sync_errors("exact"))
    )


def run_top_users_by_loss(spark: SparkSession, root: str) -> DataFrame:
    """The ten users and currencies with the largest debit loss from failed syncs."""
    return insights.top_users_by_loss(balance_sync(_logs(spark, root), "exact"))


def run_balance_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose old balance differs from the previous new balance (stale state)."""
    return insights.balance_continuity_breaks(_logs(spark, root).transactions("exact"))


def run_users_in_overdraft(spark: SparkSession, root: str) -> DataFrame:
    """Users whose latest balance in a currency is negative, and since when."""
    return insights.users_in_overdraft(_logs(spark, root).transactions("exact"))


def run_affected_users_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with a sync failure per month, and the failures."""
    return insights.affected_users_per_month(_logs(spark, root).sync_errors("exact"))


# Histories


def run_affected_user_histories(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """The history of each affected user, stored in buckets of users and sorted by user, so that
    reading one user opens one bucket and skips most of it."""
    logs = _parsed_once(spark, root)
    rows = histories.affected_user_histories(logs.transactions("exact"), logs.sync_errors("exact"))
    placed = rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
    order = ["bucket", "user_id", "seq"]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return write_and_read(placed, table_dir(spark, "affected_user_histories"), ["bucket"]).drop("bucket")


def run_history_pattern_matches(spark: SparkSession, root: str, rules: str = history_rules.DEFAULT_RULES) -> DataFrame:
    """Stretches of users' histories that follow an overdraft rule; ``rules`` is JSON text."""
    logs = _parsed_once(spark, root)
    return history_rules.history_pattern_matches(logs.transactions("exact"), logs.sync_errors("exact"), rules)


def run_overdraft_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each period of negative balances per user and currency, and the sync failures before it."""
    logs = _parsed_once(spark, root)
    return histories.overdraft_episodes(logs.transactions("exact"), logs.sync_errors("exact"))


def run_open_balance_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Users whose balances were still out of sync when the logs end."""
    logs = _parsed_once(spark, root)
    return histories.open_balance_mismatches(logs.transactions("exact"), logs.sync_errors("exact"))


def run_loss_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Losses for every combination of month, currency and action, with all subtotals."""
    logs = _parsed_once(spark, root)
    return histories.loss_pivot(insights.failed_with_time(logs.transactions("exact"), logs.sync_errors("exact")))


def run_request_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests by logged duration, and how often requests of their decile fail to sync."""
    entries = _logs(spark, root).entries
    stored = LogSet(materialize(entries.where((F.col("category") == "REPORT") | is_error())))
    return histories.request_latency_report(stored.entries, stored.sync_errors("exact"))


def run_merge_log_sources(spark: SparkSession, root: str) -> DataFrame:
    """One history of exported files, large line files and delivered events, each entry once, stored as a table."""
    events = event_entries(load_table(spark, root, "log_events").dropDuplicates(["event_id"]))
    merged = histories.merge_entries(_logs(spark, root).entries, run_parse_log_lines(spark, root), events)
    return write_and_read(merged, table_dir(spark, "merged_entries"))


# Accounts


def run_day_range_totals(spark: SparkSession, root: str, ranges: DataFrame | None = None) -> DataFrame:
    """Users, failing users and typical amounts for ranges of days (by default the 1, 7 and 30 days up to
    each day), answered from the stored daily summaries; a day summarised again replaces its summary."""
    logs = _parsed_once(spark, root)
    path = table_dir(spark, "day_summaries")
    found = materialize(daily.day_summaries(logs.transactions("exact"), logs.sync_errors("exact")))
    daily.store_days(found, path)
    # other runs may have stored further days; this run's log set covers its own
    days = read_or_empty(spark, path, daily.DAY_SUMMARIES).join(found.select("day"), "day", "left_semi")
    return daily.range_totals(days, ranges if ranges is not None else daily.trailing_ranges(days))


def run_wallet_liability_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What was owed to users and what they had overdrawn at the end of each day, stored as a table."""
    table = daily.wallet_liability_by_day(_logs(spark, root).transactions("exact"))
    return write_and_read(table, table_dir(spark, "wallet_liability_by_day"))


def run_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's logged balance against its replayed transactions, stored as a table; transactions
    that can't be replayed are stored in a table of their own."""
    transactions = materialize(_logs(spark, root).transactions("exact"))
    write_table(daily.incomplete_transactions(transactions), table_dir(spark, "incomplete_transactions"))
    return write_and_read(daily.ledger_reconciliation(transactions), table_dir(spark, "ledger_reconciliation"))


# Approximate forms for very large log sets


def run_approx_affected_users_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Affected users per month estimated with HyperLogLog, for very large log sets."""
    return approx.approx_affected_users_per_month(_logs(spark, root).sync_errors("exact"))


def run_approx_loss_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of failed amounts per currency."""
    logs = _parsed_once(spark, root)
    return approx.approx_loss_quantiles(insights.failed_transactions(logs.transactions("exact"), logs.sync_errors("exact")))


def run_approx_top_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent error reasons, counted with map-side aggregation in one pass."""
    return approx.approx_top_error_reasons(_logs(spark, root).errors)


# Whole jobs that write several tables

REPORT_NAMES = ("balance_sync_report", "errors_over_time", "top_error_reasons", "loss_by_currency")


def relevant_entries(entries: DataFrame) -> DataFrame:
    """Entries that any report reads: transactions under either rule set, and errors."""
    from syncledger.operators.extract import is_error, transaction_fields

    msg = F.col("message")
    keep = (
        msg.rlike(transaction_fields("parity")["transaction_id"])
        | msg.rlike(transaction_fields("exact")["transaction_id"])
        | is_error()
    )
    return entries.where(keep)


def report_tables(logs: LogSet, mode: str = "parity") -> dict[str, DataFrame]:
    """The four reports of a parsed log set, by name, from one pass over its text."""
    records = logs.records(mode)
    balance = reports.balance_sync_from_records(records, mode)
    return {
        "balance_sync_report": balance,
        "errors_over_time": reports.monthly_counts(records.where(F.col("kind") == "e")),
        "top_error_reasons": reports.top_error_reasons_from_records(records, mode),
        "loss_by_currency": reports.loss_by_currency(balance),
    }


def run_reports(spark: SparkSession, root: str, output_dir: str | None = None, mode: str = "parity") -> DataFrame:
    """The whole job: parse the gzipped log objects, link and write the four reports and the
    chart data to ``output_dir`` (replacing earlier output); returns (report, rows).

    When no entry was parsed nothing is written and no rows are returned.
    """
    logs = _logs(spark, root)
    out = (output_dir or table_dir(spark, "reports")).rstrip("/")
    empty = spark.createDataFrame([], "report string, rows bigint")
    if logs.entries.isEmpty():
        return empty
    suffix = {name: "" if mode == "parity" or name == "errors_over_time" else "_exact" for name in REPORT_NAMES}
    stored = {
        name: write_and_read(table, f"{out}/{name}{suffix[name]}") for name, table in report_tables(logs, mode).items()
    }
    chart = reports.report_chart_data(stored["errors_over_time"], stored["top_error_reasons"], stored["loss_by_currency"])
    write_table(chart, f"{out}/report_chart_data{'' if mode == 'parity' else '_exact'}")
    counts = [
        table.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, table in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts, empty)


def report_log_folder(spark: SparkSession, folder: str, output_dir: str, mode: str = "parity") -> DataFrame:
    """Write the four reports on the gzipped logs under ``folder``, at any depth, as CSV files
    with a header row in ``output_dir`` (replacing earlier output), and return the files that
    could not be read (``source_file``, relative to ``folder``).

    A damaged file is skipped whole. When no entry was parsed no report is written.
    """
    use_utc(spark)
    objects = read_log_folder(spark, folder)
    logs = LogSet.from_objects(objects)
    if not logs.entries.isEmpty():
        for name, table in report_tables(logs, mode).items():
            write_table(table, f"{output_dir.rstrip('/')}/{name}", fmt="csv")
    return skipped_objects(spark, folder, objects)


def read_large_log_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The entries of the gzipped logs under ``folder``, whatever size they unpack to, and the files
    that had to be skipped (``source_file``, relative to ``folder``, and ``damage``)."""
    use_utc(spark)
    lines, skipped = read_large_log_files(spark, folder)
    return entries_from_lines(lines), skipped


PARSED_TABLES = ("read_log_folder", "extract_transactions_exact", "extract_errors", "extract_sync_errors_exact")


def run_write_parsed_tables(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write entries, transactions, errors and sync errors (exact rules) as tables partitioned
    by the UTC day of their time, replacing earlier output; returns rows per table and day.

    The entries are parsed once; the other three tables are extracted from the stored entries.
    """
    logs = _logs(spark, root)
    out = (output_dir or table_dir(spark, "parsed")).rstrip("/")

    def with_day(df: DataFrame) -> DataFrame:
        """The table with its UTC day of ``time`` as the partition column."""
        return df.withColumn("day", F.to_date("time"))

    entries = write_and_read(with_day(logs.entries), f"{out}/read_log_folder", ["day"]).drop("day")
    stored = LogSet(entries)
    tables = {
        "extract_transactions_exact": stored.transactions("exact"),
        "extract_errors": stored.errors,
        "extract_sync_errors_exact": stored.sync_errors("exact"),
    }
    results = []
    for name in PARSED_TABLES:
        table = write_and_read(with_day(tables[name]), f"{out}/{name}", ["day"]) if name in tables else with_day(entries)
        results.append(
            table.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "day", "rows")
        )
    result = results[0]
    for r in results[1:]:
        result = result.unionByName(r)
    return result


def run_export_log_folder_round_trip(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Write each log object's entries back as a gzipped text file in the entry grammar, parse
    the files again and compare: per object, entries, entries equal in all ten columns, ok."""
    from syncledger.operators.render import entry_text
    from syncledger.schemas import ENTRY_COLUMNS

    use_utc(spark)
    out = (output_dir or run_dir(spark, "export")).rstrip("/")
    objects = spread(log_objects_from_table(load_table(spark, root, "log_files")))
    flagged = parse_entries(objects, header_flag=True)
    first = write_and_read(flagged, f"{out}/first_parse")
    texts = entry_text(first)
    # one gzipped file per object, its entries in order: an object is one file, as delivered
    (
        texts.repartition("source_file")
        .sortWithinPartitions("source_file", "entry_index")
        .select("source_file", "text")
        .write.mode("overwrite")
        .partitionBy("source_file")
        .option("compression", "gzip")
        .text(f"{out}/logs")
    )
    written = spark.read.option("basePath", f"{out}/logs").text(f"{out}/logs", wholetext=True)
    # without objects there is no folder that names one
    name = F.col("source_file").cast("string") if "source_file" in written.columns else F.lit(None).cast("string")
    again = parse_entries(written.select(name.alias("source_file"), F.col("value").alias("text")))
    a, b = first.select(*ENTRY_COLUMNS).alias("a"), again.alias("b")
    same = F.lit(True)
    for c in ENTRY_COLUMNS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    compared = a.join(
        b, (F.col("a.source_file") == F.col("b.source_file")) & (F.col("a.entry_index") == F.col("b.entry_index")), "left"
    ).select(F.col("a.source_file").alias("source_file"), same.alias("same"))
    per_object = compared.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("entries"), F.count(F.when(F.col("same"), F.lit(1))).alias("same")
    )
    return objects.select("source_file").join(per_object, "source_file", "left").select(
        "source_file",
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("same", F.lit(0)).cast("long").alias("same"),
        (F.coalesce("entries", F.lit(0)) == F.coalesce("same", F.lit(0))).alias("ok"),
    )


def run_pseudonymized_logs(spark: SparkSession, root: str, output_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """A copy of the gzipped log objects without user ids, as a table and as one gzipped file per object under ``output_dir``.

    The same ``secret`` (or session setting ``spark.syncledger.pseudonyms.secret``) gives the same pseudonyms; without
    one, a random secret is used and forgotten.
    """
    use_utc(spark)
    out = (output_dir or run_dir(spark, "pseudonymized")).rstrip("/")
    secret = secret or spark.conf.get("spark.syncledger.pseudonyms.secret", None) or token_hex(32)
    objects = spread(log_objects_from_table(load_table(spark, root, "log_files")))
    stored = write_and_read(pseudonyms.pseudonymized(objects, secret), f"{out}/table")
    pseudonyms.write_log_files(stored, f"{out}/files")
    return stored


# A caller-supplied header grammar: the application line's second timestamp is read as the
# secondary time instead of the category. Groups: time, secondary_time, category, req_id,
# ver, secondary_req_id, level.
APPLICATION_HEADER = (
    r"(?U)^(\d{4}-\d{2}-\d{2}T[0-9:.]+Z)"
    r"(?:\s+(?:(\d{4}-\d{2}-\d{2}T[0-9:.]+Z)|(\S+)))?"
    r"(?:\s+RequestId:\s*([\w-]+))?"
    r"(?:\s+Version:\s*(\S+))?"
    r"(?:\t([\w-]+))?"
    r"(?:\t(\w+))?"
)
APPLICATION_HEADER_GROUPS = {
    "time": 1, "secondary_time": 2, "category": 3, "req_id": 4, "ver": 5, "secondary_req_id": 6, "level": 7,
}


def run_custom_header_parse(
    spark: SparkSession, root: str, pattern: str = APPLICATION_HEADER, groups: dict | None = None
) -> DataFrame:
    """Entries of the gzipped log objects parsed with a caller-supplied header grammar."""
    use_utc(spark)
    objects = spread(log_objects_from_table(load_table(spark, root, "log_files")))
    return parse_entries(objects, pattern=pattern, groups=groups or APPLICATION_HEADER_GROUPS)


# Models


def run_error_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Errors per hour scored against the same hour of other weeks; anomalous hours flagged."""
    from syncledger.plans import models

    return models.hourly_error_model(_logs(spark, root).errors)


def run_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Periods with far more errors than usual, per log group of the delivered events, each event once."""
    use_utc(spark)
    return incidents.error_incidents(event_entries(load_table(spark, root, "log_events").dropDuplicates(["event_id"])))


def run_failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of type, source, action, currency and hour that fail far more often than the rest."""
    logs = _parsed_once(spark, root)
    return causes.failure_causes(logs.transactions("exact"), logs.sync_errors("exact"))


def run_failure_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Ordered sequences of log entries that precede failed syncs, and how often each ends in one."""
    return causes.failure_precursors(_logs(spark, root).entries)


def run_failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's runs of sync failures, and how many others failed at the same time."""
    return bursts.failure_bursts(_logs(spark, root).sync_errors("exact"))


def run_user_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Users scored by how unusual their failures, overdrafts and failure rate are."""
    from syncledger.plans import models

    logs = _parsed_once(spark, root)
    return models.user_anomaly_scores(logs.transactions("exact"), logs.sync_errors("exact"))


def run_error_message_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Error families: messages that differ only in free words."""
    return families.error_message_families(_logs(spark, root).errors)


def run_balance_chain_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's predecessor by balance, and its chain's root and position."""
    from syncledger.plans import models

    return models.balance_chains(_logs(spark, root).transactions("exact"))


def run_incremental_file_ingest(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the log objects in two runs, the older half first, into the entries table under
    ``output_dir``; objects that earlier calls took into the same folder are not read again."""
    from syncledger.streaming.incremental import ingest_new_objects, ingested_entries

    use_utc(spark)
    base = output_dir or run_dir(spark, "incremental")
    objects = load_table(spark, root, "log_files")
    middle = objects.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    for until in (middle, None):
        ingest_new_objects(objects, base, until)
    return ingested_entries(spark, base)
