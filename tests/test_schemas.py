"""Every query returns exactly its declared columns and Spark types."""

import pytest
from pyspark.sql.types import StructType

from syncledger.plans import jobs
from syncledger.streaming import runs

DECLARED = {
    "stream_unresolved_failures": "user_id string, start_time timestamp, alert_time timestamp, end_time timestamp, failures bigint",
    "pseudonymized_logs": "source_file string, text string",
    "failure_bursts": "user_id string, start_time timestamp, end_time timestamp, failures bigint, duration_seconds double, other_users bigint",
    "affected_user_histories": "user_id string, seq bigint, kind string, source_file string, entry_index int, time timestamp, request_id string, transaction_id string, currency string, amount decimal(20,6), balance decimal(20,6), payment_balance decimal(20,6), failed boolean, overdraft boolean, failures_so_far bigint, overdraft_since timestamp",
    "overdraft_episodes": "user_id string, currency string, episode bigint, start_time timestamp, end_time timestamp, transactions bigint, lowest_balance decimal(20,6), failures_before bigint, last_failure_time timestamp",
    "open_balance_mismatches": "user_id string, failures bigint, open_since timestamp, last_failure_time timestamp, subscription_balance decimal(20,6), payment_balance decimal(20,6), difference decimal(21,6)",
    "loss_pivot": "month string, currency string, action string, failed bigint, users bigint, debit_loss decimal(30,6), credit_loss decimal(30,6)",
    "request_latency_report": "request_id string, duration_ms decimal(20,6), sync_errors bigint, decile int, failure_rate double",
    "stream_balance_sync_by_day": "day date, user_id string, currency string, total_transactions bigint, total_error_transactions bigint, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6), first_error_time timestamp",
    "affected_users_per_month": "month string, users bigint, sync_errors bigint",
    "approx_affected_users_per_month": "month string, users bigint, sync_errors bigint",
    "approx_loss_quantiles": "currency string, failed bigint, p50 decimal(20,6), p90 decimal(20,6), p99 decimal(20,6)",
    "approx_top_error_reasons": "reason string, errors bigint",
    "balance_continuity_breaks": "user_id string, currency string, transaction_id string, time timestamp, previous_transaction_id string, old_balance decimal(20,6), previous_new_balance decimal(20,6), gap decimal(21,6)",
    "balance_sync_report": "user_id string, total_transactions bigint, currency string, total_error_transactions bigint, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6), first_error_time timestamp",
    "balance_sync_report_exact": "user_id string, total_transactions bigint, currency string, total_error_transactions bigint, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6), first_error_time timestamp",
    "duplicate_transactions": "transaction_id string, occurrences bigint, files bigint, first_time timestamp, last_time timestamp",
    "entries_per_file": "source_file string, entries bigint, timed_entries bigint, first_time timestamp, last_time timestamp",
    "entry_count": "entries bigint",
    "entry_shapes": "shape string, entries bigint",
    "error_spikes": "month string, error_count bigint, rank int, z_score double, spike boolean",
    "error_transaction_fanout": "request_id string, errors bigint, transactions bigint, pairs bigint",
    "errors_by_reason": "error_type string, reason string, errors bigint",
    "errors_over_time": "month string, error_count bigint",
    "export_log_folder_round_trip": "source_file string, entries bigint, same bigint, ok boolean",
    "extract_errors": "time timestamp, request_id string, message string, source_file string, entry_index int",
    "extract_sync_errors": "request_id string, user_id string, subscription_balance decimal(20,6), payment_balance decimal(20,6), time timestamp, source_file string, entry_index int",
    "extract_sync_errors_exact": "request_id string, user_id string, subscription_balance decimal(20,6), payment_balance decimal(20,6), time timestamp, source_file string, entry_index int",
    "extract_transactions": "transaction_id string, type string, source string, action string, user_id string, payment_balance decimal(20,6), update_payment_balance boolean, metadata string, currency string, amount decimal(20,6), vat decimal(20,6), old_balance decimal(20,6), new_balance decimal(20,6), request_id string, time timestamp, source_file string, entry_index int",
    "extract_transactions_exact": "transaction_id string, type string, source string, action string, user_id string, payment_balance decimal(20,6), update_payment_balance boolean, metadata string, currency string, amount decimal(20,6), vat decimal(20,6), old_balance decimal(20,6), new_balance decimal(20,6), request_id string, time timestamp, source_file string, entry_index int",
    "failed_transactions": "source_file string, entry_index int, transaction_id string, user_id string, request_id string, type string, action string, currency string, amount decimal(20,6), error_time timestamp, subscription_balance decimal(20,6), payment_balance decimal(20,6), difference decimal(21,6)",
    "incremental_file_ingest": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int",
    "ingest_log_events": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int, event_id string",
    "level_counts": "level_norm string, entries bigint, errors bigint",
    "loss_by_currency": "currency string, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6)",
    "loss_by_currency_exact": "currency string, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6)",
    "monthly_loss_by_currency": "month string, currency string, failed bigint, debit_loss decimal(30,6), credit_loss decimal(30,6)",
    "overdraft_events": "source_file string, entry_index int, rule string, transaction_id string, user_id string, time timestamp, new_balance decimal(20,6), payment_balance decimal(20,6)",
    "overdraft_timeline": "user_id string, seq bigint, source_file string, entry_index int, time timestamp, subscription_balance decimal(20,6), payment_balance decimal(20,6), seconds_since_previous double, onset_time timestamp",
    "parse_entries": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int",
    "parse_log_lines": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int",
    "payment_trends": "user_id string, currency string, month string, transactions bigint, debits decimal(30,6), credits decimal(30,6), closing_balance decimal(20,6), change decimal(21,6)",
    "quarantine_unparsed_entries": "source_file string, entry_index int, reason string, message string",
    "read_log_folder": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int",
    "report_chart_data": "chart string, kind string, series string, category string, position int, value double",
    "request_summary": "request_id string, first_time timestamp, last_time timestamp, entries bigint, transactions bigint, errors bigint, sync_errors bigint",
    "run_reports": "report string, rows bigint",
    "sorted_entries": "time timestamp, category string, req_id string, ver string, secondary_time timestamp, secondary_req_id string, level string, message string, source_file string, entry_index int, seq bigint",
    "stream_balance_sync": "user_id string, total_transactions bigint, currency string, total_error_transactions bigint, total_debit_loss decimal(30,6), total_credit_loss decimal(30,6), first_error_time timestamp",
    "stream_errors_over_time": "month string, error_count bigint",
    "stream_late_events": "log_group string, day date, events bigint, late_events bigint, max_delay_seconds double",
    "stream_sync_error_windows": "window_start timestamp, window_end timestamp, sync_errors bigint, users bigint",
    "stream_transaction_upsert": "transaction_id string, user_id string, type string, action string, currency string, amount decimal(20,6), old_balance decimal(20,6), new_balance decimal(20,6), request_id string, time timestamp, occurrences bigint",
    "sync_errors_over_time": "month string, error_count bigint",
    "top_error_reasons": "action string, error_count bigint",
    "top_error_reasons_exact": "action string, error_count bigint",
    "top_users_by_loss": "rank int, user_id string, currency string, total_debit_loss decimal(30,6), total_error_transactions bigint",
    "transaction_sync_links": "tx_source_file string, tx_entry_index int, err_source_file string, err_entry_index int, user_id string, request_id string",
    "user_transaction_totals": "user_id string, transactions bigint, first_currency string, currencies bigint",
    "users_in_overdraft": "user_id string, currency string, balance decimal(20,6), time timestamp, negative_since timestamp",
    "validate_transactions": "source_file string, entry_index int, reason string, transaction_id string, user_id string",
    "write_parsed_tables": "table_name string, day date, rows bigint",
    "error_incidents": "log_group string, start_time timestamp, end_time timestamp, errors bigint, level double, sync_errors bigint, users bigint",
    "failure_causes": "type string, source string, action string, currency string, hour string, transactions bigint, failed bigint, failure_rate double, lift double",
    "failure_precursors": "sequence string, failed bigint, succeeded bigint, failure_rate double",
    "history_pattern_matches": "rule string, user_id string, match bigint, start_time timestamp, end_time timestamp, events bigint",
    "day_range_totals": "first_day date, last_day date, transactions bigint, users bigint, failed_users bigint, median_amount decimal(20,6)",
    "wallet_liability_by_day": "day date, currency string, users bigint, owed decimal(30,6), overdrawn decimal(30,6), overdrawn_users bigint",
    "ledger_reconciliation": "user_id string, currency string, transactions bigint, opening_balance decimal(20,6), movements decimal(30,6), expected_balance decimal(30,6), closing_balance decimal(20,6), drift decimal(30,6), stale_drift decimal(30,6), drift_since timestamp",
    "stream_failure_links": "kind string, error_event_id string, transaction_event_id string, user_id string, request_id string, error_time timestamp",
}


def _run(name):
    fn = getattr(jobs, f"run_{name}", None) or getattr(runs, f"run_{name}", None)
    if fn is None and name == "run_reports":
        fn = jobs.run_reports
    return fn


@pytest.mark.parametrize("name", sorted(DECLARED))
def test_declared_schema(spark, small_dir, name):
    df = _run(name)(spark, small_dir)
    want = StructType.fromDDL(DECLARED[name])
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        (f.name, f.dataType.simpleString()) for f in want.fields
    ]
