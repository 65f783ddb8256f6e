"""Each query against DuckDB SQL that states its result over the raw tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from syncledger.plans import jobs
from syncledger.plans.reference_sql import REFERENCE_SQL
from syncledger.streaming import runs

QUERIES = {
    "stream_unresolved_failures": runs.run_stream_unresolved_failures,
    "failure_bursts": jobs.run_failure_bursts,
    "parse_entries": jobs.run_parse_entries,
    "read_log_folder": jobs.run_read_log_folder,
    "parse_log_lines": jobs.run_parse_log_lines,
    "entry_count": jobs.run_entry_count,
    "entries_per_file": jobs.run_entries_per_file,
    "sorted_entries": jobs.run_sorted_entries,
    "quarantine_unparsed_entries": jobs.run_quarantine_unparsed_entries,
    "entry_shapes": jobs.run_entry_shapes,
    "level_counts": jobs.run_level_counts,
    "request_summary": jobs.run_request_summary,
    "extract_transactions": jobs.run_extract_transactions,
    "extract_transactions_exact": jobs.run_extract_transactions_exact,
    "extract_errors": jobs.run_extract_errors,
    "extract_sync_errors": jobs.run_extract_sync_errors,
    "extract_sync_errors_exact": jobs.run_extract_sync_errors_exact,
    "duplicate_transactions": jobs.run_duplicate_transactions,
    "validate_transactions": jobs.run_validate_transactions,
    "balance_sync_report": jobs.run_balance_sync_report,
    "balance_sync_report_exact": jobs.run_balance_sync_report_exact,
    "errors_over_time": jobs.run_errors_over_time,
    "sync_errors_over_time": jobs.run_sync_errors_over_time,
    "top_error_reasons": jobs.run_top_error_reasons,
    "top_error_reasons_exact": jobs.run_top_error_reasons_exact,
    "loss_by_currency": jobs.run_loss_by_currency,
    "loss_by_currency_exact": jobs.run_loss_by_currency_exact,
    "overdraft_events": jobs.run_overdraft_events,
    "overdraft_timeline": jobs.run_overdraft_timeline,
    "failed_transactions": jobs.run_failed_transactions,
    "errors_by_reason": jobs.run_errors_by_reason,
    "payment_trends": jobs.run_payment_trends,
    "transaction_sync_links": jobs.run_transaction_sync_links,
    "error_transaction_fanout": jobs.run_error_transaction_fanout,
    "user_transaction_totals": jobs.run_user_transaction_totals,
    "monthly_loss_by_currency": jobs.run_monthly_loss_by_currency,
    "balance_continuity_breaks": jobs.run_balance_continuity_breaks,
    "users_in_overdraft": jobs.run_users_in_overdraft,
    "affected_users_per_month": jobs.run_affected_users_per_month,
    "error_spikes": jobs.run_error_spikes,
    "top_users_by_loss": jobs.run_top_users_by_loss,
    "report_chart_data": jobs.run_report_chart_data,
    "write_parsed_tables": jobs.run_write_parsed_tables,
    "run_reports": jobs.run_reports,
    "export_log_folder_round_trip": jobs.run_export_log_folder_round_trip,
    "incremental_file_ingest": jobs.run_incremental_file_ingest,
    "approx_top_error_reasons": jobs.run_approx_top_error_reasons,
    "affected_user_histories": jobs.run_affected_user_histories,
    "overdraft_episodes": jobs.run_overdraft_episodes,
    "open_balance_mismatches": jobs.run_open_balance_mismatches,
    "loss_pivot": jobs.run_loss_pivot,
    "request_latency_report": jobs.run_request_latency_report,
    "custom_header_parse": jobs.run_custom_header_parse,
    "user_anomaly_scores": jobs.run_user_anomaly_scores,
    "balance_chain_reconstruction": jobs.run_balance_chain_reconstruction,
    "ingest_log_events": runs.run_ingest_log_events,
    "stream_errors_over_time": runs.run_stream_errors_over_time,
    "stream_late_events": runs.run_stream_late_events,
    "stream_sync_error_windows": runs.run_stream_sync_error_windows,
    "stream_balance_sync": runs.run_stream_balance_sync,
    "stream_transaction_upsert": runs.run_stream_transaction_upsert,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.000001"))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("log_files", "log_lines", "log_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


def test_every_reference_query_is_compared():
    assert set(QUERIES) == set(REFERENCE_SQL)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference_sql(spark, tables, name):
    root, con = tables
    rel = con.sql(REFERENCE_SQL[name])
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got_df = QUERIES[name](spark, root)
    assert got_df.columns == rel.columns
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == want
