"""Physical plans: built-in expressions only, no Cartesian products, filters at the scan."""

import pytest

from syncledger.plans import jobs
from syncledger.plans.logset import LogSet

BATCH_QUERIES = sorted(
    name for name in dir(jobs)
    if name.startswith("run_") and name not in ("run_dir", "run_reports", "run_write_parsed_tables",
                                                 "run_export_log_folder_round_trip", "run_incremental_file_ingest")
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_log_object_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.run_extract_errors(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "StringEndsWith(source_file,.gz)" in scans[0]
    assert "modified_at" not in scans[0]  # only the path and the text are read


@pytest.mark.parametrize("mode", ["parity", "exact"])
def test_all_reports_come_from_one_pass_over_the_text(spark, small_dir, mode):
    for name, report in jobs.report_tables(LogSet.from_tables(spark, small_dir), mode).items():
        assert "FileScan" not in _plan(report), name  # only the checkpointed records are read


def test_lines_are_read_once(spark, small_dir):
    assert "FileScan" not in _plan(jobs.run_parse_log_lines(spark, small_dir))
