"""Inputs at the edges: tables without rows, tables stored as folders, repeated batches, damaged files."""

import gzip
import os
import shutil

import pytest
from pyspark.sql import functions as F
from test_schemas import DECLARED

from syncledger.operators.lines import entries_from_lines
from syncledger.plans import approx, jobs
from syncledger.plans.logset import LogSet
from syncledger.streaming import runs
from syncledger.streaming.tables import append_new, upsert_partitions

LOG_FILES = "source_file string, text string, modified_at timestamp"
# A quiet day made up for the test: no transaction and no error.
QUIET = "2024-01-01T00:00:00.000Z\tr1\tINFO\tnothing to report\n\n2024-01-01T00:00:01.000Z END RequestId: r1\n\n"


def folder_of(spark, scratch, rows):
    spark.createDataFrame(rows, LOG_FILES).write.parquet(f"{scratch}/log_files.parquet")
    return scratch


@pytest.mark.parametrize("text", [None, QUIET])
def test_jobs_on_logs_without_content(spark, scratch, text):
    root = folder_of(spark, scratch, [("a/1.gz", text, None)] if text else [])
    for name, columns in DECLARED.items():
        job = getattr(jobs, f"run_{name}", None)
        if job and name not in ("parse_log_lines", "error_incidents"):  # these read other tables
            result = job(spark, root)
            assert result.dtypes == spark.createDataFrame([], columns).dtypes, name
            result.collect()
    assert {r["rows"] for r in jobs.run_write_parsed_tables(spark, root).collect()} == ({2} if text else set())


def test_event_tables_of_several_files(spark, small_dir, scratch):
    events = spark.read.parquet(f"{small_dir}/log_events.parquet")
    # a quiet last event, made up for the test: what is out of sync in the end has been so for hours
    later = {c: F.col(c) + F.expr("INTERVAL 3 HOURS") for c in ("event_time", "ingest_time")}
    last = events.orderBy(F.desc("event_time")).limit(1).withColumns({"event_id": F.lit("last"), "message": F.lit("nothing to report"), **later})
    events = events.union(last)
    events.coalesce(1).write.parquet(f"{scratch}/written")
    events.repartition(4).write.parquet(f"{scratch}/many/log_events.parquet")
    os.makedirs(f"{scratch}/one")
    shutil.copy(next(f"{scratch}/written/{n}" for n in os.listdir(f"{scratch}/written") if n.endswith(".parquet")), f"{scratch}/one/log_events.parquet")
    for name in [n for n in dir(runs) if n.startswith(("run_ingest", "run_stream"))]:
        one, many = (sorted(map(repr, getattr(runs, name)(spark, f"{scratch}/{form}").collect())) for form in ("one", "many"))
        assert one == many and one, name


def test_repeated_batches_add_nothing(spark, scratch):
    rows = spark.createDataFrame([("a", 1, None), ("b", 2, "2024-01-01"), (None, 3, None)], "k string, v int, day string")
    for _ in range(2):
        append_new(rows, f"{scratch}/appended", ["k"], "day")
        upsert_partitions(rows, f"{scratch}/kept", ["k"], "day")
    for table in ("appended", "kept"):
        assert spark.read.schema(rows.schema).parquet(f"{scratch}/{table}").count() == 3


@pytest.mark.parametrize("block", [1, 2, 100])
def test_two_carriage_returns_end_one_line(spark, block):
    lines = ["2024-01-01T00:00:00.000Z a\r\r", "b\r", "c\r\r", "2024-01-01T00:00:01.000Z d"]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "source_file string, line_no long, line string")
    found = entries_from_lines(table, lines_per_block=block).orderBy("entry_index").collect()
    assert [(r["category"], r["message"]) for r in found] == [("a", "\nb\nc"), ("d", "")]


def test_reports_on_a_folder_of_gzipped_logs(spark, small_dir, scratch):
    logs, out = f"{scratch}/logs", f"{scratch}/reports"
    objects = spark.read.parquet(f"{small_dir}/log_files.parquet").where("endswith(source_file, '.gz')").limit(40).collect()
    for k, row in enumerate(objects):
        path = f"{logs}/{k % 3}/deep/{k}.gz"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(gzip.compress(row["text"].encode()))
    with open(f"{logs}/damaged.gz", "wb") as file:  # cut off for the test
        file.write(gzip.compress(b"2024-01-01T00:00:00.000Z x" * 1000)[:40])
    with open(f"{logs}/notes.txt", "w") as file:
        file.write("not a log")
    skipped = jobs.report_log_folder(spark, logs, out)
    assert [r["source_file"] for r in skipped.collect()] == ["damaged.gz"]
    later = spark.newSession()
    table = spark.createDataFrame([(r["source_file"], r["text"]) for r in objects], "source_file string, text string")
    for name, expected in jobs.report_tables(LogSet.from_objects(table)).items():
        stored = later.read.option("header", True).schema(expected.schema).csv(f"{out}/{name}")
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))


def test_no_report_without_entries(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    assert jobs.report_log_folder(spark, f"{scratch}/logs", f"{scratch}/reports").count() == 0
    assert not os.path.exists(f"{scratch}/reports")


def test_frequent_reasons_among_many(spark):
    many = spark.range(30_000).select(F.concat(F.lit("rare "), "id").alias("message"))
    often = spark.range(6_000).select(F.concat(F.lit("often "), F.col("id") % 3).alias("message"))
    found = {r["reason"]: r["errors"] for r in approx.approx_top_error_reasons(many.union(often), k=5, tracked=1024).collect()}
    assert {f"often {k}": 2000 for k in range(3)}.items() <= found.items() and len(found) <= 5
