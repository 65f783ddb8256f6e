"""A set of parsed logs: entries and the tables derived from them, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from syncledger.operators.entries import parse_entries
from syncledger.operators.extract import extract_errors, extract_sync_errors, extract_transactions, link_records
from syncledger.session import materialize
from syncledger.sources.log_objects import load_table, log_objects_from_table


def spread(df: DataFrame, key: str = "source_file") -> DataFrame:
    """Give a small input at least one partition per core.

    A large input already arrives in many splits and is left alone; a handful of files read
    as one split would otherwise be parsed by a single task. Rows are hashed on ``key`` (the
    object path), which is deterministic on retry without sorting the large text rows.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a remote (Spark Connect) session exposes no partition counts
        return df
    if partitions < cores:
        return df.repartition(cores, key)
    return df


class LogSet:
    """Entries of a set of log objects and the transactions, errors and sync errors in them."""

    def __init__(self, entries: DataFrame):
        self.entries = entries

    @classmethod
    def from_objects(cls, objects: DataFrame) -> LogSet:
        """From rows of (source_file, text); only gzipped log objects are parsed."""
        return cls(parse_entries(spread(log_objects_from_table(objects))))

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> LogSet:
        """From the ``log_files`` table stored under ``root``."""
        return cls.from_objects(load_table(spark, root, "log_files"))

    def transactions(self, mode: str = "parity") -> DataFrame:
        """Transactions of the entries under ``mode``."""
        return extract_transactions(self.entries, mode)

    @cached_property
    def errors(self) -> DataFrame:
        """The error entries."""
        return extract_errors(self.entries)

    def sync_errors(self, mode: str = "parity") -> DataFrame:
        """Balance-sync failures of the error entries under ``mode``."""
        return extract_sync_errors(self.errors, mode)

    def records(self, mode: str = "parity", kinds: str = "tes") -> DataFrame:
        """Transactions, errors and sync errors as tagged records, made in one pass over the text.

        They are narrow and the reports read them more than once, so they are checkpointed.
        """
        return materialize(link_records(self.entries, mode, kinds))
