"""The corrected balance-sync report, kept current at a cost that depends on new events only.

A transaction and its sync failure may arrive in either order and far apart. Both are kept in the
state store of a stream-stream join, which links them when the later one comes. New transactions
and new links give differences to the report, which are added to a table as one small folder a
batch. The report is the sum of the differences, so a batch neither reads nor rewrites what
earlier ones stored, and a batch written again replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncledger.operators.extract import extract_transactions, link_records
from syncledger.plans.reports import UNKNOWN
from syncledger.streaming.tables import read_or_empty

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would each reserve megabytes of disk
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store for a join's state instead of four
}
DIFFERENCES = (
    "user_id string, day date, currency string, transactions long, failed long, debit_loss decimal(30,6), "
    "credit_loss decimal(30,6), error_time timestamp"
)


def balance_differences(entries: DataFrame) -> DataFrame:
    """What each new entry changes in the report, as rows of ``DIFFERENCES``.

    A transaction counts once as such, and once more as failed when there is also a failure of its
    request and user. A failure gives its time to every day and currency of those transactions.
    """
    records = link_records(entries, "exact", "ts").where(F.col("user_id").isNotNull())
    key, place = ["request_id", "user_id"], ["user_id", "day", "currency"]
    transactions = records.where("kind = 't'").select(
        *key, F.to_date("time").alias("day"), F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"), "type", "amount"
    )
    failures = records.where("kind = 's'").select(*key, F.col("time").alias("error_time"))
    loss = lambda side: F.coalesce(F.when(F.col("type") == side, F.col("amount")), F.lit(0))

    def changes(rows: DataFrame, **values: Column) -> DataFrame:
        known = {name: F.col(name) for name in place} | {"error_time": F.lit(None)} | values
        fields = [field.split() for field in DIFFERENCES.split(", ")]
        return rows.select(*[known.get(name, F.lit(0)).cast(kind).alias(name) for name, kind in fields])

    failed = transactions.join(failures.select(*key).dropDuplicates(key), key)
    times = transactions.select("request_id", *place).dropDuplicates(["request_id", *place]).join(failures, key)
    return (
        changes(transactions, transactions=F.lit(1))
        .unionByName(changes(failed, failed=F.lit(1), debit_loss=loss("DEBIT"), credit_loss=loss("CREDIT")))
        .unionByName(changes(times, error_time=F.col("error_time")))
    )


def maintain_balance_sync(entries: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add what each batch of entries changes in the report to ``table``; see ``balance_sync_report``."""
    for name, value in STATE_STORE.items():
        entries.sparkSession.conf.set(name, value)

    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("user_id", "day", "currency").agg(
            *[F.sum(c).alias(c) for c in ("transactions", "failed", "debit_loss", "credit_loss")], F.min("error_time").alias("error_time")
        )
        summed.select(*[F.col(f.name).cast(f.dataType) for f in batch.schema]).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return start(balance_differences(entries).writeStream.outputMode("append").foreachBatch(write), checkpoint, once)


def start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that remembers its progress in ``checkpoint``: up to what is there now, or for good."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


def balance_sync_report(spark: SparkSession, table: str, by_day: bool = False) -> DataFrame:
    """The report per user and currency (and UTC day of the transactions) as of the last batch."""
    keys = ["day", "user_id", "currency"] if by_day else ["user_id", "currency"]
    total = lambda c: F.sum(c).cast("decimal(30,6)")
    return read_or_empty(spark, table, DIFFERENCES).groupBy(*keys).agg(
        F.sum("transactions").alias("total_transactions"), F.sum("failed").alias("total_error_transactions"),
        total("debit_loss").alias("total_debit_loss"), total("credit_loss").alias("total_credit_loss"),
        F.min("error_time").alias("first_error_time"),
    ).where("total_error_transactions > 0")


VERSION_FIELDS = ("user_id", "type", "action", "currency", "amount", "old_balance", "new_balance", "request_id", "time")
VERSIONS = (
    "transaction_id string, latest struct<at struct<time timestamp, event_id string>, user_id string, type string, action string, "
    "currency string, amount decimal(20,6), old_balance decimal(20,6), new_balance decimal(20,6), request_id string, time timestamp>, occurrences long"
)


def _latest_versions(rows: DataFrame, occurrences) -> DataFrame:
    return rows.groupBy("transaction_id").agg(F.max_by("latest", "latest.at").alias("latest"), occurrences.alias("occurrences"))


def maintain_transactions(entries: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add each batch's latest version of every transaction id it has to ``table``; see ``latest_transactions``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        at = F.struct("time", "event_id").alias("at")
        versions = extract_transactions(batch, "exact", keep=("event_id",)).where(F.col("transaction_id") != "").select(
            "transaction_id", F.struct(at, *VERSION_FIELDS).alias("latest")
        )
        _latest_versions(versions, F.count(F.lit(1))).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return start(entries.writeStream.foreachBatch(write), checkpoint, once)


def latest_transactions(spark: SparkSession, table: str) -> DataFrame:
    """The version of each transaction id logged last (by event time, then event id), and how often it was logged."""
    latest = _latest_versions(read_or_empty(spark, table, VERSIONS), F.sum("occurrences"))
    return latest.select("transaction_id", *[F.col(f"latest.{name}") for name in VERSION_FIELDS], "occurrences")
