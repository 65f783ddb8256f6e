"""Alerts on users whose balances stay out of sync, kept right while events arrive in any order.

An outage of a user begins with a sync failure and ends with the next transaction whose balances
agree. What matters of a user's events is kept in the stream's state store; new events give
differences to the user's outages (one withdrawn, another added), which are stored as one small
folder a batch. So a late event can add, change or withdraw an outage long after its time.
Alerts are published from there (``publish_alerts``), each once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from syncledger.functions.patterns import SYNC_ERROR_EXACT
from syncledger.operators.extract import is_error, is_transaction, transaction_values
from syncledger.session import run_dir
from syncledger.sources.sinks import write_and_read
from syncledger.streaming.accounts import STATE_STORE, start
from syncledger.streaming.tables import read_or_empty, without_keys

WAIT_SECONDS = 3600
OUTAGES = "user_id string, start_time timestamp, end_time timestamp, failures long, change int"
OUTAGE = ["user_id", "start_time", "end_time", "failures"]
ALERT_LOG = "user_id string, start_time timestamp, change int"


def balance_signs(entries: DataFrame) -> DataFrame:
    """``user_id, request_id, failed, time, event_id``: sync failures, and transactions whose balances agree."""
    fields = transaction_values("exact")
    agree = is_transaction("exact") & (fields["payment_balance"] == fields["new_balance"])
    failure = F.regexp_substr("message", F.lit(SYNC_ERROR_EXACT))
    sign = lambda user, failed: F.struct(user.alias("user_id"), F.lit(failed).alias("failed"))
    signs = F.array_compact(F.array(
        F.when(agree, sign(fields["user_id"], False)),
        F.when(is_error() & failure.isNotNull(), sign(F.regexp_extract(failure, SYNC_ERROR_EXACT, 1), True)),
    ))
    return entries.select(F.explode(signs).alias("s"), F.col("secondary_req_id").alias("request_id"), "time", "event_id").select(
        "s.*", "request_id", "time", "event_id"
    ).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def outages_of(signs: set[tuple]) -> set[tuple]:
    """``(start, end, failures)`` of every outage in a user's signs ``(time, event_id, failed, request_id)``; an open one has no end.

    A transaction whose request also has a failure ends nothing.
    """
    failed_requests = {request for _, _, failed, request in signs if failed and request is not None}
    found, begun, failures = set(), None, 0
    for time, _, failed, request in sorted(signs, key=lambda s: s[:3]):
        if failed:
            begun, failures = (time if begun is None else begun), failures + 1
        elif begun is not None and request not in failed_requests:
            found.add((begun, time, failures))
            begun, failures = None, 0
    return found | ({(begun, None, failures)} if begun is not None else set())


def changed_outages(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Outages of a user that new signs add (1) or withdraw (-1)."""
    signs = pickle.loads(state.get[0]) if state.exists else set()
    before = outages_of(signs)
    for frame in frames:
        signs.update(frame[["time", "event_id", "failed", "request_id"]].itertuples(index=False, name=None))
    after = outages_of(signs)
    state.update((pickle.dumps(signs),))
    rows = [(*key, *outage, change) for outages, change in ((before - after, -1), (after - before, 1)) for outage in outages]
    yield pd.DataFrame(rows, columns=[*OUTAGE, "change"]).astype({"start_time": "datetime64[us]", "end_time": "datetime64[us]"})


def maintain_outages(entries: DataFrame, folder: str, checkpoints: str, once: bool = True) -> list[StreamingQuery]:
    """Store what each batch of ``entries`` (each event once) changes in the users' outages, and how far the stream's time has come.

    A batch written again after a restart replaces its own folder.
    """
    for name, value in STATE_STORE.items():
        entries.sparkSession.conf.set(name, value)
    changes = balance_signs(entries).groupBy("user_id").applyInPandasWithState(
        changed_outages, OUTAGES, "state binary", "update", GroupStateTimeout.NoTimeout
    )

    def store(name: str, prepare=lambda batch: batch):
        def write(batch: DataFrame, batch_id: int) -> None:
            prepare(batch).write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")

        return write

    latest = lambda batch: batch.agg(F.max("time").alias("time"))
    return [
        start(changes.writeStream.outputMode("update").foreachBatch(store("outages")), f"{checkpoints}/outages", once),
        start(entries.writeStream.foreachBatch(store("clock", latest)), f"{checkpoints}/clock", once),
    ]


def unresolved_failures(spark: SparkSession, folder: str, wait: int = WAIT_SECONDS) -> DataFrame:
    """Outages of at least ``wait`` seconds as of the last batch; an open one lasts until the latest event."""
    outages = read_or_empty(spark, f"{folder}/outages", OUTAGES).groupBy(*OUTAGE).agg(F.sum("change").alias("stands")).where("stands > 0")
    now = read_or_empty(spark, f"{folder}/clock", "time timestamp").agg(F.max("time")).first()[0]
    alert_time = F.col("start_time") + F.make_dt_interval(secs=F.lit(wait))
    return outages.withColumn("alert_time", alert_time).where(
        F.col("alert_time") <= F.coalesce("end_time", F.lit(now).cast("timestamp"))
    ).select("user_id", "start_time", "alert_time", "end_time", "failures")


def publish_alerts(spark: SparkSession, folder: str, wait: int = WAIT_SECONDS) -> DataFrame:
    """Log alerts that are new (``change`` 1) or refuted by late events (-1) since the last call, and return them.

    An alert is one user's outage by its start. What was logged is not logged again, also after a restart.
    """
    alert = ["user_id", "start_time"]
    standing = unresolved_failures(spark, folder, wait).select(alert).distinct()
    logged = read_or_empty(spark, f"{folder}/alerts", ALERT_LOG).groupBy(alert).agg(F.sum("change").alias("stands")).where("stands > 0").select(alert)
    news = without_keys(standing, logged, alert).withColumn("change", F.lit(1)).unionByName(
        without_keys(logged, standing, alert).withColumn("change", F.lit(-1))
    )
    stored = write_and_read(news, run_dir(spark, "alerts"))  # the log is read above and written below
    stored.write.mode("append").parquet(f"{folder}/alerts")
    return stored
