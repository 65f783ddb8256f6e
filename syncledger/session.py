"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Log times are UTC and months are UTC calendar months."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate files that all executors share.

    It is the one the session names in ``spark.checkpoint.dir``. Where that is unset, a local
    session gets a fresh folder of its own; a cluster has none to fall back on, so that is an
    error.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session: paths are the server's
        sc = None
    current = (sc and sc.getCheckpointDir()) or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if sc is None or not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="syncledger-")
    if sc and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps its output table ``name``, for this session and later ones.

    Tables lie under ``spark.syncledger.tables.dir``, by default a folder of the warehouse.
    """
    folder = spark.conf.get("spark.syncledger.tables.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/syncledger"
    return f"{folder.rstrip('/')}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` to the shared folder and return the stored copy.

    Used where a job reads an intermediate table more than once: without it, every read
    would redo the work behind the table (usually parsing log text).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
