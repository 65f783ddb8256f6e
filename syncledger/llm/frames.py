"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BATCH = 256


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def identified_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only ``doc_id`` and ``text``: whatever else the table holds cannot clash with an operator's own columns."""
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))


def in_batches(df: DataFrame, rows: int = ROWS_PER_BATCH) -> DataFrame:
    """``df``, with Arrow batches of at most ``rows`` rows, so that a Python worker holds few long texts at a time."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


def shuffle_partitions(df: DataFrame) -> int:
    """The number of partitions that a shuffle of this session makes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from lists or arrays."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
