"""Table sinks: reports and parsed tables are written as Parquet (or CSV with a header)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# Values come back from a file as they were written: white space, quotes and line breaks too.
CSV_FORMAT = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing what was there; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_FORMAT).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table (its lineage starts there).

    It is read with the columns of ``df``, since a table without rows may have no file that names them.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
