"""Sources of log text: folders of gzipped objects, tables of objects, lines and events.

Every source yields rows of ``(source_file, text)`` (one row per log object) or, for line
and event tables, the rows the assembly operators expect.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from syncledger.schemas import LOG_OBJECTS

DEFAULT_GLOB = "*.gz"
SUFFIX = ".gz"


def readable(text_col: str = "text"):
    """Text that decoded as valid UTF-8 (a file in another encoding is unreadable)."""
    return F.is_valid_utf8(F.col(text_col))


def read_log_folder(spark: SparkSession, root: str, glob: str = DEFAULT_GLOB) -> DataFrame:
    """All objects under ``root`` (recursively) whose name matches ``glob``, one row each.

    Gzip is decompressed by Spark's text source, one whole file per row, so an entry that
    spans lines stays in one row. A file that cannot be decompressed or is not valid UTF-8
    is skipped whole (see ``skipped_objects``). A missing folder gives an empty table.
    """
    try:
        raw = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .option("ignoreCorruptFiles", "true")
            .text(root, wholetext=True)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LOG_OBJECTS)
        raise
    return raw.select(
        F.try_url_decode(F.col("_metadata.file_path")).alias("source_file"),
        F.col("value").alias("text"),
    ).where(readable())


def skipped_objects(spark: SparkSession, root: str, read: DataFrame, glob: str = DEFAULT_GLOB) -> DataFrame:
    """Objects matching ``glob`` under ``root`` that were not read, corrupt or not UTF-8, by
    their path within ``root``."""
    try:
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(root)
            .select(F.try_url_decode("path").alias("source_file"))
        )
    except AnalysisException:
        return spark.createDataFrame([], "source_file string")
    folder = re.sub(r"^[a-z0-9]+:(//[^/]*)?(?=/)", "", root).strip("/")
    inside = F.substring_index("source_file", f"/{folder}/", -1)
    return listed.join(read.select("source_file"), "source_file", "left_anti").select(inside.alias("source_file"))


def log_objects_from_table(objects: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """Rows of a table of delivered objects that are gzipped logs, as (source_file, text).

    Other objects, such as manifests or write checks, give no rows; so does unreadable text.
    """
    return objects.where(F.col("source_file").endswith(suffix) & readable()).select("source_file", "text")


def unreadable_objects(objects: DataFrame, suffix: str = SUFFIX) -> DataFrame:
    """Log objects of a table whose text is not valid UTF-8, reported instead of parsed."""
    return objects.where(F.col("source_file").endswith(suffix) & ~readable()).select("source_file")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under ``root`` as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
