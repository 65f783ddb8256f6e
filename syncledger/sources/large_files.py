"""Gzipped log files too large to hold in memory once unpacked.

A gzip file can only be unpacked from its start, so each file is one task, which unpacks it a
part at a time and hands on numbered lines. Blocks of lines are then parsed by many tasks
(``operators.lines``). A task holds the packed file and one part of its text.
"""

from __future__ import annotations

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from syncledger.session import run_dir
from syncledger.sources.sinks import write_and_read

PART = 1 << 20
MOST_PACKED = (1 << 31) - 1024
LINES = "source_file string, line_no long, line string, damage string"
FIELDS = ["source_file", "line_no", "line", "damage"]


def unpacked_lines(content: bytes) -> Iterator[list[str]]:
    """The lines of a gzipped text, a part at a time; an error if it is damaged or not UTF-8.

    Joined by line feeds, all lines give the text again, its line ends made equal; a text that
    ends with a line feed has an empty last line.
    """
    decoder, rest = io.IncrementalNewlineDecoder(codecs.getincrementaldecoder("utf-8")(), translate=True), ""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while part := file.read(PART):
            first, *lines = decoder.decode(part).split("\n")
            rest += first
            if lines:
                yield [rest, *lines[:-1]]
                rest = lines[-1]
    yield [rest + decoder.decode(b"", final=True)]


def read_large_log_files(spark: SparkSession, root: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """The lines of all gzipped files under ``root``, at any depth, and the files that were skipped.

    Lines are ``source_file, line_no, line`` with paths relative to ``root``; skipped files are
    ``source_file, damage``. A damaged file gives no lines at all, and stops no other; an empty text has one
    empty line. Files are gzipped whatever their name. A packed file may have up to 2 GB, and is skipped
    beyond that; its text may be of any size. The lines are stored, compressed, in the session's shared folder.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    try:
        found = files.load(root)
    except AnalysisException as problem:
        if "PATH_NOT_FOUND" not in str(problem):
            raise
        return spark.createDataFrame([], "source_file string, line_no long, line string"), spark.createDataFrame([], "source_file string, damage string")
    folder = "/" + root.partition("://")[2].partition("/")[2].strip("/") if "://" in root else root.removeprefix("file:").rstrip("/")
    name = F.expr("substring(path, locate(folder, path) + length(folder) + 1)")
    named = found.withColumn("folder", F.lit(folder)).withColumn("source_file", name)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, path in enumerate(batch["source_file"].to_pylist()):
                count = 0
                try:
                    for lines in unpacked_lines(batch["content"][k].as_py()):
                        numbers = pa.array(range(count, count + len(lines)), pa.int64())
                        count += len(lines)
                        columns = [pa.array([path] * len(lines)), numbers, pa.array(lines, pa.string()), pa.nulls(len(lines), pa.string())]
                        yield pa.RecordBatch.from_arrays(columns, FIELDS)
                except (OSError, EOFError, zlib.error, UnicodeDecodeError) as problem:
                    columns = [pa.array([path]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.array([type(problem).__name__])]
                    yield pa.RecordBatch.from_arrays(columns, FIELDS)

    readable = named.where(F.col("length") < MOST_PACKED).select("source_file", "content")
    stored = write_and_read(readable.mapInArrow(unpack, LINES), f"{run_dir(spark, 'large-files')}/lines")
    damaged = stored.where("damage IS NOT NULL").select("source_file", "damage")
    lines = stored.where("damage IS NULL").join(damaged.select("source_file"), "source_file", "left_anti").drop("damage")
    too_large = named.where(F.col("length") >= MOST_PACKED).select("source_file", F.lit("too large").alias("damage"))
    return lines, damaged.unionByName(too_large)
