"""Entries from a table of single log lines, for files too large to read whole.

The lines of a file are gathered into blocks of consecutive line numbers (one shuffle; a
block is bounded by its number of lines, so a very large file spreads over many tasks) and
stored once. Each block's text is split into entries exactly as whole-file text is. An entry cut by a block
boundary is completed by the leading text of the following blocks: only those pieces, a few
per block, are grouped again. A small table with one row per block says how many entries
start before each block and which block's last entry a leading piece belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncledger.functions.columns import has_text, normalise_newlines
from syncledger.functions.patterns import ENTRY_SPLIT, ENTRY_START, HEADER, HEADER_GROUPS
from syncledger.operators.entries import header_columns
from syncledger.schemas import ENTRY_COLUMNS
from syncledger.session import materialize

LINES_PER_BLOCK = 5_000


def entries_from_lines(
    lines: DataFrame,
    file_col: str = "source_file",
    line_no_col: str = "line_no",
    line_col: str = "line",
    lines_per_block: int = LINES_PER_BLOCK,
    pattern: str = HEADER,
) -> DataFrame:
    """Entries of the files whose lines are given as (file, line number, line) rows.

    The lines of a file in line-number order, joined by line feeds (a trailing carriage return
    removed), are its text; the entries equal those of ``parse_entries`` on that text.
    Gaps in line numbers do not matter. Repeated (file, line number) rows are copies and
    are read once.
    """
    rows = lines.select(
        F.col(file_col).alias("source_file"),
        F.floor(F.col(line_no_col) / lines_per_block).cast("long").alias("block"),
        F.struct(F.col(line_no_col).alias("n"), F.col(line_col).alias("line")).alias("l"),
    )
    # sorted by line number; a repeated line number is a copy and is kept once
    blocks = rows.groupBy("source_file", "block").agg(F.array_sort(F.collect_list("l")).alias("sorted")).select(
        "source_file",
        "block",
        F.filter("sorted", lambda x, i: (i == 0) | (x["n"] != F.col("sorted")[i - 1]["n"])).alias("ls"),
    )
    # one carriage return at the end of a line is dropped; another one makes a single line break
    # with the line feed that follows, also where that joins two blocks
    joined = F.array_join(F.transform("ls", lambda l: F.regexp_replace(l["line"], r"\r\z", "")), "\n")
    text = normalise_newlines(F.regexp_replace(joined, r"\r\z", ""))
    split = blocks.select("source_file", "block", F.split(text, ENTRY_SPLIT, -1).alias("parts"))
    opens = F.get(F.col("parts"), 0).rlike(ENTRY_START)
    pieces = materialize(split.select(
        "source_file",
        "block",
        F.when(opens, F.lit("")).otherwise(F.get(F.col("parts"), 0)).alias("head"),
        F.when(opens, F.col("parts")).otherwise(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0)))).alias("starts"),
    ))

    # one row per block: entries starting before it, and the block whose last entry its head continues
    by_block = Window.partitionBy("source_file").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.select("source_file", "block", F.size("starts").alias("n"))
    summary = counts.select(
        "source_file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.last(F.when(F.col("n") > 0, F.col("block")), ignorenulls=True).over(earlier).alias("owner"),
    )
    placed = pieces.join(summary, ["source_file", "block"])

    # entries wholly inside a block: every one but the block's last ends with its line feed
    inner = placed.select(
        "source_file", "before",
        F.posexplode(F.slice("starts", 1, F.greatest(F.size("starts") - 1, F.lit(0)))).alias("i", "chunk"),
    ).select("source_file", (F.col("before") + F.col("i")).alias("number"), "chunk")

    # a block's last entry, and the heads that continue it (or, before any entry, the lead text)
    last_entry = placed.where(F.size("starts") > 0).select(
        "source_file", F.col("block").alias("owner"), "block", (F.col("before") + F.size("starts") - 1).alias("number"),
        F.get(F.col("starts"), F.size("starts") - 1).alias("text"), F.lit(0).alias("kind"),
    )
    heads = placed.select(
        "source_file", F.coalesce("owner", F.lit(-1)).alias("owner"), "block", F.lit(None).cast("long").alias("number"),
        "head", F.lit(1).alias("kind"),
    ).withColumnRenamed("head", "text")
    gathered = last_entry.unionByName(heads).groupBy("source_file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("block", "kind", "text"))).alias("parts"),
        F.max("number").alias("number"),
    )
    joined_parts = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    stitched = gathered.select(
        "source_file",
        F.coalesce("number", F.lit(-1)).alias("number"),
        joined_parts.alias("chunk"),
    ).where((F.col("number") >= 0) | has_text(F.col("chunk")))

    lead = stitched.where(F.col("number") < 0).select("source_file", F.lit(1).alias("lead"))
    chunks = inner.unionByName(stitched).join(lead, "source_file", "left")
    entry_index = F.col("number") + F.coalesce(F.col("lead"), F.lit(0))
    return chunks.select(
        *header_columns(F.col("chunk"), pattern, HEADER_GROUPS),
        "source_file",
        entry_index.cast("int").alias("entry_index"),
    ).select(*ENTRY_COLUMNS)
