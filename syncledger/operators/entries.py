"""Log text to entries.

A log text is split before every line that starts with a timestamp; every piece that
holds more than white space is an entry. The first line of an entry is matched against a
header grammar that yields seven nullable fields; the rest of that line (stripped) and the
following lines form the message.

Everything here is a projection and a generator over rows, so a file's entries are made in
the task that reads the file, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.functions.columns import has_text, normalise_newlines, py_strip
from syncledger.functions.patterns import ENTRY_SPLIT, HEADER, HEADER_GROUPS
from syncledger.schemas import ENTRY_COLUMNS

HEADER_FIELDS = tuple(HEADER_GROUPS)


def header_columns(chunk: Column, pattern: str = HEADER, groups: Mapping[str, int] = HEADER_GROUPS) -> list[Column]:
    """The seven header fields and the message of one entry's text, as columns.

    ``pattern`` is a Java regular expression matched at the start of the first line; ``groups``
    maps each of the seven field names to its group number. Both time fields are parsed as
    UTC timestamps, and a time that is not a valid date (month 13) becomes NULL.
    """
    missing = set(HEADER_FIELDS) - set(groups)
    if missing:
        raise ValueError(f"header pattern must define the fields {sorted(missing)}")
    # splitlines() drops one final line break: a blank separator line leaves one trailing \n
    body = F.regexp_replace(chunk, r"\n\z", "")
    first_line = F.substring_index(body, "\n", 1)
    newline_at = F.instr(body, "\n")
    later_lines = F.when(newline_at > 0, body.substr(newline_at, F.length(body))).otherwise(F.lit(""))
    matched = F.regexp_extract(first_line, pattern, 0)
    inline = F.when(
        matched == "", first_line
    ).otherwise(py_strip(first_line.substr(F.length(matched) + 1, F.length(first_line))))
    fields = {
        name: F.nullif(F.regexp_extract(first_line, pattern, group), F.lit(""))
        for name, group in groups.items()
    }
    cols = []
    for name in HEADER_FIELDS:
        c = fields[name]
        if name in ("time", "secondary_time"):
            c = c.try_cast("timestamp")
        cols.append(c.alias(name))
    cols.append(F.concat(inline, later_lines).alias("message"))
    return cols


def entry_chunks(text: Column) -> Column:
    """The texts of the entries of a log text, in order."""
    return F.filter(F.split(normalise_newlines(text), ENTRY_SPLIT, -1), lambda c: has_text(c))


def parse_entries(
    texts: DataFrame,
    text_col: str = "text",
    file_col: str = "source_file",
    pattern: str = HEADER,
    groups: Mapping[str, int] = HEADER_GROUPS,
    header_flag: bool = False,
) -> DataFrame:
    """Split each row's log text into entries and parse their headers.

    ``texts`` has one row per log object: its path in ``file_col`` and its whole text in
    ``text_col``. The result has one row per entry with the columns of ``schemas.ENTRIES``;
    ``entry_index`` is the entry's 0-based position in its file. Identical texts under two
    paths give their entries twice. With ``header_flag`` a column ``header_matched`` tells
    whether the entry's first line started with a timestamp.
    """
    exploded = texts.select(
        F.col(file_col).alias("source_file"),
        F.posexplode(entry_chunks(F.col(text_col))).alias("entry_index", "chunk"),
    )
    flag = [F.col("chunk").rlike(pattern).alias("header_matched")] if header_flag else []
    return exploded.select(
        *header_columns(F.col("chunk"), pattern, groups),
        "source_file",
        F.col("entry_index").cast("int"),
        *flag,
    ).select(*ENTRY_COLUMNS, *(["header_matched"] if header_flag else []))
