"""Entries back to log text in the entry grammar, one text row per entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Written for an entry whose header matched but whose time was not a valid date: the text is
# in timestamp form, so it opens an entry, and it parses to a NULL time again.
INVALID_TIME_TEXT = "2000-13-01T00:00:00.000Z"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _opt(prefix: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), c)).otherwise(F.lit(""))


def entry_text(flagged_entries: DataFrame) -> DataFrame:
    """(source_file, entry_index, text) with the text of each entry, without its final line feed.

    ``flagged_entries`` carries ``header_matched`` (``parse_entries(..., header_flag=True)``).
    Fields are written in grammar order; the rest of the first line follows a space (or, when
    no field after the time was parsed, the time directly), so parsing the text again gives
    the same ten columns.
    """
    message = F.col("message")
    inline = F.substring_index(message, "\n", 1)
    newline_at = F.instr(message, "\n")
    rest = F.when(newline_at > 0, message.substr(newline_at, F.length(message))).otherwise(F.lit(""))
    time_text = F.coalesce(F.date_format("time", TIME_FORMAT), F.lit(INVALID_TIME_TEXT))
    inline_part = (
        F.when(inline == "", F.lit(""))
        .when(F.col("category").isNull(), inline)
        .otherwise(F.concat(F.lit(" "), inline))
    )
    header_line = F.concat(
        time_text,
        _opt(" ", F.col("category")),
        _opt(" RequestId: ", F.col("req_id")),
        _opt(" Version: ", F.col("ver")),
        _opt("\t", F.date_format("secondary_time", TIME_FORMAT)),
        _opt("\t", F.col("secondary_req_id")),
        _opt("\t", F.col("level")),
        inline_part,
    )
    text = F.when(F.col("header_matched"), F.concat(header_line, rest)).otherwise(message)
    return flagged_entries.select("source_file", "entry_index", text.alias("text"))
