"""Column expressions shared by the operators. All are built-in, JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncledger.functions.patterns import PY_SPACE


def normalise_newlines(text: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def py_strip(s: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.regexp_replace(s, r"(?U)^" + PY_SPACE + r"+|" + PY_SPACE + r"+\z", "")


def has_text(s: Column) -> Column:
    """True when the string holds anything besides white space."""
    return s.rlike(r"(?U)[^\s\x1c-\x1f]")


def first_match(s: Column, pattern: str, group: int = 1) -> Column:
    """Capture ``group`` of the first match of ``pattern`` in ``s``; NULL when it does not match.

    An empty capture stays the empty string, unlike plain ``regexp_extract``.
    The whole match is found once and the group is read from that short substring.
    """
    whole = F.regexp_substr(s, F.lit(pattern))
    return F.when(whole.isNotNull(), F.regexp_extract(whole, pattern, group))


def order_key(time: str = "time", source_file: str = "source_file", entry_index: str = "entry_index") -> Column:
    """Order of entries: time ascending with NULL times last, then file, then position."""
    return F.struct(
        F.col(time).isNull().alias("time_missing"),
        F.col(time).alias("time"),
        F.col(source_file).alias("source_file"),
        F.col(entry_index).alias("entry_index"),
    )


def month_label(ts: Column) -> Column:
    """UTC calendar month as yyyy-MM (the session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM")


def money(s: Column) -> Column:
    """Text to decimal(20,6); text that is not a number gives NULL."""
    return s.try_cast("decimal(20,6)")


def or_zero(c: Column) -> Column:
    """The column, or 0 where it is NULL."""
    return F.coalesce(c, F.lit(0))
