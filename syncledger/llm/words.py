"""Splitting whole texts into words, a bounded part of a text at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

PART = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
OUTSIDE_WORDS = frozenset(b for b in range(128) if not WORD.match(bytes([b])))


def parts_of(data: bytes, is_break: frozenset[int]) -> Iterator[bytes]:
    """``data`` in parts of about ``PART`` bytes that end only before a byte of ``is_break``."""
    start = 0
    while len(data) - start > PART:
        end = start + PART
        while end < len(data) and data[end] not in is_break:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def spaced_words(text: str | None, lower: bool = False) -> Iterator[list[bytes]]:
    """Words between ASCII white space, as lists of UTF-8 bytes; ``lower`` folds A-Z only. NULL has none."""
    data = (text or "").encode()
    for part in parts_of(data.lower() if lower else data, frozenset(WHITE_SPACE)):
        yield part.split()


def plain_words(text: str | None) -> Iterator[list[bytes]]:
    """Runs of letters, digits and other characters beyond ASCII, A-Z in lower case, as lists of UTF-8 bytes."""
    for part in parts_of((text or "").encode().lower(), OUTSIDE_WORDS):
        yield WORD.findall(part)
