"""Finding secrets in texts: known patterns, and strings that compression finds new.

Beside three patterns (assigned values, access keys, long hexadecimal strings), every long
string near a word such as "token" or "auth", before or after it, and every string of a
private key block is weighed by compression: its price is the number of bytes it adds to its
compressed surroundings and a list of common identifiers, copies of the string left out.
Common names are cheap; a random string costs nearly its full length and is reported wherever
it stands. Long words cost more than names, so a string without digits must cost more, too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import identified_texts, in_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")
LEAST_ASSIGNED = 8

SENSITIVE = re.compile(r"passw|secret|token|api.?key|private.?key|credential|auth|bearer|passphrase", re.I | re.A)
LONG = 16
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{LONG},}}")
KEY_BEGIN = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
KEY_END = "-----END"
KEY_STRING = re.compile(r"\\[nr]|[A-Za-z0-9+/=]+")
DIGIT = re.compile(r"[0-9]")
REACH = 64
SURROUNDINGS = 256
LEAST_PRICE = 0.45
LEAST_PRICE_OF_LETTERS = 0.7

# Names and values that are common in source code and settings.
IDENTIFIERS = (
    "true false null none default example localhost username password secret token api_key access_key private_key "
    "client_id client_secret authorization bearer authentication credentials config settings environment production "
    "development staging version timestamp created_at updated_at user_id session_id request_id response status_code "
    "content_type application/json text/html charset=utf-8 https://www. http://localhost:8080 example.com index.html "
    "getUserById setPassword getAccessToken refreshToken expires_in 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890 00000000 import export return function public static void string integer"
)


def blank_copies(around: str, string: str) -> str:
    """``around`` with NUL for every character of a stretch of ``LONG`` or more that ``string`` has too."""
    size = min(LONG, len(string))
    stretches = [around[i : i + size] for i in range(len(around) - size + 1)]
    shared = set(stretches).intersection(string[i : i + size] for i in range(len(string) - size + 1))
    if not shared:
        return around
    left = list(around)
    for i, stretch in enumerate(stretches):
        if stretch in shared:
            left[i : i + size] = "\0" * size
    return "".join(left)


class Prices:
    """What strings cost beside their surroundings, as compressed bytes for each of their characters."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=9, write_content_size=False)

    def price(self, text: str, start: int, end: int) -> float:
        string, reach = text[start:end], SURROUNDINGS + LONG
        before = blank_copies(text[max(0, start - reach) : start], string)[-SURROUNDINGS:]
        after = blank_copies(text[end : end + reach], string)[:SURROUNDINGS]
        around = (IDENTIFIERS + " " + (before + after).replace("\0", "")).encode()
        added = len(self.compressor.compress(around + string.encode())) - len(self.compressor.compress(around))
        return added / (end - start)


def key_strings(text: str) -> list[tuple[int, int]]:
    """Places of the strings in private key blocks: all long ones, and the short rest of the key after them."""
    places, after = [], 0
    for begin in KEY_BEGIN.finditer(text):
        if begin.start() < after:
            continue
        end = text.find(KEY_END, begin.end())
        after = end if end >= 0 else len(text)
        strings = [m.span() for m in KEY_STRING.finditer(text, begin.end(), after) if m[0][0] != "\\"]
        full = [k for k, (a, b) in enumerate(strings) if b - a >= LONG]
        places += [strings[k] for k in full]
        rest = strings[full[-1] + 1 :] if full else []
        if end >= 0 or len(rest) == 1:
            places += rest
    return places


def sensitive_strings(text: str, keys: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Places of all long strings with a sensitive word in them or near them, except those of key blocks."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    ends = [end for _, end in words]
    places = []
    for m in STRING.finditer(text):
        word = bisect_left(ends, m.start() - REACH)
        if word < len(words) and words[word][0] <= m.end() + REACH and not overlaps(keys, *m.span()):
            places.append(m.span())
    return places


def overlaps(places: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether any of the places, which are in order and apart, shares a character with ``start`` to ``end``."""
    before = bisect_left(places, (end,)) - 1
    return before >= 0 and places[before][1] > start


def union(found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The stretches covered by what was found, in order and apart."""
    stretches: list[tuple[int, int]] = []
    for start, end, _ in sorted(found):
        if stretches and start <= stretches[-1][1]:
            stretches[-1] = (stretches[-1][0], max(end, stretches[-1][1]))
        else:
            stretches.append((start, end))
    return stretches


def secrets_of(text: str, prices: Prices) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in order of start; positions count characters."""
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if SENSITIVE.search(text):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
        known, keys = union(found), key_strings(text)
        least = [(place, LEAST_PRICE) for place in keys]
        least += [(place, LEAST_PRICE if DIGIT.search(text, *place) else LEAST_PRICE_OF_LETTERS) for place in sensitive_strings(text, keys)]
        found += [(*place, "novel") for place, price in least if not overlaps(known, *place) and prices.price(text, *place) >= price]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, spans`` for every document: kind, start and end (exclusive) of each secret, in code points.

    Spans are ordered by start, then kind (``KINDS``). Spans of different kinds may overlap,
    but a ``novel`` one overlaps none of the others. A NULL or empty text has no spans;
    repeated rows get a row each.
    """

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        prices = Prices()
        for texts in batches:
            yield pd.Series([
                [{"kind": kind, "start": start, "end": end} for start, end, kind in secrets_of(text or "", prices)]
                for text in texts
            ])

    spans = F.pandas_udf(find, "array<struct<kind: string, start: int, end: int>>")
    return in_batches(identified_texts(documents, id_column, text_column)).select("doc_id", spans("text").alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
