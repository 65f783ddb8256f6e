"""Encoding texts with a public SentencePiece vocabulary, and decoding them again.

A text is a sequence of units: a space, and what follows up to the next space before a
character. No piece spans two units, so a frequent unit is encoded once, as a relational
lattice: its substrings are joined to the table of pieces, and the matches, grouped by unit,
are its edges. For a vocabulary of merges (BPE) the best path through the lattice is the
one that its merges lead to, and a fold over the edges from the best piece on finds it: an
edge is taken if it joins exactly two of the parts that stand so far.

The table of the most frequent units, which cover most of any corpus, has a fixed bound and
goes to every task. The library of the vocabulary encodes the rare units where they occur,
and two kinds that the fold does not suit: those of more than ``LONGEST`` characters, such
as texts without spaces, and runs of spaces, whose pieces have equal scores and no order.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncledger.llm.frames import batch_of, identified_texts, in_batches
from syncledger.session import materialize

UNIT = re.compile(" ( *[^ ]*)")
SPACE = "▁"
LONGEST = 60
PART = 1 << 20
COMMON_UNITS = 300_000
KEPT_UNITS = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in their order of merging, ids of single bytes, and the model as the library reads it."""

    pieces: dict[str, tuple[int, int]]
    first_byte: int
    texts: list[bytes]
    model: bytes

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file of merges with byte fallback, whose text normalisation changes nothing."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        sizes = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in sizes]
        plain = [i for i in sizes if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        plain.sort(key=lambda i: (-model.get_score(i), names[i]))
        first_byte = next(i for i in sizes if model.is_byte(i))
        texts = [b""] * len(names)
        for i in plain:
            texts[i] = names[i].replace(SPACE, " ").encode()
        for byte in range(256):
            texts[first_byte + byte] = bytes([byte])
        pieces = {texts[i].decode(): (rank, i) for rank, i in enumerate(plain)}
        return cls(pieces, first_byte, texts, model.serialized_model_proto())


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def units_of(text: str) -> Iterator[list[str]]:
    """The units of a text without their first space, a bounded part of the text at a time."""
    text = text.replace(SPACE, " ")
    start = 0
    while start <= len(text):
        end = text.find(" ", start + PART)
        while end > 0 and text[end - 1] == " ":
            end = text.find(" ", end + 1)
        part = text[start : end if end >= 0 else len(text)]
        yield UNIT.findall(" " + part) if "  " in part or part[:1] == " " else part.split(" ")
        start = end + 1 if end >= 0 else len(text) + 1


def count_units(texts: DataFrame) -> DataFrame:
    """``unit, n`` over all texts; counts are added up in each task first."""
    schema = pa.schema([("unit", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for units in units_of(text or ""):
                    counts.update(units)
                    if len(counts) > COMMON_UNITS:
                        yield batch_of(schema, list(counts), list(counts.values()))
                        counts.clear()
        yield batch_of(schema, list(counts), list(counts.values()))

    return in_batches(texts.select("text")).mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def most_common(counts: DataFrame, limit: int) -> DataFrame:
    """Units that the fold suits, above the lowest frequency class that keeps them within ``limit``."""
    counts = materialize(counts.where((F.length("unit") < LONGEST) & ~F.startswith("unit", F.lit(" "))))
    frequency = F.floor(F.log2("n") * 4)
    classes = counts.groupBy(frequency.alias("class")).agg(F.count(F.lit(1)).alias("units")).collect()
    lowest, total = None, 0
    for row in sorted(classes, reverse=True):
        total += row["units"]
        if total > limit:
            break
        lowest = row["class"]
    return counts.where(frequency >= lowest if lowest is not None else F.lit(False)).select("unit")


def bit(at: Column) -> Column:
    """The long whose bit ``at`` is set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def encode_units(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``unit, ids`` for distinct units of at most ``LONGEST`` characters with their space, folded over their lattices.

    The parts of a unit are held as bits of a long: bit k is set while a part starts at
    character k. An edge from ``first`` to ``after`` joins two parts if both ends are cuts
    and exactly one cut lies between them, which then goes.
    """
    pieces = units.sparkSession.createDataFrame(
        [(piece, rank, number) for piece, (rank, number) in vocabulary.pieces.items()], "piece string, rank int, id int"
    )
    longest = max(map(len, vocabulary.pieces))
    size = F.length("unit") + 1
    substrings = (
        units.withColumn("first", F.explode(F.sequence(F.lit(0), size - 1)))
        .withColumn("after", F.explode(F.sequence(F.col("first") + 1, F.least(F.col("first") + longest, size))))
        .withColumn("part", F.substr(F.concat(F.lit(" "), "unit"), F.col("first") + 1, F.col("after") - F.col("first")))
    )
    raw = F.transform(
        F.sequence(F.lit(1), F.octet_length("part")),
        lambda k: F.conv(F.substr(F.hex(F.encode("part", "UTF-8")), 2 * k - 1, F.lit(2)), 16, 10).cast("int") + vocabulary.first_byte,
    )
    edges = (
        substrings.join(F.broadcast(pieces), F.col("part") == F.col("piece"), "left")
        .where((F.col("after") - F.col("first") == 1) | F.col("id").isNotNull())
        .select("unit", F.struct(
            "rank", "first", "after",
            (bit(F.col("first")) + bit(F.col("after"))).alias("ends"),
            (bit(F.col("after")) - bit(F.col("first") + 1)).alias("inner"),
            F.when(F.col("id").isNull(), raw).otherwise(F.array("id")).alias("ids"),
        ).alias("edge"))
        .groupBy("unit").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    cuts = F.aggregate(
        "edges",
        bit(size + 1) - 1,
        lambda cuts, edge: F.when(
            (cuts.bitwiseAND(edge["ends"]) == edge["ends"]) & (F.bit_count(cuts.bitwiseAND(edge["inner"])) == 1),
            cuts.bitwiseAND(F.bitwise_not(edge["inner"])),
        ).otherwise(cuts),
    )
    taken = F.filter("edges", lambda edge: F.col("cuts").bitwiseAND(edge["ends"] + edge["inner"]) == edge["ends"])
    in_order = F.array_sort(F.transform(taken, lambda edge: F.struct(edge["first"], edge["ids"])))
    return edges.withColumn("cuts", cuts).select("unit", F.flatten(F.transform(in_order, lambda x: x["ids"])).alias("ids"))


class Encoder(dict):
    """Ids of units as packed 32-bit integers; the library adds a unit that is not there."""

    def __init__(self, common: dict[str, bytes], model: bytes) -> None:
        super().__init__(common)
        self.room = len(common) + KEPT_UNITS
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self[""] = array("i", [self.library.piece_to_id(SPACE)]).tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = array("i", self.library.encode(unit)).tobytes()
        if len(unit) < LONGEST and len(self) < self.room:
            self[unit] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray | None:
        """Ids of a text: none for an empty one, None for NULL."""
        if not text:
            return None if text is None else np.zeros(0, dtype=np.int32)
        return np.frombuffer(b"".join([b"".join(map(self.__getitem__, units)) for units in units_of(text)]), dtype=np.int32)


def encode(documents: DataFrame, vocabulary: Vocabulary, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, round_trip`` for every document: the ids that the vocabulary's own library
    gives, and whether they decode to the same text again.

    Only a text with the character that marks spaces in pieces comes back changed. A NULL text
    has NULL ids, an empty one an empty list. Repeated rows get a row each.
    """
    texts = identified_texts(documents, id_column, text_column)
    table = encode_units(most_common(count_units(texts), COMMON_UNITS), vocabulary).toArrow()
    ids = table["ids"].combine_chunks()
    packed, ends = np.asarray(ids.values, dtype=np.int32), np.asarray(ids.offsets)
    common = {
        unit: packed[first:after].tobytes()
        for unit, first, after in zip(table["unit"].to_pylist(), ends.tolist(), ends[1:].tolist(), strict=False)
    }

    schema = pa.schema([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(common, vocabulary.model), Decoder(vocabulary.texts)
        for batch in batches:
            own = batch["text"].to_pylist()
            ids = [encoder.encode(text) for text in own]
            same = [None if text is None else decoder.decode(found) == text for text, found in zip(own, ids, strict=True)]
            found = batch_of(schema, ids, same)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], ["doc_id", *schema.names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return in_batches(texts).mapInArrow(encoded, f"doc_id {kind}, ids array<int>, round_trip boolean")


class Decoder:
    """Texts of ids."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = np.array(texts, dtype=object)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        return b"".join(self.texts[ids].tolist())[1:].decode("utf-8", "replace")


def decode(encoded: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids; NULL ids give a NULL text."""
    texts = vocabulary.texts

    def decoded(ids: pa.Array) -> pa.Array:
        decoder = Decoder(texts)
        return pa.array([decoder.decode(np.asarray(row.values)) if row.is_valid else None for row in ids], pa.string())

    return encoded.withColumn(text_column, F.arrow_udf(decoded, "string")(F.col(ids_column)))
