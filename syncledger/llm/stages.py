"""Steps of the corpus pipeline: each applies one operator's decision to whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.llm import decontamination, exact_dedup, language_id, queries, simhash, subwords
from syncledger.session import materialize


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that orders like ``doc_id`` and tells apart texts that share an id, or have none."""
    return docs.withColumn("row_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` documents whose key is not among the ``doc_id`` of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("dropped_key")).distinct()
    return docs.join(keys, docs["row_key"] == keys["dropped_key"], "left_anti").drop("row_key")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in some language; NULL and empty texts and those without a letter go. Repeated rows are judged alike."""
    rows = keyed(docs)
    found = language_id.identify(rows, queries.language_model(docs), id_column="row_key")
    return without(rows, found.where(F.col("lang_pred") == language_id.UNKNOWN))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts (NULL counts as empty): that with the largest id, one without
    an id only if no other has one; of repeated rows, one. A different text under the same id stays."""
    rows = keyed(docs)
    groups = exact_dedup.group_copies(rows, id_column="row_key", keep="largest")
    return without(rows, groups.where(F.col("doc_id") != F.col("keep_id"))).dropDuplicates(["doc_id", "text"])


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, one without an id only if no
    other has one. Texts without words are near duplicates of each other."""
    rows = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
    groups = simhash.group_near_duplicates(rows, id_column="row", shingle=3, distance=3)
    ids = rows.select("row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("place"))
    kept = groups.join(ids, groups["doc_id"] == ids["row"]).groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias("kept_row")), F.col("row") == F.col("kept_row"), "left_semi").drop("row")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty stands in the benchmark; empty ones stay. Repeated rows are judged alike."""
    rows = keyed(docs)
    found = decontamination.find_contamination(rows, queries.read_table(spark, sf_dir, "benchmark"), id_column="row_key")
    return without(rows, found.where(decontamination.is_contaminated()))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: every document in a public vocabulary, ready for training.

    Every row gives one, with its id even if that is NULL; a NULL or empty text has no ids."""
    return subwords.encode(docs, subwords.Vocabulary.load(subwords.model_path())).select("doc_id", "ids")
