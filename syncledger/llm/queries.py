"""The corpus jobs over a folder of tables, each a function of (session, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncledger.llm import decontamination, exact_dedup, language_id, phrases, secrets, sharding, simhash, substring_dedup, subwords, toxicity
from syncledger.llm.frames import read_table


def fold_of(id_column: str, folds: int) -> Column:
    """The document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def run_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts; the newest (largest id) of each group stays."""
    return exact_dedup.group_copies(read_table(spark, root, "documents"), keep="largest")


def held_out_language() -> Column:
    """Whether a document is kept from training the language model."""
    return F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))


def language_model(documents: DataFrame) -> language_id.LanguageModel:
    """The language model learned from three of four folds of the documents."""
    return language_id.train(documents.where(~held_out_language()))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    documents = read_table(spark, root, "documents")
    found = language_id.identify(documents, language_model(documents))
    return found.withColumn("held_out", held_out_language())


def run_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most three bits."""
    return simhash.group_near_duplicates(read_table(spark, root, "documents"), shingle=3, distance=3)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts share a shard."""
    placed = sharding.shard_by_size(read_table(spark, root, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and whether that is one word in twenty or more."""
    found = decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def run_sentencepiece(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids in a public vocabulary, and whether they decode to its text again."""
    vocabulary = subwords.Vocabulary.load(subwords.model_path())
    encoded = subwords.encode(read_table(spark, root, "documents"), vocabulary)
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "round_trip")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four of five folds; ``held_out`` marks the fifth."""
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train(documents, labels.where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all places where one stands."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        *[secrets.count_of("spans", kind).alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(secrets.written(by_pattern), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
    )


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 13 or more words that a document with a smaller id has."""
    cut = substring_dedup.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases that stick together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
