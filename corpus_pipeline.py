"""The corpus pipeline: documents in, encoded clean documents out.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is stored before
the next stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncledger.llm import stages
from syncledger.llm.frames import read_table
from syncledger.session import run_dir

STAGES = [
    ("language_id", stages.known_language),
    ("exact_dedup", stages.distinct_texts),
    ("near_dedup", stages.distinct_contents),
    ("decontamination", stages.uncontaminated),
    ("encoding", stages.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
