"""The pipeline's steps on made-up documents, and every operator on empty tables."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from syncledger.llm import decontamination, exact_dedup, language_id, licenses, secrets, sharding, simhash, substring_dedup, toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder of tables with one document for every reason to go."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(k, 120) for k in range(20)}
    item = prose(50, 30)
    texts |= {100: texts[3], 101: texts[4].replace("ka", "KA", 3), 102: None, 103: "?!", 104: item + " and more", 105: texts[5] + " " + prose(60, 2)}
    rows = [(i, text, "en", "s", 1) for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_only_clean_documents_arrive(spark, root):
    found = corpus_pipeline.run(spark, root)
    assert found.columns == ["doc_id", "ids"]
    ids = sorted(r["doc_id"] for r in found.collect())
    gone = {3, 101, 102, 103, 104}  # 100 is the newer copy of 3
    assert len(ids) == len(set(ids))
    assert set(range(20)) - set(ids) == {3} and not gone & set(ids) and 100 in ids


def test_stages_decide_by_row(spark, root):
    """Copies without an id go, and of two texts under one id only the copy goes."""
    a, b, c, item = prose(1, 90), prose(2, 90), prose(3, 90), prose(50, 30)
    docs = spark.createDataFrame([(1, a), (1, b), (2, a), (None, b), (None, c), (None, c), (3, item), (3, c + " " + a), (4, "?"), (4, a + " " + b)], "doc_id long, text string")
    texts = lambda df: sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())
    named, exact, near, clean = (stage for _, stage in corpus_pipeline.STAGES[:4])
    assert texts(docs) == sorted([*texts(named(spark, docs.withColumn("lang", F.lit("en")), root)), (4, "?")])
    assert texts(exact(spark, docs, root)) == sorted([(1, b), (2, a), (0, c), (3, item), (3, c + " " + a), (4, "?"), (4, a + " " + b)])
    assert texts(near(spark, docs, root)) == sorted([(1, a), (1, b), (0, c), (3, item), (3, c + " " + a), (4, "?"), (4, a + " " + b)])
    assert texts(clean(spark, docs, root)) == [row for row in texts(docs) if row != (3, item)]


def test_stages_keep_the_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).dtypes == docs.dtypes


def test_empty_tables_give_empty_results(spark, make_documents):
    nothing = make_documents([(1, "x")]).where("doc_id > 1")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        exact_dedup.group_copies(nothing),
        simhash.group_near_duplicates(nothing),
        substring_dedup.remove_repeats(nothing),
        decontamination.find_contamination(nothing, benchmark),
        language_id.identify(nothing, language_id.train(nothing)),
        toxicity.score(nothing, toxicity.train(nothing, labels)),
        secrets.find_secrets(nothing),
        licenses.scan_licenses(nothing, path_column="source"),
        sharding.shard_by_size(nothing, 3),
    ]
    assert [df.count() for df in results] == [0] * len(results)
