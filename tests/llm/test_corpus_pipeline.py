"""Each stage of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline
from dermaspark.llm import tables

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, _score double, _statistics string, found int, rows int"
pick = random.Random(2)
WORDS = [f"{a}{b}{c}" for a in ("ber", "lin", "mo") for b in ("da", "ki", "so") for c in ("n", "r", "st")]


def prose(words):
    return " ".join(pick.choices(WORDS, k=words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 2 == 0)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


PASSAGE = "which of these fourteen quite peculiar rivers flows north past the old glass factory"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 0.5, "s", 1, 2) for i, t in rows], COLUMNS)


def kept(docs):
    assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_junk_is_rejected(spark, folder):
    good, junk = [(i, prose(60)) for i in range(100, 160, 2)], [(i, "$$ ## !! 77 | | " * 20) for i in range(101, 160, 2)]
    docs = documents(spark, good + junk)
    assert kept(corpus_pipeline.keep_good_documents(spark, docs, folder)) == sorted(good, key=str)
    assert kept(corpus_pipeline.keep_good_documents(spark, docs.limit(0), folder)) == []


def test_one_of_each_group_stays(spark, folder):
    first, other = prose(80), prose(80)
    rows = [(3, first), (1, first + " more"), (2, first), (4, other), (4, other), (5, None), (6, ""), (None, first), (7, None), (7, None)]
    got = kept(corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), folder))
    assert got == sorted([(1, first + " more"), (4, other), (5, None), (6, ""), (None, first), (7, None)], key=str)


def test_benchmark_passages_are_dropped(spark, folder):
    rows = [(1, prose(30)), (2, f"{prose(9)} {PASSAGE.upper()} {prose(9)}"), (3, None), (4, " ".join(PASSAGE.split()[:9]))]
    assert [i for i, _ in kept(corpus_pipeline.drop_benchmark_passages(spark, documents(spark, rows), folder))] == [1, 3, 4]


def test_personal_data_is_replaced(spark, folder):
    docs = corpus_pipeline.redact_personal_data(spark, documents(spark, [(1, "write to a.b@mail.example.com"), (2, None)]), folder)
    assert kept(docs) == [(1, "write to [email]"), (2, None)]
    assert [r.n_chars for r in docs.orderBy("doc_id").collect()] == [16, None]


def test_tokens_decode_to_the_text(spark, folder):
    got = corpus_pipeline.encode_documents(spark, documents(spark, [(1, "the river"), (2, None)]), folder).orderBy("doc_id").collect()
    assert got[0].text.replace("</w>", "").split() == ["the", "river"] and not got[1].ids


def test_quality_scores_of_a_folder(spark, data_dir):
    rows = tables.document_quality(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
