"""Streaming jobs: files arrive in two steps; results must equal the batch jobs."""

import os
import shutil
import tempfile

import pandas as pd
import pytest

from helpers import assert_same_rows

from dermaspark.plans import jobs
from dermaspark.streaming import jobs as sj

STATIC = ["products", "lexicon", "dictionary_lines", "form_requests"]


@pytest.fixture
def landing(data_dir):
    """A landing folder where the reviews, requests and answers arrive in two files each."""
    src = os.path.join(data_dir, "sf0.01")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in STATIC:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    halves = {}
    for t in ["reviews", "requests", "model_answers"]:
        df = pd.read_parquet(os.path.join(src, f"{t}.parquet"))
        cut = len(df) // 2
        halves[t] = (df.iloc[:cut], df.iloc[cut:])
        halves[t][0].to_parquet(os.path.join(dst, f"{t}-0001.parquet"), index=False)
    return src, dst, halves


def _arrive_rest(dst, halves):
    for t, (_, rest) in halves.items():
        rest.to_parquet(os.path.join(dst, f"{t}-0002.parquet"), index=False)


def test_review_ingest_is_exactly_once(spark, landing):
    src, dst, halves = landing
    first = sj.streaming_review_ingest(spark, dst).count()
    assert first == len(halves["reviews"][0])
    _arrive_rest(dst, halves)
    got = sj.streaming_review_ingest(spark, dst)
    again = sj.streaming_review_ingest(spark, dst)
    cols = got.columns
    assert_same_rows(got.collect(), jobs.ingest_reviews(spark, src).collect(), cols)
    assert again.count() == got.count()


def test_parse_answers_stream_equals_batch(spark, landing):
    src, dst, halves = landing
    sj.streaming_parse_answers(spark, dst)
    _arrive_rest(dst, halves)
    got = sj.streaming_parse_answers(spark, dst).collect()
    assert_same_rows(got, jobs.parse_model_answers(spark, src).collect(), ["request_id", "ok", "answer", "raw"])


def test_product_scores_stream_equals_batch(spark, landing):
    src, dst, halves = landing
    sj.streaming_product_scores(spark, dst)
    _arrive_rest(dst, halves)
    got = sj.streaming_product_scores(spark, dst).collect()
    cols = ["product_id", "sentiment_score_norm", "rating_norm", "recommend_norm"]
    assert_same_rows(got, jobs.product_scores_job(spark, src).collect(), cols, digits=7)


def test_recommend_stream_equals_batch(spark, landing):
    src, dst, halves = landing
    catalog = jobs.saved_catalog(spark, src)
    sj.streaming_recommend(spark, dst, catalog=catalog)
    _arrive_rest(dst, halves)
    got = sj.streaming_recommend(spark, dst, catalog=catalog).collect()
    cols = ["request_id", "rank", "review_seq", "product_id", "sim_score", "total_score", "used_fallback"]
    assert_same_rows(got, jobs.recommend(spark, src).collect(), cols)


def test_tables_of_several_files_are_read_in_full(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("reviews", "model_answers"):
        spark.read.parquet(f"{src}/{t}.parquet").repartition(3).write.parquet(f"{dst}/{t}.parquet")
    assert sj.streaming_review_ingest(spark, dst).count() == jobs.ingest_reviews(spark, src).count()
    got = sj.streaming_parse_answers(spark, dst).collect()
    assert_same_rows(got, jobs.parse_model_answers(spark, src).collect(), ["request_id", "ok", "answer", "raw"])
