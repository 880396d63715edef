"""Jobs with the full sentiment scorer and the word-piece sentence encoder.

Both models are tables of the input folder: ``scorer_lexicon`` and ``encoder_pieces``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.operators import requests as request_ops
from dermaspark.operators import retrieval, scorer
from dermaspark.operators.common import materialize
from dermaspark.operators.dense import dense_pools
from dermaspark.operators.pieces import embed_texts
from dermaspark.plans import jobs
from dermaspark.sources.tables import Inputs


def score_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of every distinct review's title by the full rule-based scorer; no title scores 0."""
    i = Inputs(spark, folder)
    reviews = i.reviews().select("review_seq", "review_title").distinct()
    scores = scorer.score_texts(reviews, "review_title", i.raw("scorer_lexicon"))
    return reviews.join(scores, "review_title", "left").select("review_seq", F.coalesce("sentiment", F.lit(0.0)).alias("review_sentiment"))


def embed_concerns(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding of every distinct concern text by the sentence encoder."""
    return embed_texts(jobs.concern_text(spark, folder), "concern_text", Inputs(spark, folder).raw("encoder_pieces"))


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 rows per JSON request with catalog and query texts embedded by the sentence encoder."""
    i = Inputs(spark, folder)
    encoder, index = i.raw("encoder_pieces"), jobs.saved_index(spark, folder)
    sets = index.sets.select("set_key", "n_rows").join(embed_texts(index.sets, "set_key", encoder), "set_key")
    requests = request_ops.ranking_requests(request_ops.normalize_api(i.requests()))
    queries = materialize(embed_texts(requests, "query_text", encoder))
    pools = dense_pools(queries, replace(index, sets=materialize(sets)))
    return retrieval.recommend_rows(requests, index, pools=pools).select(*jobs.RECOMMEND_COLUMNS)
