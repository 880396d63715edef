"""Streaming jobs over arriving input files.

* Review ingest and answer parsing are stateless (apart from de-duplication)
  and write through Spark's file sink, whose commit log makes output
  exactly-once across restarts.
* Product scores and request answering need batch-only operators (windows,
  joins to the saved catalog, global min/max), so they run per micro-batch in
  ``foreachBatch`` and publish each batch's output under a marker named by the
  batch id; a replayed batch is skipped, an unpublished attempt stays unseen.
  Product scores fold each batch into running per-product totals, so a batch
  reads only the previous totals, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.operators import answers as answer_ops
from dermaspark.operators import catalog as catalog_ops
from dermaspark.operators import requests as request_ops
from dermaspark.operators import retrieval
from dermaspark.operators.scores import min_max_norms, NORM_COLUMNS
from dermaspark.operators.sentiment import attach_sentiment
from dermaspark.sources import schemas, storage
from dermaspark.sources.tables import Inputs, nan_to_null
from dermaspark.streaming.common import run_until_caught_up, stream_location, stream_table

RECOMMEND_COLUMNS = ("request_id", "rank", "review_seq", "product_id", "product_name", "brand_name",
                     "concerns", "ingredient_list", "sim_score", "total_score", "used_fallback")


def _union_published(spark: SparkSession, location: str, schema: str) -> DataFrame:
    paths = [p for p, _ in storage.published(spark, location)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def streaming_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review table kept current from arriving export files (exactly once)."""
    loc = stream_location(spark, folder, "review_ingest")
    typed = nan_to_null(stream_table(spark, folder, "reviews"), schemas.NAN_COLUMNS["reviews"])
    run_until_caught_up(typed.writeStream.format("parquet").outputMode("append"), f"{loc}/checkpoint",
                        f"{loc}/table")
    return spark.read.schema(schemas.REVIEWS).parquet(f"{loc}/table")


def streaming_parse_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed or flagged model answers, one row per request across all batches."""
    loc = stream_location(spark, folder, "parse_answers")
    # One stateful de-duplication on the key; re-delivered copies are dropped.
    answers = stream_table(spark, folder, "model_answers").dropDuplicates(["request_id"])
    parsed = answer_ops.parsed_columns(answers)
    run_until_caught_up(parsed.writeStream.format("parquet").outputMode("append"), f"{loc}/checkpoint",
                        f"{loc}/table")
    return spark.read.schema(parsed.schema).parquet(f"{loc}/table")


TOTALS_SCHEMA = ("product_id string, sum_sentiment double, sum_rating double, sum_recommend double, "
                 "n_rows bigint")


def streaming_product_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Product norms kept current as reviews arrive; products and lexicon are static.

    Each micro-batch folds its per-product partial sums into the running
    totals (one row per product) and publishes the new totals together with
    the current means and min-max norms, under a marker named by the batch id.
    A batch therefore reads only the previous totals, never the whole history,
    and a replayed batch is skipped.
    """
    inputs = Inputs(spark, folder)
    loc = stream_location(spark, folder, "product_scores")
    products = inputs.products()
    lexicon = inputs.lexicon()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if not storage.batch_output(spark, f"{loc}/totals", batch_id):
            typed = nan_to_null(batch, schemas.NAN_COLUMNS["reviews"])
            rows = attach_sentiment(catalog_ops.base_catalog(typed, products), lexicon)
            partial = rows.groupBy("product_id").agg(
                F.sum("review_sentiment").alias("sum_sentiment"), F.sum("rating").alias("sum_rating"),
                F.sum("is_recommended").alias("sum_recommend"), F.count(F.lit(1)).alias("n_rows"))
            earlier = storage.latest(spark, f"{loc}/totals")
            if earlier:
                partial = spark.read.schema(TOTALS_SCHEMA).parquet(earlier[0]).unionByName(partial)
            totals = partial.groupBy("product_id").agg(
                *[F.sum(c).alias(c) for c in ("sum_sentiment", "sum_rating", "sum_recommend", "n_rows")])
            storage.publish_batch(spark, totals, f"{loc}/totals", batch_id)
        if not storage.batch_output(spark, f"{loc}/scores", batch_id):
            mine = storage.batch_output(spark, f"{loc}/totals", batch_id)
            storage.publish_batch(spark, current_scores(spark.read.schema(TOTALS_SCHEMA).parquet(mine)),
                                  f"{loc}/scores", batch_id)

    run_until_caught_up(stream_table(spark, folder, "reviews").writeStream.foreachBatch(per_batch),
                        f"{loc}/checkpoint")
    done = storage.latest(spark, f"{loc}/totals")
    if not done:
        return spark.createDataFrame([], "product_id string, sentiment_score_norm double, rating_norm double, "
                                         "recommend_norm double")
    return current_scores(spark.read.schema(TOTALS_SCHEMA).parquet(done[0]))


def current_scores(totals: DataFrame) -> DataFrame:
    """Norms from running per-product totals."""
    means = totals.select("product_id", (F.col("sum_sentiment") / F.col("n_rows")).alias("avg_sentiment"),
                          (F.col("sum_rating") / F.col("n_rows")).alias("avg_rating"),
                          (F.col("sum_recommend") / F.col("n_rows")).alias("recommend_ratio"), "n_rows")
    return min_max_norms(means).select("product_id", *NORM_COLUMNS)


RECOMMEND_SCHEMA = ("request_id bigint, rank int, review_seq bigint, product_id string, product_name string, "
                    "brand_name string, concerns array<string>, ingredient_list array<string>, sim_score double, "
                    "total_score double, used_fallback boolean")


def streaming_recommend(spark: SparkSession, folder: str, catalog=None) -> DataFrame:
    """Answer JSON requests as they arrive against the saved catalog; each request once.

    ``catalog`` is the catalog or its retrieval index; by default the saved
    index of the catalog built from ``folder``.
    """
    if catalog is None:
        from dermaspark.plans.jobs import saved_index
        catalog = saved_index(spark, folder)
    loc = stream_location(spark, folder, "recommend")
    requests = stream_table(spark, folder, "requests").dropDuplicates(["request_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # ranking reads it more than once, and de-duplication should run once
        try:
            reqs = request_ops.ranking_requests(request_ops.normalize_api(batch))
            rows = retrieval.recommend_rows(reqs, catalog).select(*RECOMMEND_COLUMNS)
            storage.publish_batch(spark, rows, f"{loc}/answers", batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(requests.writeStream.foreachBatch(per_batch), f"{loc}/checkpoint")
    return _union_published(spark, f"{loc}/answers", RECOMMEND_SCHEMA)
