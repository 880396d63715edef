"""Per-product aggregates: means, min-max norms, first attributes, profiles.

Every aggregate here is algebraic (sum, count, min/max of a struct), so Spark
combines partial results before the shuffle and a product holding a large
share of all reviews does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import trim_ws
from dermaspark.operators.common import with_one_row

MEANS = (("avg_sentiment", "sentiment_score_norm"),
         ("avg_rating", "rating_norm"),
         ("recommend_ratio", "recommend_norm"))
NORM_COLUMNS = tuple(n for _, n in MEANS)


def product_means(rows: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted means over every catalog row of a product (repeats count), per value of ``within``."""
    return rows.groupBy(*within, "product_id").agg(
        F.avg("review_sentiment").alias("avg_sentiment"),
        F.avg("rating").alias("avg_rating"),
        F.avg("is_recommended").alias("recommend_ratio"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def min_max_norms(means: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Scale each mean to 0..1 across products (of the same ``within``); a constant mean gives 0.

    Means are compared at 12 decimals, as sums over more rows of equal values
    can differ in the last bit.
    """
    bounds = means.groupBy(*within).agg(*[e for m, _ in MEANS for e in (
        F.min(F.round(m, 12)).alias(f"_lo_{m}"), F.max(F.round(m, 12)).alias(f"_hi_{m}"))])
    out = means.join(bounds, list(within)) if within else with_one_row(means, bounds)
    norms = []
    for m, n in MEANS:
        lo, hi = F.col(f"_lo_{m}"), F.col(f"_hi_{m}")
        norms.append(F.when(hi == lo, F.lit(0.0)).otherwise((F.round(m, 12) - lo) / (hi - lo)).alias(n))
    return out.select(*means.columns, *norms)


def product_scores(rows: DataFrame) -> DataFrame:
    """``(product_id, sentiment_score_norm, rating_norm, recommend_norm)``."""
    return min_max_norms(product_means(rows)).select("product_id", *NORM_COLUMNS)


def attach_norms(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join each row to its product's norms.

    The per-product table comes out of an aggregation exchange, so adaptive
    execution knows its real size at run time and broadcasts it when small;
    otherwise the join stays a shuffle join.
    """
    return rows.join(scores.select("product_id", *NORM_COLUMNS), "product_id", "left")


def first_attributes(rows: DataFrame) -> DataFrame:
    """Name, brand and skin type of each product's first row in review order."""
    first = F.min(F.struct("review_seq", "product_name", "brand_name", "skin_type")).alias("_first")
    return rows.groupBy("product_id").agg(first).select(
        "product_id", "_first.product_name", "_first.brand_name", "_first.skin_type")


def product_profiles(catalog: DataFrame) -> DataFrame:
    """One browsing row per product: first attributes, concern tags, means and norms."""
    agg = catalog.groupBy("product_id").agg(
        F.min(F.struct("review_seq", "product_name", "brand_name", "skin_type")).alias("_first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("concerns")))).alias("concerns"),
        F.avg("review_sentiment").alias("avg_sentiment"),
        F.avg("rating").alias("avg_rating"),
        F.avg("is_recommended").alias("recommend_ratio"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    normed = min_max_norms(agg)
    return normed.select(
        "product_id", "_first.product_name", "_first.brand_name", "_first.skin_type", "concerns",
        "avg_sentiment", "avg_rating", "recommend_ratio", "n_rows", *NORM_COLUMNS,
    )


def skin_type_leaders(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best products per skin type and concern, judged by reviewers of that skin type alone.

    The score weighs sentiment 0.3, rating 0.2 and recommendations 0.1, each scaled
    among the products of the skin type. Rows without a skin type do not count.
    """
    rows = catalog.withColumn("skin_type", F.lower(trim_ws(F.col("skin_type")))).where("skin_type <> ''")
    scored = min_max_norms(product_means(rows, ("skin_type",)), ("skin_type",)).select(
        "skin_type", "product_id", F.col("n_rows").alias("reviews"),
        (0.3 * F.col("sentiment_score_norm") + 0.2 * F.col("rating_norm") + 0.1 * F.col("recommend_norm")).alias("score"))
    concerns = rows.select("skin_type", "product_id", F.explode("concerns").alias("concern")).distinct()
    best = Window.partitionBy("skin_type", "concern").orderBy(F.round("score", 9).desc(), "product_id")
    return (concerns.join(scored, ["skin_type", "product_id"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("skin_type", "concern", "rank", "product_id", "score", "reviews"))
