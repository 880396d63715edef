"""Review-level catalog: join reviews to products, fill, filter, and audit.

A catalog row is a review joined with every product row of exactly the same
``product_id`` (a product listed twice fans out). Values the review export
carries (name, price, rating) win unless missing; everything else about the
product comes from the product table. Only skincare rows with all eleven base
columns present are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_COLUMNS = (
    "product_id", "product_name", "brand_name", "ingredients", "price_usd",
    "primary_category", "skin_type", "highlights", "review_title",
    "is_recommended", "rating",
)
DEFAULT_CATEGORY = "skincare"

# Product-side columns used by the catalog (plus any extra product features).
PRODUCT_COLUMNS = ("product_id", "product_name", "brand_name", "ingredients", "price_usd",
                   "primary_category", "highlights", "rating")


def _filled(r: str, p: str) -> list[Column]:
    return [
        F.col(f"{r}.review_seq").alias("review_seq"),
        F.col(f"{r}.product_id").alias("product_id"),
        F.coalesce(F.col(f"{r}.product_name"), F.col(f"{p}.product_name")).alias("product_name"),
        F.col(f"{p}.brand_name").alias("brand_name"),
        F.col(f"{p}.ingredients").alias("ingredients"),
        F.coalesce(F.col(f"{r}.price_usd"), F.col(f"{p}.price_usd")).alias("price_usd"),
        F.col(f"{p}.primary_category").alias("primary_category"),
        F.col(f"{r}.skin_type").alias("skin_type"),
        F.col(f"{p}.highlights").alias("highlights"),
        F.col(f"{r}.review_title").alias("review_title"),
        F.col(f"{r}.is_recommended").alias("is_recommended"),
        F.coalesce(F.col(f"{r}.rating"), F.col(f"{p}.rating")).alias("rating"),
    ]


def in_category(category: str = DEFAULT_CATEGORY) -> Column:
    """Case-insensitive substring test on primary_category; NULL fails."""
    return F.coalesce(F.lower(F.col("primary_category")).contains(category.lower()), F.lit(False))


def complete() -> Column:
    """None of the eleven base columns is NULL (empty strings count as present)."""
    cond = F.lit(True)
    for c in BASE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def joined_reviews(reviews: DataFrame, products: DataFrame, extra: tuple[str, ...] = (),
                   review_extra: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of reviews and products with shared columns filled.

    ``reviews`` and ``products`` must already have NaN turned into NULL.
    ``extra`` names product-side and ``review_extra`` review-side columns
    carried along unchanged.
    """
    r = reviews.select("review_seq", "product_id", "product_name", "price_usd", "skin_type",
                       "review_title", "is_recommended", "rating", *review_extra).alias("r")
    p = products.select(*PRODUCT_COLUMNS, *extra).alias("p")
    joined = r.join(p, F.col("r.product_id") == F.col("p.product_id"), "inner")
    return joined.select(*_filled("r", "p"), *[F.col(f"p.{c}").alias(c) for c in extra],
                         *[F.col(f"r.{c}").alias(c) for c in review_extra])


def base_catalog(reviews: DataFrame, products: DataFrame, category: str = DEFAULT_CATEGORY,
                 extra: tuple[str, ...] = (), review_extra: tuple[str, ...] = ()) -> DataFrame:
    """``review_seq`` plus the eleven base columns, skincare and complete rows only."""
    return joined_reviews(reviews, products, extra, review_extra).where(in_category(category) & complete())


def drop_report(reviews: DataFrame, products: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Rows lost per cleaning stage: no_product, category, incomplete, and kept."""
    r = reviews.select("review_seq", "product_id", "product_name", "price_usd", "skin_type",
                       "review_title", "is_recommended", "rating").alias("r")
    p = products.select(*PRODUCT_COLUMNS).alias("p")
    joined = r.join(p, F.col("r.product_id") == F.col("p.product_id"), "left")
    matched = F.col("p.product_id").isNotNull()
    rows = joined.select(matched.alias("_matched"), *_filled("r", "p"))
    stage = (
        F.when(~F.col("_matched"), "no_product")
        .when(~in_category(category), "category")
        .when(~complete(), "incomplete")
        .otherwise("kept")
    )
    counts = rows.groupBy(stage.alias("stage")).agg(F.count(F.lit(1)).alias("rows"))
    spark = reviews.sparkSession
    stages = spark.createDataFrame([(s, i) for i, s in enumerate(["no_product", "category", "incomplete", "kept"])],
                                   "stage string, stage_order int")
    return (
        F.broadcast(stages).join(counts, "stage", "left")
        .select("stage", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "stage_order")
        .orderBy("stage_order").drop("stage_order")
    )
