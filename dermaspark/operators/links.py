"""Link product names from free text to the products of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermaspark.functions.text import trim_ws
from dermaspark.operators.similarity import similar_sets

MIN_SIMILARITY = 0.5


def name_words(name: Column) -> Column:
    """The different words of a name, in order: runs of letters and digits in lower case."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` with a normalised ``brand`` and the ``words`` of the name, joined into a key; null where there are none."""
    words = F.array_join(name_words(F.col("product_name")), " ")
    return rows.withColumns({"brand": F.lower(trim_ws(F.col("brand_name"))), "words": F.when(words != "", words)})


def _word_sets(named: DataFrame) -> DataFrame:
    return named.where("words IS NOT NULL").select(F.col("words").alias("set_id")).distinct().withColumn("items", F.split("set_id", " "))


def link_names(items: DataFrame, products: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``items`` with the product that each one's ``product_name`` most likely means.

    Names are compared by their words; the most similar product counts, of equals one of
    the same brand, then the smallest ``product_id``. Adds ``product_id``,
    ``catalog_name``, ``similarity`` and ``same_brand``, all null without a similar name.
    Each different name and brand is linked once, and each set of words that products
    share stands for them, so a name that many products have costs no more.
    """
    items, products = _named(items), _named(products)
    pairs = similar_sets(_word_sets(items), _word_sets(products), min_similarity)
    product = F.min(F.struct("product_id", F.col("product_name").alias("catalog_name"), F.col("brand").alias("catalog_brand"))).alias("product")
    by_words = products.groupBy(F.col("words").alias("right_id")).agg(product)
    by_brand = products.where("brand IS NOT NULL").groupBy(F.col("words").alias("right_id"), "brand").agg(product)

    wanted = items.where("words IS NOT NULL").select("words", "brand").distinct()
    near = wanted.join(pairs, F.col("words") == F.col("left_id")).select("words", "brand", "right_id", "similarity")
    found = near.join(by_words, "right_id").unionByName(near.join(by_brand, ["right_id", "brand"]))
    same = F.coalesce(F.col("brand") == F.col("product.catalog_brand"), F.lit(False))
    best = found.groupBy("words", "brand").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), (~same).alias("other_brand"), "product")).alias("best"))
    links = best.select(
        F.col("words").alias("_words"), F.col("brand").alias("_brand"), F.col("best.product.product_id").alias("product_id"),
        F.col("best.product.catalog_name").alias("catalog_name"), (-F.col("best.distance")).alias("similarity"), (~F.col("best.other_brand")).alias("same_brand"))
    return items.join(links, (F.col("words") == F.col("_words")) & F.col("brand").eqNullSafe(F.col("_brand")), "left").drop("words", "brand", "_words", "_brand")
