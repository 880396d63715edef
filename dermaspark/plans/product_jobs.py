"""Jobs that relate products to each other and to other texts.

Like all jobs they take a SparkSession and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.operators.answers import flatten_answers, parse_answers
from dermaspark.operators.catalog import base_catalog
from dermaspark.operators.concerns import tokenize_ingredients
from dermaspark.operators.links import link_names
from dermaspark.operators.repair import suggest_terms
from dermaspark.operators.scores import first_attributes
from dermaspark.operators.similarity import most_similar
from dermaspark.plans.jobs import dead_dictionary_terms, saved_catalog
from dermaspark.sources.tables import Inputs


def product_tokens(rows: DataFrame) -> DataFrame:
    """One row for each different, trimmed ingredient token of a product of ``rows`` (product_id, ingredients)."""
    texts = rows.select("product_id", "ingredients").distinct()
    tokens = texts.join(tokenize_ingredients(texts), "ingredients").select("product_id", F.explode("ingredient_list").alias("token"))
    return tokens.select("product_id", F.trim("token").alias("token")).where("token <> ''").distinct()


def product_ingredients(rows: DataFrame) -> DataFrame:
    """The different, trimmed ingredient tokens of each product of ``rows`` (product_id, ingredients)."""
    return product_tokens(rows).groupBy("product_id").agg(F.array_sort(F.collect_set("token")).alias("items"))


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every catalog product the three others with the most similar ingredients, as substitutes."""
    i = Inputs(spark, folder)
    items = product_ingredients(base_catalog(i.reviews(), i.products()))
    return most_similar(items.withColumnRenamed("product_id", "member")).select(
        F.col("member").alias("product_id"), "rank", F.col("other").alias("similar_product_id"), "shared", "similarity")


def link_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog product that each suggestion of the text model names, or nulls where there is none."""
    items = flatten_answers(parse_answers(Inputs(spark, folder).model_answers())).where("status = 'item'")
    links = link_names(items.select("request_id", "item_no", "product_name", "brand_name"), first_attributes(saved_catalog(spark, folder)))
    return links.select("request_id", "item_no", F.col("product_name").alias("suggested_name"), "product_id", "catalog_name", "similarity", "same_brand")


def dictionary_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """For every dictionary term that tags nothing, the catalog ingredient it most likely means and the products that has."""
    i = Inputs(spark, folder)
    return suggest_terms(dead_dictionary_terms(spark, folder), product_tokens(base_catalog(i.reviews(), i.products())))
