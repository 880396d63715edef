"""Ingredient tokens, concern tags and concern embeddings.

All of these depend only on the raw ingredient text, so they are computed once
per distinct text (a product-sized set) and joined to wider tables afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.functions.text import cleaned_term, ingredient_tokens, python_repr_list
from dermaspark.operators.matching import contained_pairs

UNKNOWN = "unknown"


def tokenize_ingredients(texts: DataFrame, col: str = "ingredients") -> DataFrame:
    """``(ingredients, ingredient_list)`` per distinct non-null ingredient text."""
    return (
        texts.select(col).where(F.col(col).isNotNull()).distinct()
        .select(col, ingredient_tokens(F.col(col)).alias("ingredient_list"))
    )


def token_concerns(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct ``(token, concern)``: some dictionary term of the concern occurs in the token."""
    pairs = contained_pairs(tokens, "token", dictionary, "term")
    return pairs.join(dictionary, "term").select("token", "concern").distinct()


def tag_concerns(token_lists: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(ingredients, ingredient_list, concerns)`` from tokenised texts.

    ``concerns`` is the sorted, distinct list of concerns with a term inside any
    token, or ``['unknown']`` when none matches.
    """
    exploded = token_lists.select("ingredients", F.explode("ingredient_list").alias("token"))
    distinct_tokens = exploded.select("token").distinct()
    tc = token_concerns(distinct_tokens, dictionary)
    tagged = (
        exploded.join(tc, "token")
        .groupBy("ingredients")
        .agg(F.array_sort(F.collect_set("concern")).alias("_tags"))
    )
    return (
        token_lists.join(tagged, "ingredients", "left")
        .select(
            "ingredients",
            "ingredient_list",
            F.coalesce(F.col("_tags"), F.array(F.lit(UNKNOWN))).alias("concerns"),
        )
    )


def concern_text(concerns):
    """Text that is embedded for a concern set: the Python-style list rendering."""
    return python_repr_list(concerns)


def retag_concerns(token_lists: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(ingredients, concerns, gained)`` with terms matched both as they stand and cleaned.

    Tokens keep no punctuation, so a dictionary term with any can only match once it
    is cleaned in the same way. ``gained`` lists the concerns found only so.
    """
    cleaned = dictionary.select(cleaned_term(F.col("term")).alias("term"), "concern")
    both = dictionary.select("term", "concern").unionByName(cleaned).where("term <> ''").distinct()
    before = tag_concerns(token_lists, dictionary).select("ingredients", F.col("concerns").alias("_before"))
    gained = F.array_remove(F.array_except("concerns", "_before"), UNKNOWN)
    return tag_concerns(token_lists, both).join(before, "ingredients").select(
        "ingredients", "concerns", gained.alias("gained"))


def dead_terms(token_lists: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary terms inside no token at all; ``has_punctuation`` marks terms
    that can never match because tokens keep only a-z, 0-9 and space."""
    tokens = token_lists.select(F.explode("ingredient_list").alias("token")).distinct()
    live = contained_pairs(tokens, "token", dictionary, "term").select("term").distinct()
    return dictionary.join(live, "term", "left_anti").select(
        "term", "concern", F.col("term").rlike("[^a-z0-9 ]").alias("has_punctuation"))


def coverage(catalog: DataFrame) -> DataFrame:
    """Per concern: distinct products and catalog rows it tags."""
    return (
        catalog.select("product_id", F.explode(F.array_distinct("concerns")).alias("concern"))
        .groupBy("concern")
        .agg(F.countDistinct("product_id").alias("products"), F.count(F.lit(1)).alias("catalog_rows"))
    )
