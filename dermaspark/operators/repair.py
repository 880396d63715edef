"""Find what misspelt or wrongly written dictionary terms most likely mean.

Texts within a few edits of each other are found through an index of pieces. A text cut
into one piece more than there may be edits has a piece that no edit touches, so it
stands in the other text too, moved by at most as many places as there are edits. Only
texts that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import cleaned_term
from dermaspark.operators.common import materialize
from dermaspark.operators.matching import contained_pairs

MAX_EDITS = 2


def near_texts(terms: DataFrame, tokens: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """All pairs of a ``term`` and a ``token`` that at most ``max_edits`` edits tell apart.

    An edit inserts, deletes or replaces one character. Empty and null texts are near to
    nothing. Returns ``term``, ``token`` and ``edits``.
    """
    parts = max_edits + 1

    def start(part: Column) -> Column:
        return F.floor(F.col("size") * part / parts).cast("int")

    def around(middle: Column) -> Column:
        return F.explode(F.sequence(middle - max_edits, middle + max_edits))

    part, shift = F.col("part"), F.col("shift")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    width = start(part + 1) - start(part)
    pieces = (
        terms.where("term <> ''").select("term", F.length("term").alias("size")).distinct()
        .withColumn("part", every_part)
        .select("term", "size", "part", F.substr("term", start(part) + 1, width).alias("piece"))
    )
    places = (
        tokens.where("token <> ''").select("token").distinct()
        .withColumn("size", around(F.length("token"))).where("size > 0")
        .withColumn("part", every_part).withColumn("shift", around(F.lit(0)))
        .where((start(part) + shift >= 0) & (start(part) + shift + width <= F.length("token")))
        .select("token", "size", "part", F.substr("token", start(part) + shift + 1, width).alias("piece"))
    )
    pairs = pieces.join(places, ["size", "part", "piece"]).select("term", "token").distinct()
    return pairs.withColumn("edits", F.levenshtein("term", "token", max_edits)).where("edits >= 0")


def suggest_terms(dead: DataFrame, product_tokens: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The ingredient that each term of ``dead`` (term, concern) most likely means.

    ``product_tokens`` has the different ingredient tokens of each product (product_id,
    token). A term that occurs in a token once it is cleaned like one is its own
    suggestion, with no edits. Otherwise the token with the fewest edits counts, of
    equals the one that reaches the most products, then the first in order.
    ``products`` counts the products with a token that contains the suggestion. Without
    any, ``suggestion`` and ``edits`` are null and ``products`` is 0.
    """
    dead = materialize(dead.select("term", "concern", cleaned_term(F.col("term")).alias("cleaned")))
    product_tokens = materialize(product_tokens)
    wanted = dead.select(F.col("cleaned").alias("term")).where("term <> ''").distinct()
    tokens = product_tokens.select("token").distinct()

    present = contained_pairs(tokens, "token", wanted, "term").select("term").distinct()
    fewest = F.rank().over(Window.partitionBy("term").orderBy("edits"))
    near = near_texts(wanted.join(present, "term", "left_anti"), tokens, max_edits).withColumn("place", fewest).where("place = 1")
    options = materialize(
        present.select("term", F.col("term").alias("suggestion"), F.lit(0).alias("edits"))
        .unionByName(near.select("term", F.col("token").alias("suggestion"), "edits")))

    reached = (
        contained_pairs(tokens, "token", options.select("suggestion"), "suggestion").join(product_tokens, "token")
        .groupBy("suggestion").agg(F.countDistinct("product_id").alias("products"))
    )
    order = F.struct("edits", (-F.col("products")).alias("missed"), "suggestion")
    best = options.join(reached, "suggestion").groupBy(F.col("term").alias("cleaned")).agg(F.min(order).alias("best"))
    return dead.join(best, "cleaned", "left").select(
        "term", "concern", "best.suggestion", "best.edits", F.coalesce(-F.col("best.missed"), F.lit(0)).cast("bigint").alias("products"))
