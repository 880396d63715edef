"""Ingredient search over the catalog.

A catalog row matches a term when the lowercased term is a plain substring of
one of its ingredient tokens; results come in catalog order. Many terms are
answered at once by matching terms to distinct tokens with the substring
equi-join, then taking the first rows of each matching ingredient text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import cleaned_term
from dermaspark.operators.common import CATALOG_ORDER, catalog_order_cols
from dermaspark.operators.matching import contained_pairs

SEARCH_COLUMNS = ("product_name", "brand_name", "skin_type", "concerns", "ingredients", "price_usd")
DEFAULT_K = 3


def ingredient_search(catalog: DataFrame, term: str, k: int = DEFAULT_K) -> DataFrame:
    """The first ``k`` rows, in catalog order, with a token containing ``term``."""
    t = F.lit(term.lower())
    matched = catalog.where(F.exists("ingredient_list", lambda x: x.contains(t)))
    top = matched.select("review_seq", *SEARCH_COLUMNS).orderBy(*catalog_order_cols()).limit(k)
    w = Window.orderBy(*catalog_order_cols())  # over at most k rows
    return top.select(F.row_number().over(w).alias("rank"), "review_seq", *SEARCH_COLUMNS)


@dataclass(frozen=True)
class SearchIndex:
    """What term search reads from a catalog, all sized by distinct ingredient texts.

    ``text_tokens``: distinct (ingredients, token); ``text_heads``: the first
    ``k`` catalog rows of each ingredient text; ``text_products``:
    (ingredients, product_id, rows). Published once per catalog version, it
    lets search jobs avoid scanning the catalog.
    """

    text_tokens: DataFrame
    text_heads: DataFrame
    text_products: DataFrame
    k: int

    def tables(self) -> dict[str, DataFrame]:
        return {"text_tokens": self.text_tokens, "text_heads": self.text_heads, "text_products": self.text_products}


def search_index_of(catalog: DataFrame, k: int = DEFAULT_K) -> SearchIndex:
    """The search index of a catalog, as lazy DataFrames."""
    texts = catalog.select("ingredients", "ingredient_list").distinct()
    tokens = texts.select("ingredients", F.explode("ingredient_list").alias("token")).distinct()
    per_text = Window.partitionBy("ingredients").orderBy(*catalog_order_cols())
    heads = (
        catalog.select("review_seq", *SEARCH_COLUMNS)
        .withColumn("_n", F.row_number().over(per_text)).where(F.col("_n") <= k).drop("_n")
    )
    products = catalog.groupBy("ingredients", "product_id").agg(F.count(F.lit(1)).alias("rows"))
    return SearchIndex(tokens, heads, products, k)


def _index(source: DataFrame | SearchIndex, k: int = DEFAULT_K) -> SearchIndex:
    return source if isinstance(source, SearchIndex) else search_index_of(source, k)


def term_texts(catalog: DataFrame | SearchIndex, terms: DataFrame) -> DataFrame:
    """Distinct ``(term, ingredients)``: the ingredient texts with a token containing the term."""
    tokens = _index(catalog).text_tokens
    pairs = contained_pairs(tokens.select("token").distinct(), "token", terms, "term")
    return pairs.join(tokens, "token").select("term", "ingredients").distinct()


def search_terms(catalog: DataFrame | SearchIndex, terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """First ``k`` matching rows per distinct term: ``(term, rank, review_seq, *SEARCH_COLUMNS)``.

    Only the first ``k`` rows of each ingredient text can be among a term's
    first ``k``, so each text contributes at most ``k`` candidates.
    """
    index = _index(catalog, k)
    if index.k < k:
        raise ValueError(f"search index built for k={index.k}, asked for {k}")
    matches = term_texts(index, terms.select("term").distinct()).join(index.text_heads, "ingredients")
    per_term = Window.partitionBy("term").orderBy(*catalog_order_cols())
    return (
        matches.withColumn("rank", F.row_number().over(per_term)).where(F.col("rank") <= k)
        .select("term", "rank", "review_seq", *SEARCH_COLUMNS)
    )


def multi_ingredient_search(catalog: DataFrame | SearchIndex, request_terms: DataFrame,
                            k: int = DEFAULT_K) -> DataFrame:
    """Per (request_id, term): its search rows; a term with no match gives one
    row with NULL rank and fields. ``request_terms`` holds (request_id, term)."""
    rt = request_terms.select("request_id", "term").distinct()
    found = search_terms(catalog, rt, k)
    return rt.join(found, "term", "left").select("request_id", "term", "rank", "review_seq", *SEARCH_COLUMNS)


def find_products(catalog: DataFrame, terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Up to ``k`` different products per term of ``terms``, and how many match in all.

    Terms are cleaned like ingredient tokens, so punctuation does not matter. A
    product is shown by its first matching row in catalog order; a term without a
    match gives one row with ``products`` 0. Texts are joined by their hash, and
    the shown columns only join the ``k`` rows that are kept.
    """
    text = F.md5("ingredients").alias("_text")
    tokens = catalog.select(text, "ingredient_list").distinct().select(
        "_text", F.explode("ingredient_list").alias("token")).distinct()
    firsts = catalog.groupBy("product_id", text).agg(
        F.min(F.struct(*CATALOG_ORDER, "skin_type", "concerns", "ingredients")).alias("_row"))
    asked = terms.select("term").distinct().withColumn("_cleaned", cleaned_term(F.col("term")))

    texts = (contained_pairs(tokens, "token", asked, "_cleaned").join(tokens, "token")
             .select("_cleaned", "_text").distinct())
    order = F.struct(*[F.col(f"_row.{c}") for c in CATALOG_ORDER], "_text").alias("_first")
    found = (texts.join(firsts.select("product_id", "_text", order), "_text")
             .groupBy("_cleaned", "product_id").agg(F.min("_first").alias("_first")))
    counts = found.groupBy("_cleaned").agg(F.count(F.lit(1)).alias("products"))
    ranked = Window.partitionBy("_cleaned").orderBy("_first", "product_id")
    top = (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
           .select("_cleaned", "rank", "product_id", F.col("_first._text").alias("_text"))
           .join(firsts, ["product_id", "_text"]))
    return asked.join(counts, "_cleaned", "left").join(top, "_cleaned", "left").select(
        "term", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "rank", "product_id",
        "_row.review_seq", *[f"_row.{c}" for c in SEARCH_COLUMNS])


def term_demand(catalog: DataFrame | SearchIndex, asked: DataFrame) -> DataFrame:
    """Per term: requests asking for it and catalog rows/products that satisfy it.

    ``asked`` holds (channel, request_id, term).
    """
    index = _index(catalog)
    demand = asked.select("channel", "request_id", "term").distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"))
    tt = term_texts(index, demand.select("term"))
    per_text = tt.join(index.text_products, "ingredients")
    rows = per_text.groupBy("term").agg(F.sum("rows").alias("catalog_rows"))
    prods = per_text.groupBy("term").agg(F.countDistinct("product_id").alias("products"))
    return (
        demand.join(rows, "term", "left").join(prods, "term", "left")
        .select("term", "requests",
                F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows"),
                F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
    )
