"""Exact similarity retrieval and weighted re-ranking for whole request tables.

Scoring every request against every catalog row is requests x reviews. The
catalog embedding of a row depends only on its concern set, so:

1. Catalog rows are grouped into concern sets; each set keeps only its first
   ``pool`` rows in catalog order (no other row of the set can enter a pool).
2. Queries are scored against sets in blocks. A set is kept only if its cosine
   is not 0 and strictly better sets hold fewer than ``pool`` rows (ties all
   stay), so the table of all pairs is never written.
3. A kept set offers only its first ``pool - rows in better sets`` rows to the
   final ranking. Rows are ranked by their place in the heads (set and rank in
   it); names, ingredients and the like are attached to what is left.
4. When the positive sets hold fewer than ``pool`` rows, the rest of the pool
   has cosine 0 and comes first in catalog order; those rows always lie within
   the first ``2 x pool`` catalog rows, a fixed-size table.

The result equals scoring every row and sorting by (sim desc, catalog order).
All work is per distinct query text and per concern set; requests join the
finished pools by query text. The number of tasks grows with the texts, so that
each ranks the candidates of about ``BLOCK`` texts. The per-set tables of steps 1 and 4 form a
``RetrievalIndex`` that is published once per catalog version, so ranking
never rescans the catalog.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.hashing import DEFAULT_DIM, dense_embedding, sparse_entries
from dermaspark.functions.text import contains_any, python_repr_list
from dermaspark.operators.blocks import block_count, dense_vectors, scored_sets
from dermaspark.operators.common import CATALOG_ORDER, catalog_order_cols, materialize

POOL_SIZE = 100
TOP_K = 3
# Weights of similarity, sentiment norm, rating norm and recommend norm.
WEIGHTS = (0.4, 0.3, 0.2, 0.1)

ROW_FIELDS = ("review_seq", "product_id", "product_name", "brand_name", "price_usd", "skin_type",
              "ingredients", "concerns", "ingredient_list",
              "sentiment_score_norm", "rating_norm", "recommend_norm")
SCORE_FIELDS = ROW_FIELDS[-3:]


def with_set_key(catalog: DataFrame) -> DataFrame:
    """Add ``set_key``: the concern set rendered as text, the key of a catalog vector."""
    return catalog.withColumn("set_key", F.coalesce(python_repr_list(F.col("concerns")), F.lit("")))


def set_vectors(catalog: DataFrame, encode: Callable[[Column], Column] = dense_embedding) -> DataFrame:
    """``(set_key, n_rows, embedding)`` per distinct concern set of the catalog.

    ``encode`` runs once per set, so no embedding of the catalog's rows is read.
    """
    sets = with_set_key(catalog).groupBy("set_key").agg(F.count(F.lit(1)).alias("n_rows"))
    return sets.withColumn("embedding", encode(F.col("set_key")))


def set_heads(catalog: DataFrame, pool: int = POOL_SIZE) -> DataFrame:
    """The first ``pool`` rows of each concern set in catalog order.

    Review numbers alone tell which rows can be among them, so whole rows are sorted
    only for these. The row_number filter is planned as a group limit applied before the
    shuffle, so a set holding most of the catalog ships only ``pool`` rows per partition.
    """
    rows = with_set_key(catalog).select("set_key", *ROW_FIELDS)
    numbers = Window.partitionBy("set_key").orderBy("review_seq")
    last = (
        rows.select("set_key", "review_seq").withColumn("_n", F.row_number().over(numbers))
        .where(F.col("_n") <= pool).groupBy("set_key").agg(F.max("review_seq").alias("_last"))
    )
    w = Window.partitionBy("set_key").orderBy(*catalog_order_cols())
    # One number per concern set.
    return (
        rows.join(F.broadcast(last), "set_key")
        .where(F.col("review_seq").isNull() | (F.col("review_seq") <= F.col("_last"))).drop("_last")
        .withColumn("set_rank", F.row_number().over(w)).where(F.col("set_rank") <= pool)
    )


@dataclass(frozen=True)
class RetrievalIndex:
    """Everything exact retrieval reads from a catalog, bounded by sets x pool rows.

    ``sets``: (set_key, n_rows, embedding) per concern set; ``heads``: the first
    ``pool`` rows of each set; ``first_rows``: the first ``2 x pool`` rows of the
    catalog. Built once per catalog version, it lets ranking avoid scanning
    the whole catalog.
    """

    sets: DataFrame
    heads: DataFrame
    first_rows: DataFrame
    pool: int

    def tables(self) -> dict[str, DataFrame]:
        return {"sets": self.sets, "heads": self.heads, "first_rows": self.first_rows}


def index_of(catalog: DataFrame, pool: int = POOL_SIZE,
             encode: Callable[[Column], Column] = dense_embedding) -> RetrievalIndex:
    """The retrieval index of a catalog, as lazy DataFrames."""
    first_rows = with_set_key(catalog).select("set_key", *ROW_FIELDS).orderBy(*catalog_order_cols()).limit(2 * pool)
    return RetrievalIndex(set_vectors(catalog, encode), set_heads(catalog, pool), first_rows, pool)


def computed(index: RetrievalIndex) -> RetrievalIndex:
    """The index with its tables computed once, so that a place in the heads always means the same row."""
    return replace(index, **{name: materialize(table) for name, table in index.tables().items()})


def cosine_pairs(query_entries: DataFrame, texts: int, sets: DataFrame, pool: int, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(query_text, set_key, sim, n_rows)`` for every pair with a positive cosine that can reach the pool.

    ``query_entries`` is a sparse ``(query_text, bucket, weight)`` table of about ``texts``
    texts; the cosine is computed in double as dot / (|q| * |s|).
    """
    return scored_sets(dense_vectors(query_entries, dim), texts, sets, pool, above=0.0)


def exact_pools(queries: DataFrame, catalog: DataFrame | RetrievalIndex, pool: int = POOL_SIZE,
                dim: int = DEFAULT_DIM, query_entries: DataFrame | None = None) -> DataFrame:
    """Top ``pool`` catalog rows per distinct ``query_text`` by (sim desc, catalog order).

    ``catalog`` is the catalog or its retrieval index (built for a pool at
    least as large). ``query_entries`` gives sparse query vectors; by default
    the query text is encoded with the hashed encoder of ``dim`` buckets.
    Returns ``(query_text, pool_rank, sim_score, set_key, set_rank, *ROW_FIELDS)``.
    """
    index = catalog if isinstance(catalog, RetrievalIndex) else computed(index_of(catalog, pool))
    if index.pool < pool:
        raise ValueError(f"index built for pool {index.pool}, asked for {pool}")
    texts = queries.select("query_text").distinct()
    count = texts.count()
    if query_entries is None:
        query_entries = sparse_entries(texts.repartition(block_count(count), "query_text"), "query_text", "query_text", dim)
    # Read by three branches below (kept sets, pool totals, zero-score fill):
    # computed once, a few sets per query.
    pairs = materialize(cosine_pairs(query_entries, count, index.sets, pool, dim))
    positive = candidate_rows(pairs, index, pool, count)

    totals = pairs.groupBy("query_text").agg(F.sum("n_rows").alias("_positive_rows"))
    needy = (
        texts.join(totals, "query_text", "left")
        .where(F.coalesce(F.col("_positive_rows"), F.lit(0)) < pool)
        .select("query_text")
    )
    # At most 2 x pool rows: a proven bound, safe to broadcast.
    in_set = Window.partitionBy("set_key").orderBy(*catalog_order_cols())
    first_rows = (index.first_rows.select("set_key", *CATALOG_ORDER).orderBy(*catalog_order_cols()).limit(2 * pool)
                  .withColumn("set_rank", F.row_number().over(in_set)))
    # A query short of rows has kept all its sets with a positive cosine.
    zero = (
        needy.crossJoin(F.broadcast(first_rows))
        .join(pairs.select("query_text", "set_key"), ["query_text", "set_key"], "left_anti")
        .withColumn("sim", F.lit(0.0))
    )

    return rank_pool(positive.unionByName(zero), index, pool, count)


def similarity_order() -> Column:
    """``sim`` without its last bits, in which equal cosines can differ."""
    return F.round("sim", 12)


def candidate_rows(sized: DataFrame, index: RetrievalIndex, pool: int, texts: int) -> DataFrame:
    """Rows of scored sets that can still enter each query's pool.

    ``sized`` holds ``(query_text, set_key, sim, n_rows)`` of about ``texts`` texts. A set is kept only
    if strictly better sets hold fewer than ``pool`` rows (tied sets all stay),
    and it contributes only its first ``pool - rows in better sets`` rows, of which
    the result has the place in the heads and the catalog order.
    """
    by_sim = Window.partitionBy("query_text").orderBy(F.col("_order").desc()).rangeBetween(Window.unboundedPreceding, 0)
    ties = Window.partitionBy("query_text", "_order")
    kept = (
        sized.repartition(block_count(texts), "query_text").withColumn("_order", similarity_order())
        .withColumn("_better", F.sum("n_rows").over(by_sim) - F.sum("n_rows").over(ties))
        .where(F.col("_better") < pool)
        .select("query_text", "set_key", "sim", "_better")
    )
    return (
        kept.join(index.heads.select("set_key", "set_rank", *CATALOG_ORDER), "set_key")
        .where(F.col("set_rank") <= F.lit(pool) - F.col("_better"))
        .drop("_better")
    )


def with_row_fields(places: DataFrame, index: RetrievalIndex, *fields: str) -> DataFrame:
    """``places`` (set_key, set_rank) with these fields of the catalog rows that stand there."""
    return places.join(index.heads.select("set_key", "set_rank", *fields), ["set_key", "set_rank"])


def rank_pool(cands: DataFrame, index: RetrievalIndex, pool: int, texts: int) -> DataFrame:
    """Number candidates of about ``texts`` queries by (sim desc, catalog order) and keep ``pool`` per query."""
    w = Window.partitionBy("query_text").orderBy(similarity_order().desc(), *catalog_order_cols())
    ranked = (
        cands.repartition(block_count(texts), "query_text")
        .withColumn("pool_rank", F.row_number().over(w))
        .where(F.col("pool_rank") <= pool)
        .select("query_text", "pool_rank", F.col("sim").alias("sim_score"), "set_key", "set_rank")
    )
    return with_row_fields(ranked, index, *ROW_FIELDS).select(
        "query_text", "pool_rank", "sim_score", "set_key", "set_rank", *ROW_FIELDS)


def total_score():
    """Weighted score: similarity, sentiment norm, rating norm and recommend norm."""
    w_sim, w_sent, w_rate, w_rec = WEIGHTS
    return (F.lit(w_sim) * F.col("sim_score") + F.lit(w_sent) * F.col("sentiment_score_norm")
            + F.lit(w_rate) * F.col("rating_norm") + F.lit(w_rec) * F.col("recommend_norm"))


def filter_pool(pools: DataFrame, combos: DataFrame) -> DataFrame:
    """Pool rows of each (query_text, terms) combination with ingredient match flags.

    Adds ``matched`` (some term inside some token), ``any_match`` and
    ``used_fallback`` (terms exist and nothing matched). Of the row's fields only
    those that ranking reads stay; ``with_row_fields`` gives the others.
    """
    has_terms = F.size("terms") > 0
    matched = F.when(has_terms, contains_any(F.col("ingredient_list"), F.col("terms"))).otherwise(F.lit(True))
    w = Window.partitionBy("query_text", "terms_key")
    flagged = combos.join(pools, "query_text").select(
        "query_text", "terms_key", "pool_rank", "sim_score", "set_key", "set_rank", *SCORE_FIELDS,
        has_terms.alias("_has_terms"), matched.alias("matched"))
    return (
        flagged.repartition(block_count(combos.count()), "query_text", "terms_key")
        .withColumn("any_match", F.max("matched").over(w))
        .withColumn("used_fallback", F.col("_has_terms") & ~F.col("any_match")).drop("_has_terms")
    )


def rerank(flagged: DataFrame, top_k: int = TOP_K, strict: bool = False) -> DataFrame:
    """Keep matching rows (or, without strict, the whole pool when none match),
    drop unscored rows, and rank by total score with ties in pool order."""
    keep = F.col("matched") | (F.col("used_fallback") & F.lit(not strict))
    scored = (
        flagged.where(keep & F.col("sentiment_score_norm").isNotNull() & F.col("rating_norm").isNotNull())
        .withColumn("total_score", total_score())
    )
    w = Window.partitionBy("query_text", "terms_key").orderBy(F.col("total_score").desc_nulls_last(), "pool_rank")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_k)


def combos_of(requests: DataFrame) -> DataFrame:
    """Distinct (query_text, terms) combinations; equal combinations rank alike."""
    if "terms_key" not in requests.columns:
        requests = requests.withColumn("terms_key", F.to_json("terms"))
    return requests.select("query_text", "terms", "terms_key").distinct()


def recommend_rows(requests: DataFrame, catalog: DataFrame | RetrievalIndex, pool: int = POOL_SIZE, top_k: int = TOP_K,
                   strict: bool = False, pools: DataFrame | None = None) -> DataFrame:
    """Ranked rows per request: ``request_id, rank`` plus the row's fields,
    ``sim_score``, ``total_score``, ``used_fallback`` and ``pool_rank``.

    Ranking runs once per distinct (query_text, terms) combination; every
    branch of the plan reads the same de-duplicated combination table, so its
    shuffle is computed once and reused.
    """
    reqs = requests.withColumn("terms_key", F.to_json("terms"))
    combos = materialize(combos_of(reqs))
    index = catalog if isinstance(catalog, RetrievalIndex) else computed(index_of(catalog, pool))
    if pools is None:
        pools = exact_pools(combos, index, pool)
    ranked = rerank(filter_pool(pools, combos), top_k, strict)
    fields = [c for c in ROW_FIELDS if c not in SCORE_FIELDS]
    rows = with_row_fields(ranked, index, *fields).drop("set_key", "set_rank")
    return reqs.select("request_id", "query_text", "terms_key").join(rows, ["query_text", "terms_key"])


def request_pools(requests: DataFrame, catalog: DataFrame | RetrievalIndex, pool: int = POOL_SIZE) -> DataFrame:
    """Per request: its query's pool rows with ``pool_rank``."""
    pools = exact_pools(materialize(requests.select("query_text").distinct()), catalog, pool)
    return requests.select("request_id", "query_text").join(pools, "query_text")


def first_row_per_product(catalog: DataFrame) -> DataFrame:
    """What ranking reads of one catalog row per product: the first in catalog order."""
    first = F.min(F.struct(*[F.col(c) for c in CATALOG_ORDER], F.struct(*ROW_FIELDS).alias("_row")))
    return catalog.groupBy("product_id").agg(first.alias("_f")).select("_f._row.*")
