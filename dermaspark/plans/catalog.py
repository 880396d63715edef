"""Catalog build: the whole review-level catalog, saved in steps.

Ingredient tokens and concern tags are computed once per distinct ingredient text
(product-sized) and ride along the single review x product join; sentiment is
scored once per distinct title. A build saves the tags, the title scores, the joined
rows and the product scores one after another, so that every join reads saved tables
and stands alone: adaptive execution then broadcasts its small side or splits a
product or title that holds a large share of the reviews. Embeddings are attached
last, by concern set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.functions.hashing import DEFAULT_DIM, dense_embedding
from dermaspark.operators.catalog import BASE_COLUMNS, DEFAULT_CATEGORY, base_catalog
from dermaspark.operators import retrieval, search
from dermaspark.operators.concerns import concern_text, tag_concerns, tokenize_ingredients
from dermaspark.operators.retrieval import POOL_SIZE
from dermaspark.operators.scores import NORM_COLUMNS, attach_norms, product_scores
from dermaspark.operators.sentiment import attach_sentiment
from dermaspark.sources import storage
from dermaspark.sources.dictionary import parse_dictionary
from dermaspark.sources.tables import Inputs

CATALOG_COLUMNS = ("review_seq", *BASE_COLUMNS, "review_sentiment", *NORM_COLUMNS,
                   "ingredient_list", "concerns", "embedding")
CATALOG_INPUTS = ("reviews", "products", "dictionary_lines", "lexicon")
# Layout versions of the saved catalog and of its retrieval index; bump when
# their columns or build rules change, so older snapshots are never reused.
CATALOG_FORMAT = 2
INDEX_FORMAT = 2


def ingredient_tags(products: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(ingredients, ingredient_list, concerns)`` per distinct ingredient text."""
    return tag_concerns(tokenize_ingredients(products), dictionary)


def concern_embeddings(tags: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``(concerns, concern_text, embedding)`` per distinct concern set."""
    sets = tags.select("concerns").distinct()
    text = concern_text(F.col("concerns"))
    return sets.select("concerns", text.alias("concern_text"), dense_embedding(text, dim).alias("embedding"))


def enrich_ingredients(rows: DataFrame, products: DataFrame, dictionary: DataFrame,
                       dim: int = DEFAULT_DIM) -> DataFrame:
    """Add ingredient_list, concerns and embedding to rows carrying ``ingredients``."""
    tags = ingredient_tags(products, dictionary)
    emb = concern_embeddings(tags, dim)
    tagged = rows.join(tags, "ingredients", "left")
    return tagged.join(emb.select("concerns", "embedding"), "concerns", "left")


def scored_rows(reviews: DataFrame, products: DataFrame, tags: DataFrame, lexicon: DataFrame,
                category: str = DEFAULT_CATEGORY, save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Catalog rows with title sentiment, ingredient tokens and concerns, before norms and embeddings."""
    titled = attach_sentiment(reviews.where(F.col("review_title").isNotNull()), lexicon, save=save)
    return base_catalog(titled, products.join(tags, "ingredients", "left"), category,
                        extra=("ingredient_list", "concerns"), review_extra=("review_sentiment",))


def catalog_frame(reviews: DataFrame, products: DataFrame, dictionary_lines: DataFrame,
                  lexicon: DataFrame, category: str = DEFAULT_CATEGORY, dim: int = DEFAULT_DIM,
                  dictionary: DataFrame | None = None,
                  save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The full catalog (see the module docstring), lazy unless ``save`` writes its steps.

    ``dictionary`` may pass an already parsed (and persisted) term table.
    """
    if dictionary is None:
        dictionary = parse_dictionary(dictionary_lines)
    tags = save(ingredient_tags(products, dictionary))
    emb = concern_embeddings(tags, dim)
    scored = save(scored_rows(reviews, products, tags, lexicon, category, save))
    normed = attach_norms(scored, save(product_scores(scored)))
    # One row per distinct concern set: adaptive execution broadcasts it at run time.
    with_emb = normed.join(emb.select("concerns", "embedding"), "concerns", "left")
    return with_emb.select(*CATALOG_COLUMNS)


def catalog_from_inputs(inputs: Inputs, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The catalog of one input folder as a lazy DataFrame."""
    return catalog_frame(inputs.reviews(), inputs.products(), inputs.dictionary_lines(), inputs.lexicon(), category)


def catalog_location(spark: SparkSession, inputs: Inputs, root: str | None = None) -> str:
    """Snapshot location for a data set: below ``root`` (default: the shared work
    folder), keyed by a fingerprint of the input files so that changed inputs
    never reuse an old snapshot."""
    base = root or storage.work_root(spark)
    return f"{base}/catalog/format-{CATALOG_FORMAT}-{inputs.fingerprint(CATALOG_INPUTS)}"


def build_catalog(inputs: Inputs, location: str, category: str = DEFAULT_CATEGORY,
                  shards: list[int] | None = None) -> DataFrame:
    """Build the catalog, publish it as a new version at ``location``, return the saved rows.

    ``shards`` restricts the build to those review shards (default: all). The
    shards applied are recorded with the published version.
    """
    spark = inputs.spark
    reviews = inputs.reviews()
    if shards is not None:
        reviews = reviews.where(F.col("shard").isin(list(shards)))
    else:
        shards = [r[0] for r in reviews.select("shard").distinct().collect() if r[0] is not None]
    dictionary = parse_dictionary(inputs.dictionary_lines()).persist()
    try:
        with storage.steps(spark, location) as save:
            frame = catalog_frame(reviews, inputs.products(), inputs.dictionary_lines(), inputs.lexicon(), category,
                                  dictionary=dictionary, save=save)
            path = storage.publish(spark, frame, location,
                                   {"kind": "catalog", "shards": sorted(int(s) for s in shards)})
    finally:
        dictionary.unpersist()
    return spark.read.parquet(path)


def refresh_catalog_snapshot(inputs: Inputs, location: str, refresh: bool = False,
                             category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The saved catalog when one is published and ``refresh`` is off; else build it.

    A stopped build publishes nothing, so a rerun builds again from scratch;
    refreshing twice yields the same rows, never twice the rows.
    """
    spark = inputs.spark
    if not refresh:
        found = storage.latest(spark, location)
        if found is not None:
            return spark.read.parquet(found[0])
    return build_catalog(inputs, location, category)


def append_review_shard(inputs: Inputs, location: str, shard: int, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Add one review shard to the published catalog at ``location``.

    Only the new shard's rows are joined, scored and tagged; the saved rows are
    reused as they are. Product means and min-max norms are recomputed over all
    rows, because a new shard can move any product's mean and the global range.
    The new version records the applied shards; applying a shard again returns
    the current catalog unchanged.
    """
    spark = inputs.spark
    found = storage.latest(spark, location)
    if found is None:
        raise FileNotFoundError(f"no catalog published at {location}")
    path, meta = found
    applied = {int(s) for s in meta.get("shards", [])}
    if int(shard) in applied:
        return spark.read.parquet(path)

    dictionary = parse_dictionary(inputs.dictionary_lines())
    products = inputs.products()
    tags = ingredient_tags(products, dictionary)
    emb = concern_embeddings(tags)
    new_reviews = inputs.reviews().where(F.col("shard") == F.lit(int(shard)))
    unnormed = [c for c in CATALOG_COLUMNS if c not in NORM_COLUMNS]
    with storage.steps(spark, location) as save:
        new_base = save(scored_rows(new_reviews, products, tags, inputs.lexicon(), category, save))
        new_rows = new_base.join(emb.select("concerns", "embedding"), "concerns", "left")
        rows = spark.read.parquet(path).select(*unnormed).unionByName(new_rows.select(*unnormed))
        normed = attach_norms(rows, save(product_scores(rows))).select(*CATALOG_COLUMNS)
        new_path = storage.publish(spark, normed, location,
                                   {"kind": "catalog", "shards": sorted(applied | {int(shard)})})
    return spark.read.parquet(new_path)


def apply_product_changes(inputs: Inputs, location: str, delivery: DataFrame, product_ids: DataFrame,
                          category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Bring the published catalog at ``location`` up to date with changed product listings.

    ``delivery`` holds the new rows of the products in ``product_ids`` (product_id) and
    replaces all their older ones; a product without new rows is deleted. Only reviews
    of these products are joined, scored and tagged again, the rows of all others are
    reused. Norms are recomputed over all rows, because any product can move the global
    range. The new version appears at once when it is complete; applying a delivery
    again, or after a stopped run, gives the same rows.
    """
    spark = inputs.spark
    found = storage.latest(spark, location)
    if found is None:
        raise FileNotFoundError(f"no catalog published at {location}")
    path, meta = found
    ids = product_ids.select("product_id").distinct()
    products = delivery.join(ids, "product_id", "left_semi")
    tags = ingredient_tags(products, parse_dictionary(inputs.dictionary_lines()))
    reviews = inputs.reviews().where(F.col("shard").isin(meta["shards"])).join(ids, "product_id", "left_semi")
    unnormed = [c for c in CATALOG_COLUMNS if c not in NORM_COLUMNS]
    with storage.steps(spark, location) as save:
        changed = save(scored_rows(reviews, products, tags, inputs.lexicon(), category, save))
        changed = changed.join(concern_embeddings(tags).select("concerns", "embedding"), "concerns", "left")
        kept = spark.read.parquet(path).join(ids, "product_id", "left_anti")
        rows = kept.select(*unnormed).unionByName(changed.select(*unnormed))
        normed = attach_norms(rows, save(product_scores(rows))).select(*CATALOG_COLUMNS)
        new_path = storage.publish(spark, normed, location, {"kind": "catalog", "shards": meta["shards"]})
    return spark.read.parquet(new_path)


def saved_index(spark: SparkSession, catalog_location: str, pool: int = POOL_SIZE):
    """The retrieval index of the newest catalog version, built and published once.

    The index lives beside the catalog version it was built from, so a new
    catalog version gets a new index.
    """
    found = storage.latest(spark, catalog_location)
    if found is None:
        raise FileNotFoundError(f"no catalog published at {catalog_location}")
    cat_path, meta = found
    loc = f"{catalog_location}/index/{meta['version']}/pool-{pool}-format-{INDEX_FORMAT}"
    got = storage.latest(spark, loc)
    if got is None:
        idx = retrieval.index_of(spark.read.parquet(cat_path), pool)
        path = storage.publish_tables(spark, idx.tables(), loc, {"kind": "retrieval_index", "pool": pool})
    else:
        path = got[0]
    return retrieval.RetrievalIndex(
        spark.read.parquet(f"{path}/sets"), spark.read.parquet(f"{path}/heads"),
        spark.read.parquet(f"{path}/first_rows"), pool)


def saved_search_index(spark: SparkSession, catalog_location: str, k: int = search.DEFAULT_K):
    """The search index of the newest catalog version, built and published once."""
    found = storage.latest(spark, catalog_location)
    if found is None:
        raise FileNotFoundError(f"no catalog published at {catalog_location}")
    cat_path, meta = found
    loc = f"{catalog_location}/search/{meta['version']}/k-{k}-format-{INDEX_FORMAT}"
    got = storage.latest(spark, loc)
    if got is None:
        idx = search.search_index_of(spark.read.parquet(cat_path), k)
        path = storage.publish_tables(spark, idx.tables(), loc, {"kind": "search_index", "k": k})
    else:
        path = got[0]
    return search.SearchIndex(spark.read.parquet(f"{path}/text_tokens"), spark.read.parquet(f"{path}/text_heads"),
                              spark.read.parquet(f"{path}/text_products"), k)
