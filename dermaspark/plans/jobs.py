"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Jobs that need the catalog read the saved snapshot for these inputs (building
and publishing it first when none exists), so the expensive build runs once per
input version. Derived folders live below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.operators import answers as answer_ops
from dermaspark.operators import approximate
from dermaspark.operators import catalog as catalog_ops
from dermaspark.operators import concerns as concern_ops
from dermaspark.operators import generation, retrieval, search, words
from dermaspark.operators import requests as request_ops
from dermaspark.operators.common import materialize
from dermaspark.operators.scores import (attach_norms, first_attributes, product_means, product_profiles,
                                         product_scores)
from dermaspark.operators.scores import skin_type_leaders as leaders_by_skin_type
from dermaspark.operators.sentiment import attach_sentiment
from dermaspark.functions.hashing import dense_embedding
from dermaspark.functions.text import trim_ws
from dermaspark.plans import catalog as catalog_plan
from dermaspark.sources import dictionary as dictionary_ops
from dermaspark.sources import storage
from dermaspark.sources.tables import Inputs

RECOMMEND_COLUMNS = ("request_id", "rank", "review_seq", "product_id", "product_name", "brand_name",
                     "concerns", "ingredient_list", "sim_score", "total_score", "used_fallback")


def _results(spark: SparkSession, inputs: Inputs, name: str) -> str:
    fp = inputs.fingerprint(("reviews", "products", "dictionary_lines", "lexicon", "requests", "form_requests",
                             "model_answers"))
    return f"{storage.work_root(spark)}/results/{fp}/{name}"


def saved_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The saved catalog for these inputs, built and published first when none exists."""
    inputs = Inputs(spark, folder)
    return catalog_plan.refresh_catalog_snapshot(inputs, catalog_plan.catalog_location(spark, inputs))


def saved_index(spark: SparkSession, folder: str) -> retrieval.RetrievalIndex:
    """Retrieval index of the saved catalog for these inputs (built once per catalog version)."""
    inputs = Inputs(spark, folder)
    location = catalog_plan.catalog_location(spark, inputs)
    catalog_plan.refresh_catalog_snapshot(inputs, location)
    return catalog_plan.saved_index(spark, location)


def saved_search_index(spark: SparkSession, folder: str) -> search.SearchIndex:
    """Search index of the saved catalog for these inputs (built once per catalog version)."""
    inputs = Inputs(spark, folder)
    location = catalog_plan.catalog_location(spark, inputs)
    catalog_plan.refresh_catalog_snapshot(inputs, location)
    return catalog_plan.saved_search_index(spark, location)


def _base(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return catalog_ops.base_catalog(i.reviews(), i.products())


def _base_with_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return attach_sentiment(_base(spark, folder), Inputs(spark, folder).lexicon())


# ---------------------------------------------------------------- ingest

def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review table (NaN as NULL), published as Parquet, in shard order."""
    i = Inputs(spark, folder)
    loc = f"{_results(spark, i, 'reviews_typed')}"
    path = storage.publish(spark, i.reviews().sortWithinPartitions("shard", "review_seq"), loc)
    return spark.read.parquet(path)


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product table (NaN as NULL), published as Parquet."""
    i = Inputs(spark, folder)
    path = storage.publish(spark, i.products(), _results(spark, i, "products_typed"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- dictionary

def parse_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Term -> concern table from the dictionary lines; a repeated term keeps its last concern."""
    return dictionary_ops.parse_dictionary(Inputs(spark, folder).dictionary_lines())


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Terms filed under more than one concern, with the concern that wins."""
    return dictionary_ops.dictionary_conflicts(Inputs(spark, folder).dictionary_lines())


def dictionary_lint(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lines the parser ignores, with the reason an editor should fix."""
    return dictionary_ops.dictionary_lint(Inputs(spark, folder).dictionary_lines())


# ---------------------------------------------------------------- catalog

def base_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews joined to products, filled, skincare and complete rows only (eleven base columns)."""
    return _base(spark, folder)


def catalog_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows lost at each cleaning stage, and the rows kept, for auditing a build."""
    i = Inputs(spark, folder)
    return catalog_ops.drop_report(i.reviews(), i.products())


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish a fresh catalog version; return the saved rows."""
    inputs = Inputs(spark, folder)
    return catalog_plan.build_catalog(inputs, catalog_plan.catalog_location(spark, inputs))


def refresh_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The saved catalog for these inputs, built only when none is published."""
    return saved_catalog(spark, folder)


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon compound sentiment of every distinct review's title."""
    i = Inputs(spark, folder)
    # Rows equal in review_seq are copies, so a plain distinct de-duplicates them.
    reviews = i.reviews().select("review_seq", "review_title").distinct()
    return attach_sentiment(reviews, i.lexicon()).select("review_seq", "review_sentiment")


def product_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog product: mean title sentiment, rating and recommend ratio, and row count."""
    return product_means(_base_with_sentiment(spark, folder))


def product_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog product: the three means min-max scaled to 0..1 across products."""
    return product_scores(_base_with_sentiment(spark, folder))


def product_first_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Name, brand and skin type of each catalog product's first row in review order."""
    return first_attributes(_base(spark, folder))


def enrich_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with their title sentiment and their product's three norms."""
    rows = _base_with_sentiment(spark, folder)
    return attach_norms(rows, product_scores(rows)).select(
        "review_seq", "product_id", "review_title", "rating", "is_recommended", "review_sentiment",
        "sentiment_score_norm", "rating_norm", "recommend_norm")


def tokenize_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, ordered ingredient tokens per distinct raw ingredient text."""
    return concern_ops.tokenize_ingredients(Inputs(spark, folder).products())


def _tags(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return catalog_plan.ingredient_tags(i.products(), dictionary_ops.parse_dictionary(i.dictionary_lines()))


def tag_concerns(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted skin-concern tags per distinct ingredient text (['unknown'] when none matches)."""
    return _tags(spark, folder).select("ingredients", "concerns")


def concern_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text embedded for each distinct concern set."""
    sets = _tags(spark, folder).select("concerns").distinct()
    return sets.select("concerns", concern_ops.concern_text(F.col("concerns")).alias("concern_text"))


def embed_concerns(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed 512-bucket embedding of each distinct concern text."""
    return catalog_plan.concern_embeddings(_tags(spark, folder)).select("concern_text", "embedding")


def enrich_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with ingredient tokens, concern tags and concern embedding."""
    i = Inputs(spark, folder)
    rows = _base(spark, folder).select("review_seq", "product_id", "ingredients")
    return catalog_plan.enrich_ingredients(rows, i.products(), dictionary_ops.parse_dictionary(i.dictionary_lines())) \
        .select("review_seq", "product_id", "ingredients", "ingredient_list", "concerns", "embedding")


def dead_dictionary_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary terms that match no ingredient token of any catalog product."""
    i = Inputs(spark, folder)
    dictionary = dictionary_ops.parse_dictionary(i.dictionary_lines())
    texts = _base(spark, folder).select("ingredients")
    return concern_ops.dead_terms(concern_ops.tokenize_ingredients(texts), dictionary)


def concern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per concern: distinct catalog products and catalog rows it tags."""
    return concern_ops.coverage(saved_catalog(spark, folder))


def min_rating_filter(spark: SparkSession, folder: str, min_rating: float = 0.0) -> DataFrame:
    """Catalog rows whose review rating is at least ``min_rating``."""
    cat = saved_catalog(spark, folder)
    return cat.where(F.col("rating") >= F.lit(min_rating)).select("review_seq", "product_id", "product_name", "rating")


def well_rated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows rated four stars or more."""
    return min_rating_filter(spark, folder, 4.0)


def retag_concerns(spark: SparkSession, folder: str) -> DataFrame:
    """Concern tags per ingredient text with punctuated dictionary terms cleaned first, and what that adds."""
    i = Inputs(spark, folder)
    return concern_ops.retag_concerns(concern_ops.tokenize_ingredients(i.products()),
                                      dictionary_ops.parse_dictionary(i.dictionary_lines()))


def skin_type_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per skin type and concern, the three products that reviewers with that skin type rate best."""
    return leaders_by_skin_type(saved_catalog(spark, folder))


def product_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One browsing row per catalog product: first attributes, concern tags, means and norms."""
    return product_profiles(saved_catalog(spark, folder))


# ---------------------------------------------------------------- requests

def _api(spark: SparkSession, folder: str) -> DataFrame:
    return request_ops.normalize_api(Inputs(spark, folder).requests())


def _forms(spark: SparkSession, folder: str) -> DataFrame:
    return request_ops.normalize_form(Inputs(spark, folder).form_requests())


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """JSON and form requests in one clean shape (trimmed skin type, lists of terms)."""
    return _api(spark, folder).unionByName(_forms(spark, folder))


def validate_form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validated form requests; accepted and rejected ones are published as two tables."""
    i = Inputs(spark, folder)
    checked = request_ops.validate_forms(_forms(spark, folder)).select("request_id", "skin_type", "accepted", "error")
    base = _results(spark, i, "form_requests")
    acc = storage.publish(spark, checked.where("accepted"), f"{base}/accepted")
    rej = storage.publish(spark, checked.where(~F.col("accepted")), f"{base}/rejected")
    return spark.read.parquet(acc).unionByName(spark.read.parquet(rej))


def query_text(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieval text of each JSON request from its skin type and concerns."""
    return request_ops.query_text(_api(spark, folder)).select("request_id", "query_text")


def embed_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed 512-bucket embedding of each distinct request query text."""
    texts = query_text(spark, folder).select("query_text").distinct()
    return texts.select("query_text", dense_embedding(F.col("query_text")).alias("embedding"))


# ---------------------------------------------------------------- ranking

def _api_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return request_ops.ranking_requests(_api(spark, folder))


def candidate_pool(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 catalog rows most similar to each JSON request's query (exact)."""
    pools = retrieval.request_pools(_api_ranking(spark, folder), saved_index(spark, folder))
    return pools.select("request_id", "pool_rank", "review_seq", "product_id", "product_name", "sim_score")


def approx_candidate_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate pools from a clustered vector index; exact cosines, bounded recall loss."""
    reqs = _api_ranking(spark, folder)
    pools = approximate.approx_pools(reqs.select("query_text").distinct(), saved_index(spark, folder))
    return reqs.select("request_id", "query_text").join(pools, "query_text").select(
        "request_id", "pool_rank", "review_seq", "product_id", "product_name", "sim_score")


def ingredient_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON request: pool rows, rows matching its ingredient terms, and whether ranking falls back."""
    reqs = _api_ranking(spark, folder).withColumn("terms_key", F.to_json("terms"))
    combos = materialize(retrieval.combos_of(reqs))
    pools = retrieval.exact_pools(combos, saved_index(spark, folder))
    flagged = retrieval.filter_pool(pools, combos)
    per_combo = flagged.groupBy("query_text", "terms_key").agg(
        F.count(F.lit(1)).alias("pool_rows"),
        F.count(F.when(F.col("matched"), 1)).alias("matched_rows"),
        F.max("used_fallback").alias("used_fallback"),
    )
    return (
        reqs.join(per_combo, ["query_text", "terms_key"], "left")
        .select("request_id", F.coalesce("pool_rows", F.lit(0)).cast("bigint").alias("pool_rows"),
                F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
                F.coalesce("used_fallback", F.size("terms") > 0).alias("used_fallback"))
    )


def _recommend(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    return retrieval.recommend_rows(_api_ranking(spark, folder), saved_index(spark, folder), strict=strict)


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 rows per JSON request, published hash-partitioned by request."""
    i = Inputs(spark, folder)
    rows = _recommend(spark, folder).select(*RECOMMEND_COLUMNS)
    path = storage.publish(spark, rows, _results(spark, i, "recommend"), partition_by="request_id")
    return spark.read.parquet(path)


def recommend_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 per JSON request, returning nothing when its terms match no pool row."""
    return _recommend(spark, folder, strict=True).select(*RECOMMEND_COLUMNS[:-1])


def recommend_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 per JSON request ranking products (each product's first row) instead of review rows."""
    # Product-sized and read by every branch of the retrieval index: computed once.
    firsts = materialize(retrieval.first_row_per_product(saved_catalog(spark, folder)))
    rows = retrieval.recommend_rows(_api_ranking(spark, folder), firsts)
    return rows.select("request_id", "rank", "review_seq", "product_id", "product_name", "brand_name",
                       "sim_score", "total_score", "used_fallback")


def recommended_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: requests it is recommended to, times ranked first, and result rows."""
    rows = _recommend(spark, folder)
    return rows.groupBy("product_id").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct(F.when(F.col("rank") == 1, F.col("request_id"))).alias("top_rank"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---------------------------------------------------------------- search

def ingredient_search(spark: SparkSession, folder: str, term: str = "niacinamide", k: int = 3) -> DataFrame:
    """The first ``k`` catalog rows with an ingredient token containing ``term``."""
    return search.ingredient_search(saved_catalog(spark, folder), term, k)


def _request_terms(normalized: DataFrame) -> DataFrame:
    return normalized.select("channel", "request_id", F.explode("ingredients").alias("term"))


def multi_ingredient_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON request and distinct ingredient term: up to three matching catalog rows."""
    return search.multi_ingredient_search(saved_search_index(spark, folder), _request_terms(_api(spark, folder)))


def find_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested ingredient term: up to three different products containing it, however it is punctuated."""
    return search.find_products(saved_catalog(spark, folder), _request_terms(normalize_requests(spark, folder)))


def ingredient_term_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested ingredient term: requests asking for it, catalog rows and products containing it."""
    asked = _request_terms(normalize_requests(spark, folder))
    return search.term_demand(saved_search_index(spark, folder), asked)


# ---------------------------------------------------------------- review words

def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review titles as lowercase ASCII words for word analysis, with the raw title kept."""
    return words.clean_titles(Inputs(spark, folder).reviews())


def polar_words(spark: SparkSession, folder: str) -> DataFrame:
    """Positive words of recommended reviews' titles and negative words of the others."""
    return words.polar_words(saved_catalog(spark, folder), Inputs(spark, folder).lexicon())


def polar_word_counts(spark: SparkSession, folder: str, top_n: int = words.DEFAULT_TOP_N) -> DataFrame:
    """Top polar words per polarity without stop words: the word-cloud table."""
    lex = Inputs(spark, folder).lexicon()
    return words.polar_word_counts(words.polar_words(saved_catalog(spark, folder), lex), lex, top_n)


# ---------------------------------------------------------------- model answers

def parse_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored model answers parsed as strict JSON after removing code fences; failures flagged."""
    return answer_ops.parse_answers(Inputs(spark, folder).model_answers())


def flatten_model_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per suggested product of each parsed answer; one failure row otherwise."""
    return answer_ops.flatten_answers(parse_model_answers(spark, folder))


def answer_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per channel by what their model answer became."""
    reqs = normalize_requests(spark, folder).select("channel", "request_id")
    return answer_ops.answer_outcomes(reqs, parse_model_answers(spark, folder))


# ---------------------------------------------------------------- prompts

def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The three fixed few-shot example rows, chosen by a seeded hash order."""
    return generation.seeded_sample(saved_catalog(spark, folder))


def fewshot_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The example rows rendered as numbered JSON-object lines for prompts."""
    return generation.fewshot_examples(seeded_sample(spark, folder))


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One few-shot prompt per JSON request."""
    return generation.build_prompts(_api(spark, folder), fewshot_examples(spark, folder))


# ---------------------------------------------------------------- responses

GROUNDED_FIELDS = ("product_name", "brand_name", "concerns", "ingredient_list", "sim_score", "total_score")
NO_MATCH_MESSAGE = "No products found matching your criteria."


def _grouped(rows: DataFrame, keys: list[str], fields, out: str) -> DataFrame:
    """Collect at most a few ranked rows per key into an array of structs in rank order."""
    packed = F.array_sort(F.collect_list(F.struct("rank", *fields)))
    return rows.groupBy(*keys).agg(packed.alias("_p")).select(
        *keys, F.transform("_p", lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(out))


def records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON request's ranked recommendations as one JSON array, published as JSON lines."""
    i = Inputs(spark, folder)
    recs = _grouped(_recommend(spark, folder), ["request_id"], GROUNDED_FIELDS, "recs")
    out = (
        i.requests().select("request_id").distinct().join(recs, "request_id", "left")
        .select("request_id", F.coalesce(F.to_json("recs"), F.lit("[]")).alias("records"))
    )
    path = storage.publish(spark, out, _results(spark, i, "records_export"), fmt="json")
    return spark.read.schema("request_id bigint, records string").json(path)


def _ai_results(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, ai_result)``: the parsed model answer of each of ``requests`` that has one, as JSON text."""
    parsed = answer_ops.parse_answers(answers.join(requests.select("request_id"), "request_id", "left_semi"))
    # A failed answer keeps its original text in ``raw``.
    failure = F.to_json(F.array(F.struct(F.col("error"), F.col("raw"))), {"ignoreNullFields": "false"})
    return parsed.select("request_id", F.when(F.col("ok"), F.col("answer")).otherwise(failure).alias("ai_result"))


RESPONSE_SCHEMA = (
    "request_id bigint, ai_result string, "
    "grounded_result array<struct<product_name:string,brand_name:string,concerns:array<string>,"
    "ingredient_list:array<string>,sim_score:double,total_score:double>>, "
    "ingredient_results map<string,array<struct<product_name:string,brand_name:string,skin_type:string,"
    "concerns:array<string>,ingredients:string,price_usd:double>>>, no_match_message string"
)


def recommend_api_response(spark: SparkSession, folder: str) -> DataFrame:
    """The whole API answer per JSON request, published as JSON lines."""
    i = Inputs(spark, folder)
    api = _api(spark, folder)
    ai = _ai_results(i.model_answers(), api)

    grounded = _grouped(_recommend(spark, folder), ["request_id"], GROUNDED_FIELDS, "grounded_result")

    found = search.multi_ingredient_search(saved_search_index(spark, folder), _request_terms(api))
    per_term = (
        found.groupBy("request_id", "term")
        .agg(F.array_sort(F.collect_list(F.when(F.col("rank").isNotNull(),
                                                F.struct("rank", *search.SEARCH_COLUMNS)))).alias("_p"))
        .select("request_id", "term", F.transform("_p", lambda s: F.struct(
            *[s[c].alias(c) for c in search.SEARCH_COLUMNS])).alias("hits"))
    )
    by_request = per_term.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "hits"))).alias("ingredient_results"))

    empty_map = F.create_map().cast("map<string,array<struct<product_name:string,brand_name:string,"
                                    "skin_type:string,concerns:array<string>,ingredients:string,"
                                    "price_usd:double>>>")
    empty_grounded = F.array().cast("array<struct<product_name:string,brand_name:string,concerns:array<string>,"
                                    "ingredient_list:array<string>,sim_score:double,total_score:double>>")
    out = (
        api.select("request_id")
        .join(ai, "request_id", "left").join(grounded, "request_id", "left").join(by_request, "request_id", "left")
        .select(
            "request_id", "ai_result",
            F.coalesce("grounded_result", empty_grounded).alias("grounded_result"),
            F.coalesce("ingredient_results", empty_map).alias("ingredient_results"),
            F.when(F.col("grounded_result").isNull(), F.lit(NO_MATCH_MESSAGE)).alias("no_match_message"),
        )
    )
    path = storage.publish(spark, out, _results(spark, i, "api_responses"), fmt="json")
    return spark.read.schema(RESPONSE_SCHEMA).json(path)


def form_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Form job: rejected requests go to their own table; accepted ones get the top 3."""
    i = Inputs(spark, folder)
    checked = request_ops.validate_forms(_forms(spark, folder))
    storage.publish(spark, checked.where(~F.col("accepted")).select("request_id", "skin_type", "error"),
                    _results(spark, i, "form_rejected"))
    accepted = checked.where("accepted")
    ranked = retrieval.recommend_rows(request_ops.ranking_requests(accepted), saved_index(spark, folder))
    rows = ranked.select("request_id", "rank", "product_name", "concerns", "ingredient_list",
                         F.lit(False).alias("no_match"))
    empty = (
        accepted.select("request_id").join(ranked.select("request_id").distinct(), "request_id", "left_anti")
        .select("request_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("product_name"),
                F.lit(None).cast("array<string>").alias("concerns"),
                F.lit(None).cast("array<string>").alias("ingredient_list"), F.lit(True).alias("no_match"))
    )
    return rows.unionByName(empty)


FORM_FIELDS = ("product_name", "concerns", "ingredient_list")


def form_response(spark: SparkSession, folder: str) -> DataFrame:
    """What the form page shows for each form request: the error, or else prompt, model answer and top products.

    The prompts of accepted requests are published as a table of their own, on which the
    text model can be run. A rejected request has nothing but its error.
    """
    i = Inputs(spark, folder)
    checked = request_ops.validate_forms(_forms(spark, folder))
    accepted = checked.where("accepted")
    prompts = generation.build_prompts(accepted, fewshot_examples(spark, folder)).select("request_id", "prompt")
    prompts = spark.read.parquet(storage.publish(spark, prompts, _results(spark, i, "form_prompts")))
    ranked = retrieval.recommend_rows(request_ops.ranking_requests(accepted), saved_index(spark, folder))
    found = _grouped(ranked, ["request_id"], FORM_FIELDS, "found")

    own = [F.coalesce(trim_ws(F.col(c)), F.lit("")).alias(c) for c in ("skin_type", "concerns", "ingredients")]
    none = F.array().cast("array<struct<product_name:string,concerns:array<string>,ingredient_list:array<string>>>")
    return (
        checked.select("request_id", "accepted", "error")
        .join(i.form_requests().select("request_id", *own), "request_id")
        .join(prompts, "request_id", "left").join(_ai_results(i.model_answers(), accepted), "request_id", "left").join(found, "request_id", "left")
        .select("request_id", "error", *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("skin_type", "concerns", "ingredients")],
                "prompt", "ai_result", F.when(F.col("accepted"), F.coalesce("found", none)).alias("rag_result"),
                F.when(F.col("accepted") & F.col("found").isNull(), F.lit(NO_MATCH_MESSAGE)).alias("no_match_message"))
    )
