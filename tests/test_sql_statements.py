"""Jobs against their plain-SQL statements, run in DuckDB over the same files."""

import os

import pytest

from helpers import assert_same_rows, run_statement

from dermaspark.plans import jobs

CASES = {
    "base_catalog": jobs.base_catalog,
    "catalog_drop_report": jobs.catalog_drop_report,
    "product_first_attributes": jobs.product_first_attributes,
    "parse_dictionary": jobs.parse_dictionary,
    "dictionary_conflicts": jobs.dictionary_conflicts,
    "dictionary_lint": jobs.dictionary_lint,
    "normalize_requests": jobs.normalize_requests,
    "query_text": jobs.query_text,
    "clean_review_text": jobs.clean_review_text,
    "tokenize_ingredients": jobs.tokenize_ingredients,
    "tag_concerns": jobs.tag_concerns,
    "concern_text": jobs.concern_text,
    "embed_concerns": jobs.embed_concerns,
    "ingredient_search": jobs.ingredient_search,
    "review_sentiment": jobs.review_sentiment,
    "product_means": jobs.product_means_job,
    "product_scores": jobs.product_scores_job,
    "embed_queries": jobs.embed_queries,
    "candidate_pool": jobs.candidate_pool,
    "recommend": jobs.recommend,
    "min_rating_filter": jobs.well_rated_reviews,
    "recommend_strict": jobs.recommend_strict,
    "ingredient_filter": jobs.ingredient_filter,
    "build_catalog": jobs.refresh_catalog_snapshot,
    "enrich_sentiment": jobs.enrich_sentiment,
    "enrich_ingredients": jobs.enrich_ingredients,
    "concern_coverage": jobs.concern_coverage,
    "product_profiles": jobs.product_profiles_job,
    "dead_dictionary_terms": jobs.dead_dictionary_terms,
    "multi_ingredient_search": jobs.multi_ingredient_search,
    "ingredient_term_demand": jobs.ingredient_term_demand,
    "recommended_product_counts": jobs.recommended_product_counts,
    "seeded_sample": jobs.seeded_sample,
    "polar_words": jobs.polar_words,
    "polar_word_counts": jobs.polar_word_counts,
    "ingest_reviews": jobs.ingest_reviews,
    "ingest_products": jobs.ingest_products,
    "form_recommend": jobs.form_recommend,
    "validate_form_requests": jobs.validate_form_requests,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sf, name):
    folder = os.path.join(data_dir, sf)
    expected = run_statement(folder, name)
    got = CASES[name](spark, folder).collect()
    assert_same_rows(got, expected, list(expected[0]))
