"""Plain-SQL statements of what some jobs return, for cross-checking results
in another engine (DuckDB) over the same input tables.

Each statement lives in a ``.sql`` file beside the job's code. A statement
may read the result of another one as a named view; ``statement`` inlines
those as common table expressions so that every statement reads only the
input tables.
"""

from __future__ import annotations

from importlib import resources

# statement name -> (package holding the file, statements it reads as views)
STATEMENTS = {
    "base_catalog": ("dermaspark.operators", ()),
    "catalog_drop_report": ("dermaspark.operators", ()),
    "product_first_attributes": ("dermaspark.operators", ("base_catalog",)),
    "parse_dictionary": ("dermaspark.sources", ()),
    "dictionary_term_lines": ("dermaspark.sources", ()),
    "dictionary_conflicts": ("dermaspark.sources", ("dictionary_term_lines",)),
    "dictionary_lint": ("dermaspark.sources", ("dictionary_term_lines",)),
    "normalize_requests": ("dermaspark.operators", ()),
    "query_text": ("dermaspark.operators", ("normalize_requests",)),
    "clean_review_text": ("dermaspark.operators", ()),
    "tokenize_ingredients": ("dermaspark.operators", ()),
    "tag_concerns": ("dermaspark.operators", ("tokenize_ingredients", "parse_dictionary")),
    "concern_text": ("dermaspark.operators", ("tag_concerns",)),
    "embed_concerns": ("dermaspark.operators", ("concern_text",)),
    "ingredient_search": ("dermaspark.operators", ("base_catalog", "tokenize_ingredients", "tag_concerns")),
    "review_sentiment": ("dermaspark.operators", ()),
    "product_means": ("dermaspark.operators", ("base_catalog", "review_sentiment")),
    "product_scores": ("dermaspark.operators", ("product_means",)),
    "embed_queries": ("dermaspark.operators", ("query_text",)),
    "catalog_rows": ("dermaspark.operators", ("base_catalog", "review_sentiment", "product_scores",
                                              "tokenize_ingredients", "tag_concerns", "concern_text",
                                              "embed_concerns")),
    "pool_rows": ("dermaspark.operators", ("query_text", "embed_queries", "catalog_rows")),
    "candidate_pool": ("dermaspark.operators", ("pool_rows",)),
    "recommend": ("dermaspark.operators", ("normalize_requests", "pool_rows")),
    "min_rating_filter": ("dermaspark.operators", ("base_catalog",)),
    "recommend_strict": ("dermaspark.operators", ("normalize_requests", "pool_rows")),
    "ingredient_filter": ("dermaspark.operators", ("normalize_requests", "pool_rows")),
    "build_catalog": ("dermaspark.operators", ("catalog_rows",)),
    "enrich_sentiment": ("dermaspark.operators", ("catalog_rows",)),
    "enrich_ingredients": ("dermaspark.operators", ("catalog_rows",)),
    "concern_coverage": ("dermaspark.operators", ("catalog_rows",)),
    "product_profiles": ("dermaspark.operators", ("catalog_rows", "product_first_attributes", "product_means",
                                                  "product_scores")),
    "dead_dictionary_terms": ("dermaspark.operators", ("base_catalog", "tokenize_ingredients", "parse_dictionary")),
    "multi_ingredient_search": ("dermaspark.operators", ("normalize_requests", "catalog_rows")),
    "ingredient_term_demand": ("dermaspark.operators", ("normalize_requests", "catalog_rows")),
    "recommended_product_counts": ("dermaspark.operators", ("recommend",)),
    "seeded_sample": ("dermaspark.operators", ("catalog_rows",)),
    "polar_words": ("dermaspark.operators", ("catalog_rows",)),
    "polar_word_counts": ("dermaspark.operators", ("polar_words",)),
    "ingest_reviews": ("dermaspark.operators", ()),
    "ingest_products": ("dermaspark.operators", ()),
    "append_review_shard": ("dermaspark.operators", ("catalog_rows",)),
    "form_recommend": ("dermaspark.operators", ("normalize_requests", "catalog_rows")),
    "validate_form_requests": ("dermaspark.operators", ("normalize_requests",)),
}


def _text(name: str) -> str:
    package, _ = STATEMENTS[name]
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in STATEMENTS[name][1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """The SQL of ``name`` reading only input tables.

    Views it reads (directly or through other views) become common table
    expressions, each defined once and before its first use.
    """
    views = _order(name, [])
    body = _body(_text(name))
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_body(_text(v))}\n)" for v in views)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
