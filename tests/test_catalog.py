import os

import pytest

from dermaspark.operators.scores import product_scores
from dermaspark.operators.sentiment import score_texts
from dermaspark.plans import catalog as catalog_plan
from dermaspark.sources.dictionary import dictionary_conflicts, dictionary_lint, parse_dictionary
from dermaspark.sources.tables import Inputs

FOLDERS = ["sf0.01", "odd"]


def folder(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


def test_parse_dictionary(spark):
    lines = ["- early", "=== OIL CONTROL ===", " - Zinc ", "-mica", "===ACNE===", "- Clay + Salt", "=== Acne ===", "- zinc"]
    frame = spark.createDataFrame([("a.txt", i, line) for i, line in enumerate(lines, 1)] + [("b.txt", 1, "- orphan")],
                                  "source_file string, line_no bigint, line string")
    got = {(r.term, r.concern) for r in parse_dictionary(frame).collect()}
    assert got == {("zinc", "acne"), ("clay + salt", "oil control")}
    assert [tuple(r) for r in dictionary_conflicts(frame).select("term", "concerns", "occurrences", "winner").collect()] == [
        ("zinc", ["acne", "oil control"], 2, "acne")]
    found = {(r.source_file, r.line_no, r.reason) for r in dictionary_lint(frame).collect()}
    assert found == {("a.txt", 1, "no_section"), ("a.txt", 4, "term_format"), ("a.txt", 5, "bad_header"), ("b.txt", 1, "no_section")}


def test_constant_means_have_norm_zero(spark):
    rows = [(p, 0.1, 0.7, 1.0) for p, n in (("a", 1), ("b", 3), ("c", 7)) for _ in range(n)]
    frame = spark.createDataFrame(rows, "product_id string, review_sentiment double, rating double, is_recommended double")
    assert {tuple(r)[1:] for r in product_scores(frame).collect()} == {(0.0, 0.0, 0.0)}


def test_build_tags_ingredients_once(spark, data_dir):
    """The tags are saved before two later steps read them."""
    inputs = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    saved = []

    def save(df):
        saved.append(df.columns)
        return df

    catalog_plan.catalog_frame(inputs.reviews(), inputs.products(), inputs.dictionary_lines(), inputs.lexicon(), save=save)
    assert saved.count(["ingredients", "ingredient_list", "concerns"]) == 1


def test_title_is_not_scanned_again_for_each_word(spark):
    """Made-up titles: words before the first ``but`` weigh half, those after it one and a half."""
    titles = spark.createDataFrame([("good but good",), ("good but bad but good",), ("good good",)], "review_title string")
    lexicon = spark.createDataFrame([("word", "good", 2.0), ("word", "bad", -2.0)], "kind string, token string, valence double")
    scored = score_texts(titles, "review_title", lexicon)
    assert {r.review_title: r.sentiment for r in scored.collect()} == {
        t: round(s / (s * s + 15) ** 0.5, 4) for t, s in
        (("good but good", 4.0), ("good but bad but good", 1.0), ("good good", 4.0))}
    assert "array_position" not in scored._jdf.queryExecution().optimizedPlan().toString()
