"""Product search, concern retagging, skin type leaders, numbered exports, model
calls and the saved steps of the catalog build."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dermaspark.operators import concerns, generation, search
from dermaspark.operators.catalog import base_catalog
from dermaspark.operators.scores import skin_type_leaders
from dermaspark.plans import catalog as catalog_plan
from dermaspark.plans import jobs
from dermaspark.sources import exports, storage
from dermaspark.sources.tables import Inputs


def test_retag_matches_punctuated_terms(spark):
    dictionary = spark.createDataFrame(
        [("Zinc PCA (fine)*", "oil control"), ("urea", "hydration"), ("(all)", "soothing"), ("zinc-pca", "soothing")],
        "term string, concern string")
    texts = spark.createDataFrame([("Zinc PCA, urea",), ("water",), (None,), ("Zincpca",)], "ingredients string")
    got = {r.ingredients: (r.concerns, r.gained)
           for r in concerns.retag_concerns(concerns.tokenize_ingredients(texts), dictionary).collect()}
    assert got == {
        "Zinc PCA, urea": (["hydration", "oil control"], ["oil control"]),
        "water": (["unknown"], []),
        "Zincpca": (["soothing"], ["soothing"]),
    }


CATALOG = ("review_seq bigint, product_id string, product_name string, brand_name string, skin_type string, "
           "concerns array<string>, ingredients string, ingredient_list array<string>, price_usd double, "
           "review_sentiment double, rating double, is_recommended double")


def _catalog(spark):
    def row(seq, product, skin, tokens, sentiment, rating):
        return (seq, product, f"name {product}", "brand", skin, ["hydration"], ", ".join(tokens), tokens, 9.5,
                sentiment, rating, 1.0)

    return spark.createDataFrame([
        row(1, "A", "dry", ["zinc pca"], 0.5, 5.0), row(2, "A", " Dry ", ["zinc pca"], 0.5, 5.0),
        row(3, "B", "dry", ["zinc oxide", "zinc pca"], 0.1, 3.0), row(4, "C", "dry", ["zinc oxide"], 0.1, 3.0),
        row(5, "D", "dry", ["zinc oxide"], 0.3, 4.0), row(6, "A", "oily", ["zinc pca"], 0.0, 1.0),
        row(7, "B", " ", ["urea"], 0.0, 1.0),
    ], CATALOG)


def test_find_products_shows_each_product_once(spark):
    terms = spark.createDataFrame([("zinc",), ("Zinc*",), ("urea",), ("gold",), ("(x)",), ("zinc",)], "term string")
    got = {}
    for r in search.find_products(_catalog(spark), terms).orderBy("term", "rank").collect():
        got.setdefault(r.term, []).append((r.products, r["rank"], r.product_id, r.review_seq))
    assert got == {
        "zinc": [(4, 1, "A", 1), (4, 2, "B", 3), (4, 3, "C", 4)],
        "Zinc*": [(4, 1, "A", 1), (4, 2, "B", 3), (4, 3, "C", 4)],
        "urea": [(1, 1, "B", 7)],
        "gold": [(0, None, None, None)],
        "(x)": [(0, None, None, None)],
    }


def test_find_products_counts_against_a_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.saved_catalog(spark, folder).select("product_id", "ingredient_list").collect()
    found = {r.term: r.products for r in jobs.find_products(spark, folder).collect()}
    for term in ("niacinamide", "retinol", "urea"):
        if term in found:
            assert found[term] == len({r.product_id for r in rows if any(term in t for t in r.ingredient_list)})


def test_skin_type_leaders_judge_within_the_skin_type(spark):
    got = [(r.skin_type, r["rank"], r.product_id, round(r.score, 6), r.reviews)
           for r in skin_type_leaders(_catalog(spark)).orderBy("skin_type", "rank").collect()]
    # Recommendations are constant, so they add nothing; B and C tie and B comes first.
    assert got == [("dry", 1, "A", 0.5, 2), ("dry", 2, "D", 0.25, 1), ("dry", 3, "B", 0.0, 1), ("oily", 1, "A", 0.0, 1)]


def test_exports_without_numbers_are_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {1: ['"first, with\nbreak"', '""', "N/A", " kept "], 2: ["other", "other"]}
    for shard, rows in texts.items():
        with open(f"{folder}/{shard}.csv", "w", encoding="utf-8") as out:
            out.write("product_id,review_text\n" + "".join(f"P{i},{t}\n" for i, t in enumerate(rows)))
    table = exports.convert_review_exports(spark, [f"{folder}/1.csv", f"{folder}/2.csv"], f"{folder}/table")
    got = table.orderBy("review_seq").collect()
    assert [(r.shard, r.row_no, r.review_text) for r in got] == [
        (1, 1, "first, with\nbreak"), (1, 2, None), (1, 3, None), (1, 4, " kept "), (2, 1, "other"), (2, 2, "other")]
    assert len({r.review_seq for r in got}) == 6


def test_model_is_called_once_per_prompt_over_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def client():
        import uuid

        class Client:
            """Answers made up for the test; leaves a file for each call."""

            def generate(self, prompt):
                open(f"{folder}/call-{uuid.uuid4().hex}", "w").close()
                if prompt == "bad":
                    raise ValueError("refused")
                return prompt.upper()

        return Client()

    prompts = spark.createDataFrame([(i, f"p{i % 20}") for i in range(40)] + [(40, "bad")], "request_id int, prompt string")
    assert generation.answer_prompts(prompts, client, 4).rdd.getNumPartitions() == 4
    for calls in (21, 22):  # the second run asks again only for the failed prompt
        rows = generation.batch_generate(prompts, client, f"{folder}/answers", concurrency=4).collect()
        assert len(rows) == 41
        assert all(r.response_text == (None if r.prompt == "bad" else r.prompt.upper()) for r in rows)
        assert len([n for n in os.listdir(folder) if n.startswith("call-")]) == calls


@pytest.fixture
def large_table_settings(spark):
    """Small thresholds, so that small test tables are joined as large ones are."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_dominant_product_is_split(spark, data_dir, large_table_settings):
    inputs = Inputs(spark, os.path.join(data_dir, "sf0.01"))
    hot = base_catalog(inputs.reviews(), inputs.products()).first().product_id
    reviews = inputs.reviews().withColumn(
        "product_id", F.when(F.col("review_seq") % 3 > 0, F.lit(hot)).otherwise(F.col("product_id"))).repartition(16)
    tags = catalog_plan.ingredient_tags(inputs.products(), jobs.parse_dictionary(spark, inputs.folder))
    with storage.steps(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) as save:
        rows = catalog_plan.scored_rows(reviews, inputs.products(), tags, inputs.lexicon(), save=save)
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_build_removes_its_steps_and_refresh_builds_anew(spark, data_dir):
    inputs = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = catalog_plan.refresh_catalog_snapshot(inputs, location)
    again = catalog_plan.refresh_catalog_snapshot(inputs, location)
    fresh = catalog_plan.refresh_catalog_snapshot(inputs, location, refresh=True)
    assert first.inputFiles() == again.inputFiles() != fresh.inputFiles()
    assert first.count() == fresh.count()
    assert not [n for n in os.listdir(location) if n.startswith("steps-")]
