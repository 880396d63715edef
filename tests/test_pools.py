"""What pools are made of stays small: few sets per query, few queries per task, short rows."""

import ast
import itertools

from pyspark.sql import functions as F

from dermaspark.functions.hashing import dense_embedding, sparse_entries
from dermaspark.operators import retrieval

CONCERNS = ("acne", "dryness", "redness", "wrinkles", "pores", "spots")


def small_catalog(spark, rows_per_set=3):
    """Made up for the test: every set of concerns, its rows spread over the catalog."""
    sets = [list(c) for n in range(1, 7) for c in itertools.combinations(CONCERNS, n)]
    rows = [(i * len(sets) + j, f"P{j}", f"Cream {j}", "Brand", 1.0, "dry", "water", s, ["water"], 0.5, 0.5, 0.5)
            for j, s in enumerate(sets) for i in range(rows_per_set)]
    return spark.createDataFrame(rows, "review_seq long, product_id string, product_name string, brand_name string, "
                                 "price_usd double, skin_type string, ingredients string, concerns array<string>, "
                                 "ingredient_list array<string>, sentiment_score_norm double, rating_norm double, "
                                 "recommend_norm double")


def test_only_sets_that_can_reach_the_pool_are_kept(spark):
    queries = spark.createDataFrame([(" ".join(c),) for c in itertools.combinations(CONCERNS, 2)], "query_text string")
    sets = retrieval.set_vectors(small_catalog(spark))
    entries = sparse_entries(queries, "query_text", "query_text")
    pairs = retrieval.cosine_pairs(entries, queries.count(), sets, pool=3).collect()
    # The set of exactly these two concerns fills the pool alone.
    assert len(pairs) == 15 and all(abs(p.sim - 1) < 1e-9 for p in pairs)
    assert all(sorted(p.query_text.split()) == sorted(ast.literal_eval(p.set_key)) for p in pairs)


def test_tasks_grow_with_the_queries(spark):
    index = retrieval.computed(retrieval.index_of(small_catalog(spark), 3))
    texts = spark.range(2500).select(F.concat(F.lit("acne need"), "id").alias("query_text"))
    vectors = texts.withColumn("embedding", dense_embedding(F.lit("acne")))
    pairs = retrieval.scored_sets(vectors, 2500, index.sets, 3)
    pools = retrieval.rank_pool(retrieval.candidate_rows(pairs, index, 3, 2500), index, 3, 2500)
    per_task = pools.groupBy(F.spark_partition_id()).agg(F.countDistinct("query_text").alias("n")).collect()
    assert len(per_task) == 3 and sum(r.n for r in per_task) == 2500


def test_heads_of_repeated_and_missing_review_numbers(spark):
    rows = small_catalog(spark, 4).withColumn("review_seq", F.expr("nullif(review_seq div 100, 1)"))
    got = retrieval.set_heads(rows, 2).groupBy("set_key").agg(F.sort_array(F.collect_list(F.coalesce("review_seq", F.lit(-1)))).alias("n"))
    keyed = retrieval.with_set_key(rows).groupBy("set_key").agg(F.sort_array(F.collect_list(F.coalesce("review_seq", F.lit(-1)))).alias("n"))
    assert {r.set_key: r.n for r in got.collect()} == {r.set_key: r.n[:2] for r in keyed.collect()}
