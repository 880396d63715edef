"""Dictionary repair against the edit distance of all pairs."""

import random
import re
from collections import defaultdict

import pytest
from helpers import assert_same_rows

from dermaspark.operators.repair import near_texts, suggest_terms
from dermaspark.plans import jobs, product_jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_texts_equal_all_pairs(spark, most):
    pick = random.Random(most)
    terms, tokens = ({"".join(pick.choices("ab", k=pick.randrange(9))) for _ in range(90)} for _ in range(2))
    got = near_texts(spark.createDataFrame([(t,) for t in [*terms, None]], "term string"), spark.createDataFrame([(t,) for t in [*tokens, None]], "token string"), most)
    want = [(a, b, edits(a, b)) for a in terms for b in tokens if a and b and edits(a, b) <= most]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_suggestions_follow_edits_then_reach_then_order(spark):
    dead = ["glycerrin", "zinc-pca", "aloa", "mint", "???", "far from all", "Zinc PCA*"]
    tokens = [("p1", "glycerin"), ("p2", "pure glycerin"), ("p1", "zincpca"), ("p1", "zinc pca"), ("p3", "aloe"), ("p1", "alga"), ("p2", "aloe vera"), ("p3", "mind"), ("p3", "mine")]
    got = suggest_terms(spark.createDataFrame([(t, "c") for t in dead], "term string, concern string"), spark.createDataFrame(tokens, "product_id string, token string"))
    assert {r.term: tuple(r)[2:] for r in got.collect()} == {
        "glycerrin": ("glycerin", 1, 2), "zinc-pca": ("zincpca", 0, 1), "Zinc PCA*": ("zinc pca", 0, 1), "aloa": ("aloe", 1, 2),
        "mint": ("mind", 1, 1), "???": (None, None, 0), "far from all": (None, None, 0)}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_dictionary_fixes_equal_all_pairs(spark, data_dir, name):
    folder, owners = f"{data_dir}/{name}", defaultdict(set)
    lists = {r.ingredients: r.ingredient_list for r in jobs.tokenize_ingredients(spark, folder).collect()}
    for r in jobs.base_catalog(spark, folder).select("product_id", "ingredients").distinct().collect():
        for token in lists[r.ingredients]:
            owners[token.strip(" ")].add(r.product_id)
    owners.pop("", None)
    reach = lambda text: len(set().union(*(own for token, own in owners.items() if text in token)))
    want = []
    for r in jobs.dead_dictionary_terms(spark, folder).collect():
        term = re.sub(r"[^a-z0-9 ]", "", re.sub(r"\s+", " ", re.sub(r"\([^\n]*?\)", "", r.term.lower())).strip()).strip()
        near = [(0, 0, term)] if term and any(term in token for token in owners) else [
            (edits(term, token), -reach(token), token) for token in owners if term and abs(len(term) - len(token)) <= 2 and edits(term, token) <= 2]
        best = min(near, default=(None, None, None))
        want.append({"term": r.term, "concern": r.concern, "suggestion": best[2], "edits": best[0], "products": reach(best[2]) if best[2] else 0})
    got = product_jobs.dictionary_fixes(spark, folder).collect()
    assert got and any(r.edits for r in got)
    assert_same_rows(got, want, ["term", "concern", "suggestion", "edits", "products"])
