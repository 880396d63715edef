"""Similar products and linked suggestions against comparisons of all pairs."""

import random
import re
from collections import defaultdict

import pytest
from helpers import assert_same_rows

from dermaspark.operators.links import link_names
from dermaspark.operators.similarity import most_similar, similar_sets
from dermaspark.plans import jobs, product_jobs


def likeness(a, b):
    return len(a & b) / len(a | b)


def first_of_all(sets, k=3):
    """The ``k`` most similar others of every member, by comparing it with all."""
    out = []
    for own, items in sets.items():
        others = sorted((-likeness(items, more), other) for other, more in sets.items() if other != own and items & more)[:k]
        out += [(own, rank, other, len(items & sets[other]), -value) for rank, (value, other) in enumerate(others, 1)]
    return out


@pytest.mark.parametrize("seed", [1, 3])
def test_most_similar_equals_all_pairs(spark, seed):
    pick = random.Random(seed)
    items = [f"i{n}" for n in range([8, 30, 60, 200][seed])]
    sets = {f"p{n:03}": {"water", *pick.choices(items, weights=[1 / (r + 1) for r in range(len(items))], k=pick.randrange(12))} for n in range(150)}
    sets |= {"alone": {"only here"}, "none": set(), **{f"same{n}": {"water", "i1", "i2"} for n in range(9)}}
    table = spark.createDataFrame([(m, sorted(s)) for m, s in sets.items()], "member string, items array<string>")
    assert sorted(map(tuple, most_similar(table).collect())) == sorted(first_of_all(sets))


@pytest.mark.parametrize("least", [0.2, 0.5, 1.0])
def test_similar_sets_equal_all_pairs(spark, least):
    pick = random.Random(1)
    left, right = ({n: set(pick.choices("abcdefghijkl", k=pick.randrange(7))) for n in range(80)} for _ in range(2))
    tables = [spark.createDataFrame([(n, sorted(s)) for n, s in own.items()], "set_id int, items array<string>") for own in (left, right)]
    got = {(r.left_id, r.right_id): r.similarity for r in similar_sets(*tables, least).collect()}
    assert got == {(a, b): likeness(x, y) for a, x in left.items() for b, y in right.items() if x | y and likeness(x, y) >= least}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_similar_products_equal_all_pairs(spark, data_dir, name):
    folder, tokens = f"{data_dir}/{name}", {r.ingredients: r.ingredient_list for r in jobs.tokenize_ingredients(spark, f"{data_dir}/{name}").collect()}
    sets = defaultdict(set)
    for r in jobs.base_catalog(spark, folder).select("product_id", "ingredients").distinct().collect():
        sets[r.product_id] |= {t.strip(" ") for t in tokens[r.ingredients]} - {""}
    got = product_jobs.similar_products(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(first_of_all(sets)) and got


# Names of products and suggestions made up for the test.
PRODUCTS = [("p3", "Dew Drop Serum", "Alder"), ("p1", "Serum, DEW drop!", "Birch"), ("p2", "dew-drop serum", None),
            ("p4", "Night Balm", " ALDER "), ("p5", "Night Balm", "Cedar"), ("p6", "???", "Cedar"), ("p7", "Café N°5", "Cedar")]


LINKS = [
    ("Dew drop serum", "alder", ("p3", "Dew Drop Serum", 1.0, True)),
    ("SERUM DROP DEW", None, ("p1", "Serum, DEW drop!", 1.0, False)),
    ("dew drop", "Dune", ("p1", "Serum, DEW drop!", 2 / 3, False)),
    ("night", "Cedar", ("p5", "Night Balm", 0.5, True)),
    ("night cream balm extra plus", "Cedar", (None,) * 4),
    ("café n 5", "", ("p7", "Café N°5", 1.0, False)),
    ("!!", "Cedar", (None,) * 4),
    (None, "Cedar", (None,) * 4),
]


def test_names_link_to_one_product(spark):
    items = spark.createDataFrame([(name, brand) for name, brand, _ in LINKS], "product_name string, brand_name string")
    products = spark.createDataFrame(PRODUCTS, "product_id string, product_name string, brand_name string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in link_names(items, products).collect()}
    assert got == {(name, brand): found for name, brand, found in LINKS}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_link_suggestions_equal_all_pairs(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    words = lambda text: set(re.findall(r"[^\W_]+", (text or "").lower()))
    brand = lambda text: None if text is None else text.strip().lower()
    products = [(r.product_id, r.product_name, brand(r.brand_name), words(r.product_name)) for r in jobs.product_profiles_job(spark, folder).collect()]
    want = []
    for r in jobs.flatten_model_answers(spark, folder).where("status = 'item'").collect():
        own, near = words(r.product_name), []
        for product, title, maker, theirs in products:
            if own & theirs and likeness(own, theirs) >= 0.5:
                near.append((-likeness(own, theirs), maker is None or maker != brand(r.brand_name), product, title))
        best = min(near, default=None)
        found = (best[2], best[3], -best[0], not best[1]) if best else (None,) * 4
        want.append(dict(zip(COLUMNS, (r.request_id, r.item_no, r.product_name, *found), strict=True)))
    assert_same_rows(product_jobs.link_suggestions(spark, folder).collect(), want, COLUMNS)


COLUMNS = ["request_id", "item_no", "suggested_name", "product_id", "catalog_name", "similarity", "same_brand"]
