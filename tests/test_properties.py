"""Property and hand-worked cases for the building blocks, on small made-up rows."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dermaspark.operators.carry import carry_forward
from dermaspark.operators.matching import contained_pairs
from dermaspark.operators.sentiment import score_texts

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.one_of(st.none(), st.sampled_from("abc"))),
                min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_carry_forward_matches_a_sequential_fill(spark, rows, range_size):
    data, counters = [], {}
    for f, v in rows:
        counters[f] = counters.get(f, 0) + 1
        data.append((f, counters[f], v))
    df = spark.createDataFrame(data, "seg string, n long, v string")
    got = {(r.seg, r.n): r.out for r in carry_forward(df, "seg", "n", "v", "out", range_size).collect()}
    last = {}
    for f, n, v in sorted(data):
        if v is not None:
            last[f] = v
        assert got[(f, n)] == last.get(f), (f, n)


@SETTINGS
@given(st.lists(st.text(alphabet="abc ", max_size=9), min_size=1, max_size=12),
       st.lists(st.text(alphabet="abc ", max_size=6), min_size=1, max_size=12))
def test_contained_pairs_match_brute_force(spark, tokens, terms):
    t = spark.createDataFrame([(x,) for x in tokens], "token string")
    d = spark.createDataFrame([(x,) for x in terms], "term string")
    got = {(r.token, r.term) for r in contained_pairs(t, "token", d, "term").collect()}
    exp = {(x, y) for x in tokens for y in terms if x and y and y in x}
    assert got == exp


# A made-up lexicon for the hand-worked cases.
LEXICON = [("good", "word", 2.0), ("love", "word", 3.0), ("terrible", "word", -2.5), ("greasy", "word", -1.0),
           ("very", "booster", 0.293), ("not", "negation", None), ("it", "stop", None)]


@pytest.mark.parametrize("title,score", [
    ("terrible", -0.5423), ("not good", -0.357), ("arrived on monday", 0.0), ("good", 0.4588),
    ("very good", 0.5095), ("LOVE it!", 0.7206), ("good but greasy", -0.128), ("   ", 0.0),
    ("good!!!!!!", 0.6331), ("good??", 0.5204), ("not very good", -0.4013), ("very not good", -0.4134),
])
def test_title_scores(spark, title, score):
    lex = spark.createDataFrame(LEXICON, "token string, kind string, valence double")
    texts = spark.createDataFrame([(title,)], "t string")
    got = {r.t: r.s for r in score_texts(texts, "t", lex, "s").collect()}
    assert got.get(title, 0.0) == pytest.approx(score, abs=1e-4)


@pytest.mark.parametrize("text,tokens", [
    ("Water (Aqua, Eau), Glycerin*, Zinc Oxide 10%.", ["water", "glycerin", "zinc oxide 10"]),
    ("a, ,*,b", ["a", "", "b"]),
    ("A (b (c) d), E", ["a d", "e"]),
    ("Ceramide - NP", ["ceramide  np"]),
    ("Crème, Retinol *", ["crme", "retinol "]),
    ("1,2-Hexanediol", ["1", "2hexanediol"]),
    ("Shea Butter", ["shea butter"]),
    ("x (a\rb) y", ["x y"]),
    ("x (a\nb) y", ["x a b y"]),
    ("", []),
    (None, []),
])
def test_ingredient_tokens(spark, text, tokens):
    from dermaspark.functions.text import ingredient_tokens
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(ingredient_tokens(F.col("t")).alias("x")).first().x == tokens


@pytest.mark.parametrize("text,ok,value", [
    ('[{"concerns":["a","b"]}]', True, [{"concerns": ["a", "b"]}]),
    ('```json\n[{"concerns":"a"}]\n```', True, [{"concerns": "a"}]),
    ("[]", True, []),
    ('{"concerns":"a"}', True, {"concerns": "a"}),
    ("42", True, 42),
    ("null", True, None),
    ('[{"concerns":"a"}] tail', False, None),
    ("[{'concerns':'a'}]", False, None),
    ("oops", False, None),
    ("", False, None),
    (None, False, None),
    ('{"a":1,"a":2}', False, None),
])
def test_answer_parsing(spark, text, ok, value):
    import json

    from dermaspark.operators.answers import parse_answers

    # Made-up model answers for the test.
    df = spark.createDataFrame([(1, text)], "request_id long, response_text string")
    r = parse_answers(df).first()
    assert r.ok == ok
    if ok:
        assert json.loads(r.answer) == value and r.raw is None and r.error is None
    else:
        assert r.answer is None and r.raw == text and r.error


def test_named_input_version_keys_snapshots(spark, data_dir):
    import os

    from dermaspark.plans import catalog as catalog_plan
    from dermaspark.sources.tables import Inputs

    folder = os.path.join(data_dir, "sf0.001")
    a = catalog_plan.catalog_location(spark, Inputs(spark, folder, version="2024-06-01"))
    b = catalog_plan.catalog_location(spark, Inputs(spark, folder, version="2024-07-01"))
    c = catalog_plan.catalog_location(spark, Inputs(spark, folder))
    assert len({a, b, c}) == 3
    assert a == catalog_plan.catalog_location(spark, Inputs(spark, folder, version="2024-06-01"))
