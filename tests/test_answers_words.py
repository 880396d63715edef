import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F
from helpers import assert_same_rows, parsed_answers

from dermaspark.functions.text import clean_title
from dermaspark.operators.answers import flatten_answers, parse_answers
from dermaspark.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def folder(data_dir, name):
    path = os.path.join(data_dir, name)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


def test_flattened_fields(spark):
    # Answers made up for the test.
    answers = [(1, '[{"product_name":"Balm","brand_name":"B","skin_type":null,"concerns":["dry",null,3],"ingredients":["a","b"],"price":12.50,'
                   '"justification":"soft","extra":1}, 7]'), (2, '{"product_name":"Balm"}'), (3, "no"), (4, "[]"), (5, '[{"concerns":"dry, dull"}]')]
    parsed = parse_answers(spark.createDataFrame(answers, "request_id bigint, response_text string"))
    none = (None,) * 7
    assert sorted(map(tuple, flatten_answers(parsed).collect()), key=lambda r: (r[0], r[2] or 0)) == [
        (1, "item", 1, "Balm", "B", None, "dry, null, 3", '["a","b"]', "12.5", "soft"), (1, "item", 2, *none),
        (2, "not_array", None, *none), (3, "error", None, *none), (5, "item", 1, None, None, None, "dry, dull", None, None, None)]


@pytest.mark.parametrize("sf", FOLDERS)
def test_flatten_model_answers(spark, data_dir, sf):
    f = folder(data_dir, sf)
    exp = []

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    for rid, (ok, value) in parsed_answers(spark, f).items():
        if not ok:
            exp.append({"request_id": rid, "status": "error", "item_no": None, "concerns": None, "price": None})
        elif not isinstance(value, list):
            exp.append({"request_id": rid, "status": "not_array", "item_no": None, "concerns": None, "price": None})
        else:
            for i, item in enumerate(value, start=1):
                if not isinstance(item, dict):
                    exp.append({"request_id": rid, "status": "item", "item_no": i, "concerns": None, "price": None})
                    continue
                c = item.get("concerns")
                c = ", ".join(text(x) for x in c) if isinstance(c, list) else text(c)
                exp.append({"request_id": rid, "status": "item", "item_no": i, "concerns": c,
                            "price": text(item.get("price"))})
    got = jobs.flatten_model_answers(spark, f).collect()
    assert_same_rows(got, exp, ["request_id", "status", "item_no", "concerns", "price"])


@pytest.mark.parametrize("title,cleaned", [
    ("LOVE it!!", "love it"), ("  so\t good ", "so good"), ("Crème 10/10", "crme"), ("don't", "dont"), ("...", ""), ("", ""),
])
def test_clean_title(spark, title, cleaned):
    assert spark.createDataFrame([(title,)], "t string").select(clean_title(F.col("t"))).first()[0] == cleaned


@pytest.mark.parametrize("text,ok", [
    ('{"note":"end-of-answer"}', True), ("[1E400]", True), ("```json\n[1]\n```", True), ("[12345678901234567890.123]", True),
    ("[1] [2]", False), ('[1],"x"', False), ("[1]`\r\n", False), ("{'a': 1}", False), ("", False),
])
def test_single_values(spark, text, ok):
    answers = spark.createDataFrame([(1, text)], "request_id bigint, response_text string")
    row = parse_answers(answers).first()
    assert row.ok is ok
    assert row.answer == (text.strip("`json\n") if ok else None)
