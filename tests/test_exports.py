"""CSV exports and dictionary text files round-trip to the typed tables."""

import csv
import os
import tempfile

import pandas as pd

from helpers import assert_same_rows

from dermaspark.sources import exports
from dermaspark.sources.tables import Inputs


def _blank_to_none(rows, cols):
    """Missing-value markers (and empty strings) as None, as CSV reading gives them."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        out.append({c: (None if isinstance(d[c], str) and d[c] in exports.NA_MARKERS else d[c]) for c in cols})
    return out


def test_csv_exports_round_trip(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = pd.read_parquet(os.path.join(src, "products.parquet"))
    products.to_csv(os.path.join(tmp, "products.csv"), index=False)
    reviews = pd.read_parquet(os.path.join(src, "reviews.parquet"))
    paths = []
    for shard in sorted(reviews["shard"].unique()):
        part = reviews[reviews["shard"] == shard].drop(columns=["shard"])
        if shard % 2 == 0:
            part = part[list(reversed(part.columns))]  # column order differs between shards
        p = os.path.join(tmp, f"reviews_{shard}.csv")
        part.to_csv(p, index=False, quoting=csv.QUOTE_MINIMAL)
        paths.append(p)

    inputs = Inputs(spark, src)
    got_p = exports.read_products_csv(spark, os.path.join(tmp, "products.csv"))
    cols = [c for c in got_p.columns if c != "updated_at"]
    assert_same_rows(_blank_to_none(got_p.collect(), cols), _blank_to_none(inputs.products().collect(), cols), cols)

    got_r = exports.read_review_shards(spark, paths)
    cols = list(inputs.reviews().columns)
    assert_same_rows(_blank_to_none(got_r.collect(), cols), _blank_to_none(inputs.reviews().collect(), cols), cols)


def test_dictionary_files_round_trip(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = pd.read_parquet(os.path.join(src, "dictionary_lines.parquet")).sort_values(["source_file", "line_no"])
    for name, part in lines.groupby("source_file"):
        with open(os.path.join(tmp, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(part["line"]) + "\n")
    got = exports.read_dictionary_files(spark, tmp).collect()
    assert_same_rows(got, lines.to_dict("records"), ["source_file", "line_no", "line"])


def test_convert_exports_feeds_the_jobs(spark, data_dir):
    from dermaspark.plans import jobs

    src = os.path.join(data_dir, "sf0.01")
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pd.read_parquet(os.path.join(src, "products.parquet")).to_csv(os.path.join(tmp, "products.csv"), index=False)
    pd.read_parquet(os.path.join(src, "reviews.parquet")).to_csv(os.path.join(tmp, "reviews.csv"), index=False)
    dict_dir = os.path.join(tmp, "dictionary")
    os.makedirs(dict_dir)
    lines = pd.read_parquet(os.path.join(src, "dictionary_lines.parquet")).sort_values(["source_file", "line_no"])
    for name, part in lines.groupby("source_file"):
        with open(os.path.join(dict_dir, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(part["line"]) + "\n")
    out = os.path.join(tmp, "inputs")
    exports.convert_exports(spark, os.path.join(tmp, "products.csv"), [os.path.join(tmp, "reviews.csv")],
                            dict_dir, out)
    assert jobs.parse_dictionary(spark, out).count() == jobs.parse_dictionary(spark, src).count()
    assert jobs.base_catalog(spark, out).count() > 0
