"""Comparison helpers for tests: multisets of rows with float tolerance."""

from __future__ import annotations

import json
import math

import duckdb

from dermaspark import oracles
from dermaspark.plans import jobs

TABLES = ["products", "reviews", "dictionary_lines", "lexicon", "requests", "form_requests", "model_answers"]


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v, digits):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, digits))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x, digits) for x in v))
    return ("v", repr(v))


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def as_multiset(rows, columns, digits=6):
    out = []
    for r in rows:
        get = (lambda c: r[c]) if isinstance(r, dict) else (lambda c: getattr(r, c))
        out.append(tuple(_plain(get(c)) for c in columns))
    return sorted(out, key=lambda t: tuple(_sort_key(v, digits) for v in t))


def assert_same_rows(actual_rows, expected_rows, columns, digits=9):
    """Same rows as multisets; floats equal to a relative/absolute 10**-digits."""
    tol = 10.0 ** -digits
    a = as_multiset(actual_rows, columns)
    e = as_multiset(expected_rows, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, tol), f"\nactual   {x}\nexpected {y}"


def run_statement(folder, name):
    """Rows of a job's SQL statement, run by DuckDB over the tables of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(oracles.statement(name))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def parsed_answers(spark, folder):
    """Whether each request's answer is valid, and its value, as the parsing job finds them."""
    return {r.request_id: (r.ok, json.loads(r.answer) if r.ok else None) for r in jobs.parse_model_answers(spark, folder).collect()}
