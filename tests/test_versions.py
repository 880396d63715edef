"""Comparison of catalog versions against counters of rows."""

import random
from collections import Counter

from dermaspark.operators.versions import compare_versions


def plain(old, new, columns):
    out = {}
    for product in {r[0] for r in old + new}:
        a, b = (Counter(r for r in rows if r[0] == product) for rows in (old, new))
        if a != b:
            differs = sorted(c for i, c in enumerate(columns) if Counter(r[i] for r in a.elements()) != Counter(r[i] for r in b.elements()))
            change = "added" if not a else "removed" if not b else "changed"
            out[product] = (change, a.total(), b.total(), (a - b).total(), (b - a).total(), differs if change == "changed" else [])
    return out


def test_versions_compare_as_multisets(spark):
    pick, columns = random.Random(4), ("product_id", "seq", "name", "price", "tags")
    make = lambda: (f"p{pick.randrange(40)}", pick.randrange(2), pick.choice(["a", "b", None]), pick.choice([1.0, None]), pick.choice([("x",), ("x", "y"), ()]))
    old = [make() for _ in range(150)]
    new = [r for r in old if r[0] not in ("p1", "p2")][:-25] + [("new", 1, None, None, ())] * 2 + old[:5]
    old += [("gone", 1, "a", 1.0, ()), ("swap", 1, "a", 1.0, ()), ("swap", 2, "b", 1.0, ())]
    new += [("swap", 1, "b", 1.0, ()), ("swap", 2, "a", 1.0, ())]
    a, b = (spark.createDataFrame([(*r[:4], list(r[4]), "z") for r in rows], "product_id string, seq int, name string, price double, tags array<string>, side string").repartition(3)
            for rows in (old, new))
    got = {r[0]: tuple(r)[1:] for r in compare_versions(a, b, columns).collect()}
    want = plain(old, new, columns)
    assert got == want and want["swap"][-1] == [] and want["gone"][0] == "removed" and want["new"][0] == "added"
    assert compare_versions(a, a.union(a.limit(0)), columns).count() == 0
