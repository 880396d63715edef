"""Substring containment as an equi-join (a q-gram index join).

"Term occurs inside token" is a theta condition; evaluated as a nested loop it
costs tokens x terms. A term of length >= Q occurs in a token only if the
term's first Q characters occur in the token, so every token is expanded into
its Q-grams (one row per position), joined with the terms on their first Q
characters, and each candidate pair is verified with ``contains``. Terms
shorter than Q are matched exactly against the token's substrings of length
1..Q-1. Both joins are ordinary equi-joins that partition, spill and split
skewed keys like any other; nothing is broadcast or compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 4


def _of_length(col: str, k: int):
    return lambda s: F.substr(F.col(col), s, F.lit(k))


def _pieces(col: str, lengths: range) -> F.Column:
    """Array of all substrings of ``col`` whose length is in ``lengths``."""
    n = F.length(F.col(col))
    per_len = [F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(0))), _of_length(col, k)) for k in lengths]
    return F.array_distinct(F.filter(F.flatten(F.array(*per_len)), lambda p: F.length(p) > 0))


def contained_pairs(tokens: DataFrame, token: str, terms: DataFrame, term: str, q: int = Q) -> DataFrame:
    """Distinct (token, term) where ``term`` is a substring of ``token``.

    Empty tokens and empty terms match nothing.
    """
    toks = tokens.select(token).where(F.length(token) > 0).distinct()
    ts = terms.select(term).where(F.length(term) > 0).distinct()

    grams = toks.select(token, F.explode(_pieces(token, range(q, q + 1))).alias("_key"))
    long_terms = ts.where(F.length(term) >= q).withColumn("_key", F.substr(F.col(term), F.lit(1), F.lit(q)))
    long_pairs = (
        grams.join(long_terms, "_key")
        .where(F.col(token).contains(F.col(term)))
        .select(token, term)
    )

    short = toks.select(token, F.explode(_pieces(token, range(1, q))).alias(term))
    short_pairs = short.join(ts.where(F.length(term) < q), term).select(token, term)
    return long_pairs.unionByName(short_pairs).distinct()
