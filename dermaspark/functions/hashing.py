"""Hashed bag-of-words text encoder (feature hashing).

Each text is lowercased; its words are maximal runs of [a-z0-9]; a word adds 1
to bucket ``uint32(first 8 hex digits of md5(word)) mod dim``. The encoder is
deterministic across engines and processes and needs no model files.

Two shapes are offered: a dense ``array<float>`` (the stored embedding) and a
sparse long table ``(key, bucket, weight)`` used by the similarity join, which
only touches buckets two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DIM = 512


def word_buckets(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Array of bucket ids, one per word occurrence."""
    words = F.regexp_extract_all(F.lower(text), F.lit("([a-z0-9]+)"), 1)
    return F.transform(
        words,
        lambda w: F.pmod(F.conv(F.substring(F.md5(w), 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int"),
    )


def dense_embedding(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Dense ``array<float>`` of bucket counts."""
    buckets = word_buckets(text, dim)
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.size(F.filter(buckets, lambda b: b == i)).cast("float"),
    )


def sparse_entries(df: DataFrame, key: str, text: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Explode texts into ``(key, bucket, weight)`` rows of non-zero counts."""
    return (
        df.select(key, F.explode(word_buckets(F.col(text), dim)).alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def dense_to_sparse(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Turn a dense vector column into ``(key, bucket, weight)`` non-zero rows."""
    return (
        df.select(key, F.posexplode(vector).alias("bucket", "weight"))
        .where(F.col("weight") != 0)
        .select(key, F.col("bucket").cast("int"), F.col("weight").cast("double"))
    )
