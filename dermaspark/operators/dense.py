"""Exact pools by dense vectors whose cosines may be negative."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dermaspark.operators.blocks import scored_sets
from dermaspark.operators.retrieval import POOL_SIZE, RetrievalIndex, candidate_rows, rank_pool


def dense_pools(queries: DataFrame, index: RetrievalIndex, pool: int = POOL_SIZE) -> DataFrame:
    """The ``pool`` catalog rows most similar to each query, as ``retrieval.exact_pools`` gives them.

    ``queries`` has ``query_text``, each once, and ``embedding``; the index's sets have
    embeddings of the same length. Rows of every cosine count, negative ones too.
    """
    texts = queries.count()
    return rank_pool(candidate_rows(scored_sets(queries, texts, index.sets, pool), index, pool, texts), index, pool, texts)
