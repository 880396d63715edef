"""Caller-supplied text encoders (for example a pretrained sentence model).

The model runs in Python workers through ``predict_batch_udf``: Arrow batches
of ``batch_size`` texts, the model loaded once per worker. Texts are embedded
once per distinct value and joined back, so the model sees each concern set
and each query text once.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermaspark.operators import retrieval
from dermaspark.operators.dense import dense_pools

DEFAULT_BATCH = 32

PredictFn = Callable[[np.ndarray], np.ndarray]


def text_encoder(make_predict_fn: Callable[[], PredictFn], batch_size: int = DEFAULT_BATCH) -> Callable[[Column], Column]:
    """The model as a function from a text column to its embedding.

    ``make_predict_fn`` is called once per Python worker and returns a function
    mapping a 1-d array of strings to a 2-d float array (one row per text).
    """
    from pyspark.ml.functions import predict_batch_udf

    return predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)


def recommend_with_encoder(requests: DataFrame, catalog: DataFrame, make_predict_fn: Callable[[], PredictFn],
                           batch_size: int = DEFAULT_BATCH, pool: int = retrieval.POOL_SIZE,
                           top_k: int = retrieval.TOP_K) -> DataFrame:
    """Recommend with the caller's encoder for both catalog and query texts.

    Ranking rules are those of ``retrieval.recommend_rows``; only the vectors
    change.
    """
    encode = text_encoder(make_predict_fn, batch_size)
    index = retrieval.computed(retrieval.index_of(catalog, pool, encode))
    texts = requests.select("query_text").where("query_text IS NOT NULL").distinct()
    vectors = texts.withColumn("embedding", encode(F.col("query_text")))
    return retrieval.recommend_rows(requests, index, pool, top_k, pools=dense_pools(vectors, index, pool))
