"""A caller-supplied encoder plugs into retrieval; a made-up encoder that
reproduces the default hashed encoder must give the default results."""

import hashlib
import os
import re
import sys

import numpy as np
from pyspark import cloudpickle

from helpers import assert_same_rows

from dermaspark.operators import encoders
from dermaspark.operators import requests as request_ops
from dermaspark.plans import jobs
from dermaspark.sources.tables import Inputs


# Python workers cannot import this test module: ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hashed_model():
    """Made up for the test: a 'model' that counts md5 word buckets, like the default encoder."""

    def predict(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), 512), dtype=np.float32)
        for i, t in enumerate(texts):
            for w in re.findall(r"[a-z0-9]+", str(t).lower()):
                out[i, int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 512] += 1
        return out

    return predict


def test_model_encoder_path_matches_default(spark, data_dir):
    f = os.path.join(data_dir, "sf0.01")
    catalog = jobs.saved_catalog(spark, f)
    reqs = request_ops.ranking_requests(request_ops.normalize_api(Inputs(spark, f).requests()))
    got = encoders.recommend_with_encoder(reqs, catalog, hashed_model).collect()
    exp = jobs.recommend(spark, f).collect()
    assert_same_rows(got, exp, ["request_id", "rank", "review_seq", "product_id", "sim_score", "total_score"])
