"""Approximate candidate pools for large vector catalogs (an IVF-style index).

The distinct catalog vectors are clustered with MLlib k-means on unit-length
vectors (Euclidean distance on unit vectors orders like cosine). A query
probes only its ``n_probe`` most similar cluster centres, found with the same
sparse bucket join as exact retrieval, and is scored exactly against the
vectors of those clusters. The vectors of the first ``2 x pool`` catalog rows
are always scored as well, so every query still receives ``min(pool,
catalog rows)`` rows with exact cosines; what can be missed are rows of
unprobed clusters, and ``n_probe`` trades that recall for speed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.hashing import DEFAULT_DIM, dense_to_sparse, sparse_entries
from dermaspark.operators.common import catalog_order_cols, materialize
from dermaspark.operators.retrieval import POOL_SIZE, RetrievalIndex, candidate_rows, computed, index_of, rank_pool

DEFAULT_CLUSTERS = 32
DEFAULT_PROBES = 6
DEFAULT_SEED = 42


def _norms(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias(f"_{key}_norm"))


def cluster_vectors(sets: DataFrame, n_clusters: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED):
    """``(assignments(set_key, cluster), centre_entries(cluster, bucket, weight))``."""
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    unit = F.transform("embedding", lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))
    vectors = sets.select("set_key", array_to_vector(unit).alias("features"))
    k = max(1, min(n_clusters, vectors.count()))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(vectors)
    assignments = model.transform(vectors).select("set_key", "cluster")
    # k centre vectors of the model's dimension: bounded by the parameters.
    centres = sets.sparkSession.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, embedding array<double>")
    return assignments, dense_to_sparse(centres, "cluster", "embedding")


def approx_pools(queries: DataFrame, catalog: DataFrame | RetrievalIndex, pool: int = POOL_SIZE,
                 n_clusters: int = DEFAULT_CLUSTERS, n_probe: int = DEFAULT_PROBES, dim: int = DEFAULT_DIM,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Approximate top ``pool`` rows per distinct ``query_text``; same columns as exact pools."""
    index = catalog if isinstance(catalog, RetrievalIndex) else computed(index_of(catalog, pool))
    texts = materialize(queries.select("query_text").distinct())
    q_entries = sparse_entries(texts, "query_text", "query_text", dim)
    s_entries = dense_to_sparse(index.sets, "set_key", "embedding")
    assignments, centre_entries = cluster_vectors(index.sets, n_clusters, seed)

    centre_dots = (
        q_entries.join(centre_entries.withColumnRenamed("weight", "wc"), "bucket")
        .groupBy("query_text", "cluster").agg(F.sum(F.col("weight") * F.col("wc")).alias("dot"))
    )
    w = Window.partitionBy("query_text").orderBy(F.col("dot").desc(), "cluster")
    probes = centre_dots.where(F.col("dot") > 0).withColumn("_p", F.row_number().over(w)).where(F.col("_p") <= n_probe)
    probed = probes.join(assignments, "cluster").select("query_text", "set_key")

    # Sets of the first 2 x pool rows: at most 2 x pool keys, a proven bound.
    head_sets = (index.first_rows.orderBy(*catalog_order_cols()).limit(2 * pool).select("set_key").distinct())
    always = texts.crossJoin(F.broadcast(head_sets))
    cands = materialize(probed.unionByName(always).distinct())

    dots = (
        q_entries.join(cands, "query_text")
        .join(s_entries.withColumnRenamed("weight", "ws"), ["set_key", "bucket"])
        .groupBy("query_text", "set_key").agg(F.sum(F.col("weight") * F.col("ws")).alias("dot"))
    )
    scored = (
        cands.join(dots, ["query_text", "set_key"], "left")
        .join(_norms(q_entries, "query_text"), "query_text", "left")
        .join(_norms(s_entries, "set_key"), "set_key", "left")
        .select("query_text", "set_key", F.coalesce(
            F.col("dot") / (F.col("_query_text_norm") * F.col("_set_key_norm")), F.lit(0.0)).alias("sim"))
    )
    sized = scored.join(index.sets.select("set_key", "n_rows"), "set_key")
    count = texts.count()
    return rank_pool(candidate_rows(sized, index, pool, count), index, pool, count)
