"""Cosines of query texts and concern sets, scored in blocks by matrix products.

Queries and concern sets are laid out in blocks, and each pair of blocks is scored by
one matrix product. A block passes on only the sets that can still reach the pool, so
what is merged per query stays small however many sets there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, about; also the queries whose candidate rows one task ranks.
BLOCK = 1000


def block_count(rows: int) -> int:
    """Blocks that hold ``rows`` rows."""
    return max(1, -(-rows // BLOCK))


def _blocks(vectors: DataFrame, number: int, key: str, *extra: str) -> DataFrame:
    """``vectors`` (key, embedding) in ``number`` rows, which as many tasks can work on."""
    columns = [F.collect_list(F.struct(key, *extra, "embedding")).alias("_all")]
    dealt = vectors.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(number))).repartition(number, "_block")
    return dealt.groupBy("_block").agg(*columns).select(
        *(F.col("_all")[c].alias(c) for c in (key, *extra)), F.flatten(F.col("_all")["embedding"]).alias(f"{key}_vectors"))


def _matrix(values: pa.ListScalar, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors from their flattened values, and their lengths; a null vector has length 1."""
    matrix = values.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    size = np.sqrt((matrix * matrix).sum(axis=1))
    return matrix, np.where(size > 0, size, 1)


def _score(pool: int, above: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts, sets, rows = (batch[c][i].values for c in ("query_text", "set_key", "n_rows"))
                queries, query_sizes = _matrix(batch["query_text_vectors"][i], len(texts))
                others, set_sizes = _matrix(batch["set_key_vectors"][i], len(sets))
                scores = (queries @ others.T) / (query_sizes[:, None] * set_sizes)
                order = np.argsort(-scores, axis=1)
                own = rows.to_numpy()[order]
                # The last set that may reach the pool, and all that are about as similar.
                last = np.count_nonzero(np.cumsum(own, axis=1) - own < pool, axis=1) - 1
                every = np.arange(len(texts))
                query, kept = np.nonzero((scores >= scores[every, order[every, last]][:, None] - 1e-9) & (scores > above))
                yield pa.RecordBatch.from_arrays(
                    [texts.take(pa.array(query)), sets.take(pa.array(kept)), pa.array(scores[query, kept]), rows.take(pa.array(kept))],
                    ["query_text", "set_key", "sim", "n_rows"])
    return run


def scored_sets(queries: DataFrame, texts: int, sets: DataFrame, pool: int, above: float = -np.inf) -> DataFrame:
    """``(query_text, set_key, sim, n_rows)``: for each query the sets that can reach its pool.

    ``queries`` (query_text, embedding) has about ``texts`` rows. A set is left out only if
    more similar ones hold ``pool`` rows, or if its cosine is not over ``above``.
    """
    pairs = _blocks(queries, block_count(texts), "query_text").crossJoin(
        _blocks(sets, block_count(sets.count()), "set_key", "n_rows"))
    return pairs.mapInArrow(_score(pool, above), "query_text string, set_key string, sim double, n_rows bigint")


def dense_vectors(entries: DataFrame, dim: int) -> DataFrame:
    """``(query_text, embedding)`` of ``dim`` values from sparse ``(query_text, bucket, weight)`` entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.zeros((batch.num_rows, dim))
            rows = np.repeat(np.arange(batch.num_rows), batch["size"].to_numpy())
            matrix[rows, batch["bucket"].flatten().to_numpy()] = batch["weight"].flatten().to_numpy()
            ends = pa.array(np.arange(0, matrix.size + 1, dim, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["query_text"], pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))], ["query_text", "embedding"])

    packed = entries.groupBy("query_text").agg(F.collect_list(F.struct("bucket", "weight")).alias("_e"))
    columns = [F.size("_e").alias("size"), F.col("_e.bucket").alias("bucket"), F.col("_e.weight").alias("weight")]
    return packed.select("query_text", *columns).mapInArrow(run, "query_text string, embedding array<double>")
