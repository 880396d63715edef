"""Intermediate tables in the shared checkpoint folder, and bounded hash filters."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.sources.storage import work_root

FILTER_BITS = 27


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below the folder that all executors share."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and plans that read the table several times compute it once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap over the top ``bits`` bits of the 64-bit hashes in ``column``.

    It takes at most 2**bits / 8 bytes (16 MB by default) however many hashes
    there are, so it may be broadcast. A clear bit proves that a hash is
    absent; a set bit must be confirmed by a join.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (
        hashes.where(F.col(column).isNotNull())
        .select(slot.alias("slot"))
        .select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether ``hash_filter`` saw its top bits."""
    slot = hashes >> np.uint64(64 - (table.size.bit_length() - 1 + 6))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

