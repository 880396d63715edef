"""Labelled documents for training, apart from those held out for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out.
FOLDS = 5
#: Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart for testing; its id alone decides. Null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and ``label`` (0.0 or 1.0) of up to ``rows`` documents, picked by a hash of their ids.

    Held-out documents and null labels are left out; of repeated ids the largest label counts.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return (
        known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
