"""Shared helpers: catalog order and one-row joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Total order of catalog rows: review number, then the fields that tell
# product fan-out rows apart. Fully identical rows are interchangeable.
CATALOG_ORDER = ("review_seq", "product_name", "brand_name", "price_usd")


def catalog_order_cols(prefix: str | None = None) -> list[Column]:
    """Ascending sort columns of the catalog order."""
    return [F.col(f"{prefix}.{c}" if prefix else c).asc() for c in CATALOG_ORDER]


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting it
    is always bounded.
    """
    return df.crossJoin(F.broadcast(one_row))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small derived tables that several branches of a plan read (for
    example the distinct request combinations): the input is scanned once and
    the result lives in the cluster's shared checkpoint folder, so it survives
    the loss of an executor. Without a checkpoint folder the frame is returned
    unchanged.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)
