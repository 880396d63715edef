"""Segmented carry-forward: fill each row with the last non-null value before it.

A plain window partitioned by the segment key would put a whole segment (for
example one huge dictionary file) into one task. Here rows are cut into
fixed-size ranges of the order key: the fill runs per (segment, range) in
parallel, and each range receives the value carried in from earlier ranges via
a small per-range table whose size is rows / range_size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE = 65_536


def carry_forward(
    df: DataFrame,
    segment: str,
    order: str,
    value: str,
    out: str,
    range_size: int = DEFAULT_RANGE,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in its segment.

    ``order`` must be a whole-number column unique within a segment.
    """
    rng = "_carry_range"
    with_rng = df.withColumn(rng, F.floor(F.col(order) / F.lit(range_size)))

    within = Window.partitionBy(segment, rng).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_rng.withColumn("_carry_local", F.last(value, ignorenulls=True).over(within))

    per_range = (
        with_rng.groupBy(segment, rng)
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_range_last"))
    )
    before = Window.partitionBy(segment).orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)
    incoming = per_range.select(
        segment, rng, F.last("_range_last", ignorenulls=True).over(before).alias("_carry_in")
    )

    return (
        local.join(incoming, [segment, rng], "left")
        .withColumn(out, F.coalesce(F.col("_carry_local"), F.col("_carry_in")))
        .drop(rng, "_carry_local", "_carry_in")
    )
