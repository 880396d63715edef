"""Compare two versions of a catalog before the newer one goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.operators.catalog import BASE_COLUMNS

COMPARED = ("review_seq", *BASE_COLUMNS, "review_sentiment", "ingredient_list", "concerns")


def compare_versions(old: DataFrame, new: DataFrame, columns: tuple[str, ...] = COMPARED) -> DataFrame:
    """One row per product whose rows are not the same in both versions, however often they repeat.

    Returns ``product_id``, ``change`` (added, removed or changed), ``rows_before``,
    ``rows_after``, ``rows_removed``, ``rows_added`` and ``changed_columns``, the columns
    whose values over the product's rows differ, as often as they occur: with another
    number of rows all do. It is empty for added and removed products. ``columns`` are
    compared, including ``product_id``.

    Rows are told apart by two hashes of 64 bits. Equal rows are counted before anything
    is shuffled by product, so a product with most of the rows costs no more. A column
    has the same values in both versions if the hashes of its values, counted up for one
    and down for the other, add up to 0.
    """
    sides = (version.select(*columns, F.lit(side).alias("side")) for version, side in ((old, -1), (new, 1)))
    rows = next(sides).unionByName(next(sides))
    value = {c: F.xxhash64(F.lit(c), F.coalesce(F.hash(F.col(c).isNull()), F.lit(0)), c) for c in columns}
    hashed = rows.select("product_id", "side", F.xxhash64(*columns).alias("first"), F.xxhash64(F.lit(1), *(value[c] for c in columns)).alias("second"),
                         *(value[c].alias(f"hash_{c}") for c in columns))
    counted = hashed.groupBy("product_id", "first", "second").agg(
        F.sum("side").alias("surplus"), F.count_if(F.col("side") < 0).alias("before"), F.count_if(F.col("side") > 0).alias("after"),
        *(F.any_value(f"hash_{c}").alias(f"hash_{c}") for c in columns))
    differs = [F.when(F.sum(F.col("surplus") * F.col(f"hash_{c}").cast("decimal(20,0)")) != 0, F.lit(c)) for c in sorted(columns)]
    products = counted.groupBy("product_id").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("surplus", F.lit(0))).alias("rows_added"),
        F.array_compact(F.array(*differs)).alias("columns"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return products.where("rows_removed + rows_added > 0").withColumn("change", change).select(
        "product_id", "change", "rows_before", "rows_after", "rows_removed", "rows_added",
        F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
