"""Joins of item sets by how much they overlap.

The similarity of two sets is the number of items they share divided by the number of
different items in both. Sets are compared through an index of their items, and only
items that can decide are looked up. With the items of every set in one order, rarest
first, two sets that share at least ``m`` items share one among all but the last
``m - 1`` of each. Items that nearly all sets have therefore stand last and are hardly
ever looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.operators.common import materialize

#: Sets that share an item this rare are all compared when looking for a first estimate.
RARE = 30


def jaccard(a: Column, b: Column) -> Column:
    """Similarity of two arrays without repeats, of which at least one has items."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _postings(sets: DataFrame, *others: DataFrame) -> DataFrame:
    """``sets`` (set_id, items) as one row per item: its ``place``, rarest first, the set's ``size`` and the item's frequency ``often``.

    Frequencies count ``others`` too, so that the order is the same in all of them.
    """
    items = sets.select("items")
    for other in others:
        items = items.union(other.select("items"))
    often = items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("often"))
    rows = sets.select("set_id", F.size("items").alias("size"), F.explode("items").alias("item")).join(often, "item")
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy("often", "item")) - 1)


def _least(similarity: Column | float, size: str) -> Column:
    """Items that a set of this size shares with any set at least so similar."""
    return F.ceil(similarity * F.col(size) - 1e-9)


def similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """All pairs of a set of ``left`` and one of ``right`` with a similarity of at least ``least``, which is above 0.

    Both have ``set_id`` and ``items``, an array without repeats or nulls; empty sets
    are similar to nothing. Returns ``left_id``, ``right_id`` and ``similarity``.
    """
    a, b = (
        _postings(own, other).where(F.col("place") <= F.col("size") - _least(F.lit(least), "size"))
        .select("item", F.col("set_id").alias(f"{side}_id"), F.col("size").alias(f"{side}_size"))
        for own, other, side in ((left, right, "left"), (right, left, "right"))
    )
    near = a.join(b, "item").where(_least(F.lit(least), "left_size") <= F.col("right_size")).where(_least(F.lit(least), "right_size") <= F.col("left_size"))
    pairs = near.select("left_id", "right_id").distinct()
    return _compared(pairs, left, right).where(F.col("similarity") >= least)


def _compared(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        pairs.join(left.select(F.col("set_id").alias("left_id"), F.col("items").alias("left_items")), "left_id")
        .join(right.select(F.col("set_id").alias("right_id"), F.col("items").alias("right_items")), "right_id")
        .select("left_id", "right_id", jaccard(F.col("left_items"), F.col("right_items")).alias("similarity"),
                F.size(F.array_intersect("left_items", "right_items")).cast("bigint").alias("shared"))
    )


def _first(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members of other sets for each set, as ``rank`` says."""
    best = Window.partitionBy("left_id").orderBy(F.desc("similarity"), "member")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def most_similar(members: DataFrame, k: int = 3) -> DataFrame:
    """For each member the ``k`` others with the most similar items, of equal ones the first in order.

    ``members`` has ``member``, each once, and ``items``, an array without repeats or
    nulls. Those that share nothing are never paired. Returns ``member``, ``rank``,
    ``other``, ``shared`` and ``similarity``.

    Members with equal items are one set, which offers its first ``k + 1`` members. A
    first estimate compares each set with the smallest sets that have one of its items,
    which are the best of those that share just that item, and with all that share a
    rare one. The ``k``-th best similarity found so far tells how many items a better
    set must share, two at least, and so which items need not be looked up.
    """
    items = F.array_sort("items")
    members = materialize(members.where(F.size("items") > 0).select("member", items.alias("items")))
    place = F.row_number().over(Window.partitionBy("items").orderBy("member"))
    heads = materialize(
        members.withColumn("place", place).where(F.col("place") <= k + 1)
        .groupBy("items").agg(F.min("member").alias("set_id"), F.array_sort(F.collect_list("member")).alias("heads")))
    postings = materialize(_postings(heads))

    smallest = F.row_number().over(Window.partitionBy("item").orderBy("size", "set_id"))
    offered = postings.withColumn("smallest", smallest).where((F.col("smallest") <= k + 1) | (F.col("often") <= RARE))
    other = offered.select("item", F.col("set_id").alias("right_id"))
    left = postings.select("item", F.col("set_id").alias("left_id"), "place", F.col("size").alias("left_size"))
    known = materialize(_compared(left.join(other, "item").where("left_id <> right_id").select("left_id", "right_id").distinct(), heads, heads))

    offers = heads.select(F.col("set_id").alias("right_id"), F.explode("heads").alias("member"))
    kth = _first(known.join(offers, "right_id"), k).where(F.col("rank") == k).select("left_id", F.col("similarity").alias("kth"))
    needed = F.greatest(F.lit(2), _least(F.coalesce("kth", F.lit(0.0)), "left_size"))
    # A set with enough members of its own has found its best.
    open_sets = heads.where(F.size("heads") <= k).select(F.col("set_id").alias("left_id"))
    right = postings.select("item", F.col("set_id").alias("right_id"), F.col("size").alias("right_size"), F.col("place").alias("right_place"))
    rest = F.least(F.col("left_size") - F.col("place"), F.col("right_size") - F.col("right_place"))
    more = (
        left.join(open_sets, "left_id").join(kth, "left_id", "left").withColumn("needed", needed).where(F.col("place") <= F.col("left_size") - F.col("needed"))
        .join(right, "item").where("left_id <> right_id")
        # An item that is the first one shared leaves ``rest`` items to share at most.
        .where((rest >= F.col("needed")) & (rest + 1e-9 >= F.coalesce("kth", F.lit(0.0)) * (F.col("left_size") + F.col("right_size") - rest)))
        .select("left_id", "right_id").distinct().join(known, ["left_id", "right_id"], "left_anti")
    )
    found = _first(known.unionByName(_compared(more, heads, heads)).join(offers, "right_id"), k)
    equal = heads.select(F.col("set_id").alias("left_id"), F.explode("heads").alias("member"), F.size("items").cast("bigint").alias("shared"), F.lit(1.0).alias("similarity"))
    sets = members.join(heads.select("items", F.col("set_id").alias("left_id")), "items").select(F.col("member").alias("own"), "left_id")
    best = Window.partitionBy("own").orderBy(F.desc("similarity"), "member")
    rows = sets.join(found.select(*equal.columns).unionByName(equal), "left_id").where("own <> member").withColumn("rank", F.row_number().over(best))
    return rows.where(F.col("rank") <= k).select(F.col("own").alias("member"), "rank", F.col("member").alias("other"), "shared", "similarity")
