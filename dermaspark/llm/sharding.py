"""Assign rows to shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions. A row descends from the root; at each
level it draws a hash for every child, and the child with the smallest
``-ln(hash) / weight`` takes it, so children get rows in proportion to the weight
below them. When a weight changes, draws at other nodes stay as they were: rows
move only into or out of the subtree that changed. A shard added in a region of
its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers.
NUMBERED_ROWS = 100_000


@dataclass(frozen=True)
class Shard:
    """A shard's number, place and share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards, numbered from 0, filling ``racks`` of ``shards_per_rack`` in each region."""
    return [Shard(n, f"region{n // (racks * shards_per_rack)}", f"rack{n // shards_per_rack}") for n in range(shards)]


def _draw(key: Column, node: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``; each (key, node) has its own."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node)), 11)
    return -F.log((bits + 0.5) * 2.0**-53) / weight


def choose_shard(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard in ``tree`` that takes ``key``; a null key is a key like others."""
    def descend(shards: list[Shard], levels: list, path: str) -> Column:
        if not levels:
            return F.lit(shards[0].number)
        below: dict[str, list[Shard]] = {}
        for shard in shards:
            below.setdefault(str(levels[0](shard)), []).append(shard)
        children = [(f"{path}/{name}", own) for name, own in below.items()]
        chosen = [descend(own, levels[1:], node) for node, own in children]
        if len(chosen) == 1:
            return chosen[0]
        draws = [F.struct(_draw(key, node, sum(s.weight for s in own)).alias("draw"), F.lit(i).alias("child")) for i, (node, own) in enumerate(children)]
        child = F.least(*draws)["child"]
        out = F.when(child == 0, chosen[0])
        for i, value in enumerate(chosen[1:], 1):
            out = out.when(child == i, value)
        return out

    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("no shard has a weight above 0")
    return descend(tree, [lambda s: s.region, lambda s: s.rack, lambda s: s.number], "")


def number_rows(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """``rows`` with a number from 0 without gaps within each ``group``, in column ``name``.

    Each group is cut into parts by a hash of ``key``; a part's rows are numbered
    in one task, after those of the parts before it. So no task sees a whole group.
    """
    parts = F.lit(rows.count() // NUMBERED_ROWS + 1)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(key), parts))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_part").agg(F.count("*").alias("_rows")).withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)) - 1
    return (
        rows.withColumn("_place", place).join(starts.drop("_rows"), [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")
    )


def assign_shards(documents: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """The shard of every document under ``tree``, its slot there, and its shard under ``grown``.

    ``documents`` has doc_id and text. Returns ``doc_id``, ``size`` (UTF-8 bytes of
    the text and one more), ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps
    in each shard) and ``grown_shard``. The doc_id alone decides, so repeated ids go
    to one shard and null ids to one as well. A null text counts as an empty one.
    Other columns are ignored.
    """
    key = F.col("doc_id")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        key, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        choose_shard(key, tree).alias("shard"), choose_shard(key, grown).alias("grown_shard"))
    return number_rows(rows, "shard", "doc_id", "slot")
