"""Fingerprint documents by threshold-scaled sketches of their shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so it
grows with its text. The sketch of a union is the union of sketches, and what two
sketches share estimates likeness and containment even between texts of very
different length. The smallest hash always stays, so that every text with words
has a sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved

SHINGLE = 5
#: Share of all hashes that a sketch keeps.
FRACTION = 0.25
#: Documents in one sorted block.
BLOCK_ROWS = 5_000
#: Ranges that the ids are first cut into, and the most blocks in each of them.
RANGES = 500


def sketch(text: Column, fraction: float = FRACTION, size: int = SHINGLE) -> Column:
    """Sorted hashes of the ``size``-word shingles of ``text`` that lie below ``fraction``.

    Words are runs of anything but ASCII white space. A text of fewer words is one
    shingle as a whole; one without words, or null, has an empty sketch.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    below = F.lit(int(fraction * 2**64) - 2**63) if fraction < 1 else F.lit(2**63 - 1)

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, size)))

    def kept(own: Column) -> Column:
        low = F.filter(own, lambda h: h < below)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(own)))

    # Each transform of a one-item array names its value, so that it is computed once.
    found = F.transform(F.transform(F.array(words), hashes), kept)[0]
    return F.when(F.length(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", "")) > 0, found).otherwise(F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of two texts' shingles that both have; 1 for two empty sketches."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first sketch."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def serialized(hashes: Column) -> Column:
    """A sketch as a string of 16 hex digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _cuts(parts: int) -> Column:
    """Aggregate: sorted ids among ``key`` that cut the rows into about ``parts`` equal blocks, the largest id last."""
    shares = F.percentile_approx("key", [i / parts for i in range(1, parts + 1)], 100 * RANGES)
    return F.array_sort(F.array_distinct(F.array_append(shares, F.max("key"))))


def with_next(documents: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each document with its sketch and with the text and sketch of the next one.

    ``documents`` has doc_id (whole numbers) and text. Documents follow each other by
    descending doc_id, then by text; a null doc_id is last, and the first document
    follows the last. Returns ``doc_id``, ``text``, ``sketch``, ``next_text`` and
    ``next_sketch``; null texts are empty.

    The rows are cut into blocks of about ``block_rows`` at ids that occur, and the rows
    of such an id also go to the block that they follow. So one shuffle brings neighbours
    together. The ids are cut into ranges first and each range into blocks, so a row is
    only compared with the cuts of its own range, and those of all ranges, at most
    ``RANGES`` squared, can be broadcast.
    """
    least = -(2**63)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("key"))
    blocks = rows.count() // block_rows + 1
    ranges = rows.agg(_cuts(min(RANGES, blocks)).alias("cuts")).first()["cuts"] or []
    ranges = [cut for cut in ranges if cut is not None]

    def below(cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut < F.col("key")))

    rows = rows.withColumn("range", below(F.array(*map(F.lit, ranges)).cast("array<bigint>")))
    cuts = rows.groupBy("range").agg(_cuts(min(RANGES, -(-blocks // RANGES))).alias("cuts"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over at most RANGES rows
    cuts = saved(cuts.withColumn("before", F.coalesce(F.sum(F.size("cuts")).over(earlier), F.lit(0))), "id-cuts")

    block = F.col("before") + below(F.col("cuts"))
    last = F.lit(ranges[-1] if ranges else None)
    visits = F.when(F.array_contains("cuts", F.col("key")), F.array(block, F.when(F.col("key") == last, 0).otherwise(block + 1))).otherwise(F.array(block))
    dealt = rows.join(F.broadcast(cuts), "range").select("doc_id", "text", "key", F.posexplode(visits).alias("visit", "block")).repartition("block")
    order = Window.partitionBy("block").orderBy("visit", F.desc("key"), "text")
    return (
        dealt.withColumn("sketch", sketch(F.col("text")))
        .select("doc_id", "text", "sketch", "visit", F.lead("text").over(order).alias("next_text"), F.lead("sketch").over(order).alias("next_sketch"))
        .where("visit = 0").drop("visit")
    )
