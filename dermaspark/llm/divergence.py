"""Audit how far the sources of a corpus diverge in the words they use.

Terms are counted for each group of language and source. The ids of the terms that a
group has equally often form a bitmap, in words of ``BLOCK`` bits. The bitmaps of two
groups combined by AND, and their set bits, give the number of terms for each pair of
counts, so the divergence is computed once per pair of counts instead of once per
term. Terms that one of the groups or both lack follow by complement.

Ids follow the frequency of terms, so that rare terms, which have few different
counts, share their bitmaps, and frequent ones are spread over many blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved

#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
BLOCK = 64
#: Different terms that a task counts before it passes them on, and bytes of a text that it splits at a time.
COUNTED, CHUNK_BYTES = 200_000, 1 << 20

_SPACE = ord(" ")
#: A-Z in lower case; all other bytes but a-z and those of non-ASCII characters end a term.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else _SPACE for b in range(256))


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    data, start = text.encode().translate(_LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term and group, pre-aggregated; each group also has a row without a term."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms = [None, *(term.decode() for term in own)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                 pa.array([0, *own.values()]), pa.array([0, *map(documents[lang, source].__getitem__, own)])],
                ["lang", "source", "term", "count", "documents"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            own, seen = counts[lang, source], set()
            held -= len(own)
            for terms in _terms(text):
                own.update(terms)
                seen.update(terms)
            documents[lang, source].update(seen)
            held += len(own)
            if held > COUNTED:
                yield from rows()
                held = 0
    yield from rows()


def _whole(a: Column, b: Column) -> Column:
    """The whole part of a / b, exactly."""
    return F.call_function("div", a, b)


def _share(count: Column) -> Column:
    """The smoothed share of a term with ``count`` occurrences in a group of ``size`` ones of ``terms`` terms."""
    return 1 + _whole((count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), (F.col("size") + 2 * F.col("terms")).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    return _whole((p - q) * (p - q), p + q)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed gaps of all pairs of sources of each language.

    ``levels`` has the bitmap ``bits`` of each group, block and share; ``groups`` has
    the share ``none`` of a term that a group lacks, and the language's ``terms``.
    """
    a, b = (groups.select("lang", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "none")), *extra) for side, extra in (("a", ["terms"]), ("b", [])))
    pairs = a.join(b, "lang").where("source_a <> source_b")
    neither = _gap(F.col("none_a"), F.col("none_b"))

    # Terms that only one group is known to have, as if the other lacked them all.
    sizes = levels.groupBy("lang", "source", "share").agg(F.sum(F.bit_count("bits")).alias("number"))
    alone = (
        sizes.withColumnRenamed("source", "source_a").join(pairs, ["lang", "source_a"])
        .groupBy("lang", "source_a", "source_b").agg(F.sum(F.col("number") * (_gap(F.col("share"), F.col("none_b")) - neither)).alias("value"))
    )
    alone = alone.union(alone.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))

    # Terms that both have: their gap in place of what the sums above took for them.
    left, right = (levels.select("lang", "block", *(F.col(c).alias(f"{c}_{side}") for c in ("source", "none", "share", "bits"))) for side in "ab")
    p, q = F.col("share_a"), F.col("share_b")
    both = (
        left.join(right, ["lang", "block"]).where("source_a < source_b")
        .withColumn("number", F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))).where("number > 0")
        .groupBy("lang", "source_a", "source_b")
        .agg(F.sum(F.col("number") * (_gap(p, q) - _gap(p, F.col("none_b")) - _gap(F.col("none_a"), q) + neither)).alias("value"))
    )
    both = both.union(both.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "value"))
    return (
        pairs.select("lang", "source_a", "source_b", (F.col("terms") * F.coalesce(neither, F.lit(0))).alias("value")).union(alone).union(both)
        .groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))
    )


def audit_sources(documents: DataFrame, least_documents: int = 10, leading: int = 10) -> DataFrame:
    """How far each source's words are from those of the other sources of its language.

    ``documents`` has text, lang and source; nulls count as empty strings, repeated
    rows as documents of their own, and other columns are ignored. Terms are runs of
    letters and non-ASCII characters, with A-Z in lower case. A language keeps those in
    at least ``least_documents`` of its documents. The share p of a term in a group is
    1 + floor(10**9 * (count + 2) / (all occurrences + 2 * terms)), and the gap of two
    shares is floor((p - q)**2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has a row for each other source of the language, with the summed gaps of
    all terms, or 0 where no term is kept. Part ``term`` has the ``leading`` terms that
    the source uses more than its language as a whole. Equal values are ordered by item.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = documents.select(*text).mapInArrow(_count, "lang string, source string, term string, count bigint, documents bigint")
    counts = saved(counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")

    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"))
    terms = terms.where(F.col("documents") >= least_documents).select("lang", "term", "total")
    terms = terms.repartitionByRange("lang", F.desc("total"), "term").sortWithinPartitions("lang", F.desc("total"), "term")
    terms = saved(terms.withColumn("id", F.monotonically_increasing_id()), "terms")
    own = saved(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "id", "count", "total"), "own-terms")

    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total"))
    sizes = own.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = (
        counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("terms", F.lit(0)).alias("terms"), "total")
    )
    groups = saved(groups.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0)))), "source-groups")

    levels = own.groupBy("lang", "source", "count", _whole(F.col("id"), F.lit(BLOCK)).alias("block")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(id % {BLOCK} as int))")).alias("bits"))
    levels = levels.join(groups, ["lang", "source"]).select("lang", "source", "block", _share(F.col("count")).alias("share"), "none", "bits")

    p, q = F.col("share"), F.col("whole")
    leaders = own.drop("total").withColumnRenamed("term", "item").join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count")))
    whole = terms.join(languages.withColumnRenamed("total", "size"), "lang").select("id", _share(F.col("total")).alias("whole"))
    leaders = _ranked(leaders.join(whole, "id").where(p > q).withColumn("value", _gap(p, q)), "term").where(F.col("rank") <= leading)
    return _ranked(_pairs(saved(levels, "count-levels"), groups), "pair").union(leaders)
