"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides keep, of every ``window - gram + 1`` consecutive hashes of ``gram``
words, the smallest. The choice depends on those words alone, so any passage of
``window`` words that a document shares with a benchmark item leaves a common
fingerprint, and a join on it finds every such passage. Each match is then
extended word by word to both sides; only runs of at least ``window`` equal
words count.

An item of fewer words than a window is one passage as a whole and is looked up
by the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.llm.storage import hash_filter, may_hold, saved
from dermaspark.llm.words import ALPHANUMERIC, Words, mix, shingles, split_words

WINDOW, GRAM = 10, 5

#: ``size`` is 0 for a fingerprint, else the words of a whole short passage.
_MARKS = "array<struct<size int, hash bigint, at int, around array<bigint>>>"


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours; the result is ``width - 1`` shorter."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[: len(x) - step], x[step:])
        done += step
    return x


def _fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions whose ``gram``-word hash is the smallest of some window, and the hashes."""
    grams, _ = shingles(words, gram)
    if len(grams) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    _, whole = shingles(words, window)
    width = window - gram + 1
    least = _sliding(grams, width, np.minimum)
    least[~whole[: len(least)]] = 0  # such a window spans two texts
    edge = np.zeros(width - 1, dtype=np.uint64)
    most = _sliding(np.concatenate([edge, least])[: len(grams) + width - 1], width, np.maximum)
    at = np.flatnonzero((grams[: len(most)] == most) & (most > 0))
    return at, grams[at]


def _marks(words: Words, window: int, gram: int, short: list[int], wanted: np.ndarray | None, beyond: int) -> pa.Array:
    """For each text, its fingerprints and its passages of ``short`` sizes, if ``wanted`` may hold them.

    ``around`` has the hashes of a fingerprint's words and of the ``window - gram``
    words on either side, with ``beyond`` in places outside the text.
    """
    reach, parts = window - gram, []
    at, hashes = _fingerprints(words, window, gram)
    for size, at, hashes in [(0, at, hashes), *((n, *_passages(words, n)) for n in short)]:
        if wanted is not None:
            kept = may_hold(wanted, hashes)
            at, hashes = at[kept], hashes[kept]
        parts.append((np.full(len(at), size, dtype=np.int32), hashes, at))
    size, hashes, at = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(at, kind="stable")
    size, hashes, at = size[order], hashes[order], at[order]
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    spots = at[:, None] + np.arange(-reach, gram + reach)
    inside = (spots >= words.bounds[owner][:, None]) & (spots < words.bounds[owner + 1][:, None])
    around = np.full(spots.shape, beyond, dtype=np.uint64)
    around[inside] = words.hashes[spots[inside]]
    wide = np.arange(len(at) + 1, dtype=np.int32) * np.int32(gram + 2 * reach)
    rows = pa.StructArray.from_arrays(
        [pa.array(size), pa.array(hashes.view(np.int64)), pa.array((at - words.bounds[owner]).astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(wide), pa.array(around.ravel().view(np.int64)))],
        ["size", "hash", "at", "around"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.bounds).astype(np.int32)), rows)


def _passages(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, valid = shingles(words, size)
    at = np.flatnonzero(valid)
    return at, mix(hashes[at] + np.uint64(size))


def _marked(texts: DataFrame, window: int, gram: int, short: list[int], wanted: np.ndarray | None, beyond: int) -> DataFrame:
    """``texts`` (row, id, text) with n_words and marks in place of text."""
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], ALPHANUMERIC):
                own = batch.slice(words.first, len(words.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own["row"], own["id"], pa.array(np.diff(words.bounds)),
                     _marks(words, window, gram, short, shared and shared.value, beyond)],
                    ["row", "id", "n_words", "marks"])

    return texts.mapInArrow(mark, f"row bigint, id {texts.schema['id'].dataType.simpleString()}, n_words bigint, marks {_MARKS}")


def _run(equal: Column) -> Column:
    """Length of the run of true values that ends an array."""
    return F.aggregate(equal, F.lit(0), lambda n, same: F.when(same, n + 1).otherwise(0))


def _covered(spans: DataFrame) -> DataFrame:
    """``n_hit``, the different places that the spans (first, last) of each ``row`` cover."""
    earlier = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest("first", F.max("last").over(earlier) + 1)  # ``greatest`` skips nulls
    return spans.select("row", F.greatest(F.col("last") - new + 1, F.lit(0)).alias("added")).groupBy("row").agg(F.sum("added").alias("n_hit"))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of ``documents`` (doc_id, text) that lie in passages of ``benchmark`` (item_id, text).

    Returns for each row of ``documents`` its doc_id, ``n_words``, ``n_hit``
    (words inside any shared run of ``window`` words, or inside a copy of a whole
    shorter item) and ``items`` (the distinct item_ids found, as sorted strings).
    Words are runs of ASCII letters, digits and non-ASCII characters, in any case.

    Null and empty texts have no words and match nothing. Repeated documents each
    get a row; a null item_id marks words as hit but is not listed. Other columns
    are ignored.
    """
    row = F.monotonically_increasing_id().alias("row")
    items = _marked(benchmark.select(row, F.col("item_id").alias("id"), "text"), window, gram, list(range(1, window)), None, 1)
    # Short items are found by their hash alone.
    context = F.when(F.col("mark.size") == 0, F.col("mark.around")).otherwise(F.array().cast("array<bigint>"))
    place = ["mark.size", "mark.hash"]
    items = saved(
        items.select(F.col("id").cast("string").alias("item"), "n_words", F.explode("marks").alias("mark"))
        .where("mark.size = 0 or mark.size = n_words").select("item", *place, context.alias("item_around")).distinct(),
        "benchmark-marks")
    short = sorted(r["size"] for r in items.where("size > 0").select("size").distinct().collect())  # fewer than ``window``
    marked = saved(
        _marked(documents.select(row, F.col("doc_id").alias("id"), "text"), window, gram, short, hash_filter(items, "hash"), 0),
        "document-marks")

    # Each different piece of text is compared once, in however many documents and items it stands.
    marks = marked.select("row", F.explode("marks").alias("mark")).select("row", *place, "mark.at", context.alias("around"))
    reach = window - gram
    same = F.zip_with("around", "item_around", lambda a, b: a == b)
    left, right = _run(F.slice(same, 1, reach)), _run(F.reverse(F.slice(same, reach + gram + 1, reach)))
    equal = F.forall(F.slice(same, reach + 1, gram), lambda x: x)
    alike = saved(
        marks.select("size", "hash", "around").distinct().join(items.select("size", "hash", "item_around").distinct(), ["size", "hash"])
        .select("size", "hash", "around", "item_around", left.alias("left"), right.alias("right"), equal.alias("equal"))
        .where(f"size > 0 or equal and left + right >= {reach}"),
        "shared-passages")
    texts = ["size", "hash", "around"]
    widest = alike.groupBy(texts).agg(F.max("left").alias("left"), F.max("right").alias("right"))
    length = F.when(F.col("size") > 0, F.col("size")).otherwise(gram)
    spans = marks.join(widest, texts).select("row", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + length - 1 + F.col("right")).alias("last"))
    named = alike.join(items, ["size", "hash", "item_around"]).select(*texts, "item").distinct()
    found = marks.select("row", *texts).distinct().join(named, texts).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return marked.select("row", "id", "n_words").join(_covered(spans), "row", "left").join(found, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
