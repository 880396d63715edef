"""Group near-duplicate documents by min-max hashing.

A document's set is its distinct shingles of ``SHINGLE`` words. Each permutation
of all shingles gives two signature values, the smallest and the largest, so a
signature costs half as many hash evaluations as one of minima alone. Bands of
``ROWS`` values, each from another permutation, propose candidates; two sets of
likeness s agree in some band with probability 1 - (1 - s**ROWS)**BANDS, which
is above 0.999998 at 0.75. Candidates are confirmed on their full sets.

Documents with equal sets are one node. The nodes that agree in a band are not all
compared with each other. First a central one is compared with the rest,
which joins most groups. Nodes of groups that still span several components
share common passages without being alike as a whole; among them, two sets can
only be alike enough if they share one of their rarest shingles, and those that
do are compared in the same way until no comparison is left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.llm.components import connected_components, with_links
from dermaspark.llm.storage import hash_filter, may_hold, saved
from dermaspark.llm.words import NON_SPACE, mix, segments, shingle_sets, split_words

SHINGLE, ROWS, BANDS = 5, 4, 36
PERCENT = 75
#: Nodes of a group that are compared with the rest after the first one; four times as many each time after.
CENTERS = 4

_SEEDS = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def _bands(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` hashes for each text."""
    half = ROWS * BANDS // 2
    signature = np.empty((2 * half, len(bounds) - 1), dtype=np.uint64)
    for i in range(half):
        x = sets ^ _SEEDS[i]
        x *= _SEEDS[half + i] | np.uint64(1)
        x ^= x >> np.uint64(32)
        signature[i] = segments(x, bounds, np.minimum)
        signature[half + i] = segments(x, bounds, np.maximum)
    out = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(bounds) - 1, axis=1)
    for r in range(ROWS):
        out = mix(out + signature[r::ROWS])
    return out.T


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch["text"], NON_SPACE):
            sets, bounds = shingle_sets(words, SHINGLE)
            n = len(bounds) - 1
            sums = [segments(mix(sets * np.uint64(odd)), bounds, np.add).view(np.int64) for odd in (3, 5)]
            wide = pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(BANDS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(words.first, n), pa.array(np.diff(bounds)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(wide, pa.array(_bands(sets, bounds).ravel().view(np.int64)))],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])


def _sets_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The sorted shingle hashes, as bytes, of the documents in ``ids`` (id, key)."""
    wanted = documents.sparkSession.sparkContext.broadcast(hash_filter(ids, "key"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = may_hold(wanted.value, batch["key"].to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(kept))
            for words in split_words(batch["text"], NON_SPACE):
                sets, bounds = shingle_sets(words, SHINGLE)
                data = [sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(words.first, len(data)), pa.array(data, pa.binary())], ["id", "shingles"])

    found = documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(shingled, "id bigint, shingles binary")
    return found.join(ids.select("id"), "id", "left_semi")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (a, b))
            spot = np.searchsorted(y, x)
            spot[spot == len(y)] = 0
            both = int(np.count_nonzero(y[spot] == x))
            keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) of ids whose full sets are alike enough."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b").mapInArrow(_linked, "a bigint, b bigint")
    )


def _alike(rest: str, size: str, other_size: str) -> Column:
    """Whether sets of these sizes can be alike enough when they share ``rest`` shingles at most."""
    return (100 + PERCENT) * F.col(rest) >= PERCENT * (F.col(size) + F.col(other_size))


def _open(groups: DataFrame) -> DataFrame:
    """The ``groups`` in which a central node is left that may be linked with another component."""
    smallest = groups.where("central").groupBy("key").agg(F.min("n_shingles").alias("smallest"))
    groups = groups.join(smallest, "key").where(_alike("rest", "n_shingles", "smallest")).drop("smallest")
    state = groups.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return saved(groups.join(state.select("key"), "key"), "groups")


def _centers(groups: DataFrame, number: int) -> DataFrame:
    """Up to ``number`` central nodes of each group.

    Nodes of components with few members in the group come first, as a group is
    settled once all but one of its components are; then those that meet most others.
    """
    own = groups.groupBy("key", "component").agg(F.count("*").alias("own"))
    order = Window.partitionBy("key").orderBy("own", F.desc("weight"), "node")
    chosen = groups.where("central").join(own, ["key", "component"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= number)
    return saved(chosen.select("key", *(F.col(c).alias(f"center_{c}") for c in ("node", "n_shingles", "rest", "component"))), "centers")


def _links(groups: DataFrame, centers: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the centers and the members of their groups in other components."""
    pairs = (
        groups.join(centers, "key").where("component <> center_component")
        .where(_alike("rest", "n_shingles", "center_n_shingles") & _alike("center_rest", "n_shingles", "center_n_shingles"))
        .select(F.least("node", "center_node").alias("a"), F.greatest("node", "center_node").alias("b")).distinct()
    )
    return saved(_confirmed(pairs, sets), "confirmed")


def _labelled(groups: DataFrame, components: DataFrame) -> DataFrame:
    """``groups`` with the components that the links so far make."""
    return (groups.drop("component").join(components.withColumnRenamed("id", "node"), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _by_rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of ``nodes`` by the shingles through which two of them can be alike enough.

    With the shingles of every set in one order, rarest first, take the first one
    that two linked sets share. From it on, each set has at least as many shingles
    as both share: 3/4 of the larger set's and 6/7 of the smaller set's. So every
    link is between a node that is central to a group and another member.
    """
    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, data in zip(batch["id"], batch["shingles"], strict=True):
                own = np.frombuffer(data.as_buffer(), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), node.as_py())), pa.array(own)], ["node", "key"])

    own = sets.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").mapInArrow(exploded, "node bigint, key bigint")
    own = saved(own, "shingle-rows")
    often = own.groupBy("key").agg(F.count("*").alias("often"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("often", "key"))
    return (
        own.join(often, "key").withColumn("place", place).join(nodes, "node").where("often > 1")
        .withColumn("rest", F.col("n_shingles") - F.col("place") + 1).where(100 * F.col("rest") >= PERCENT * F.col("n_shingles"))
        .select("key", "node", "n_shingles", "rest", "weight", _alike("rest", "n_shingles", "n_shingles").alias("central"), "component")
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    ``documents`` has doc_id (whole numbers) and text. Words are runs of anything
    but ASCII white space, with A-Z in lower case. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links of a
    likeness of at least 0.75 lead to.

    A text of fewer than five words is one shingle as a whole. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat a
    doc_id each get a row and share a component; a null doc_id has a null
    component. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(documents.mapInArrow(
        _sign, "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>"), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    nodes = saved(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("node")), "nodes")

    rows = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    groups = saved(rows.join(shared, "key"), "groups")
    # A node that meets many others is likely the text that the others were made from.
    weight = saved(groups.groupBy("node").agg(F.sum("members").alias("weight")), "weights")
    sets = saved(_sets_of(documents, weight.select(F.col("node").alias("id"), F.xxhash64("node").alias("key"))), "shingles")
    groups = saved(groups.join(weight, "node").select("key", "node", "n_shingles", F.col("n_shingles").alias("rest"), "weight", F.lit(True).alias("central"), F.col("node").alias("component")), "groups")

    components = connected_components(_links(groups, _centers(groups, 1), sets))
    rest = _open(_labelled(groups, components)).select("node", "n_shingles", "weight", "component").distinct()
    groups, centers = _open(_by_rare_shingles(rest, sets)), CENTERS
    while not groups.isEmpty():
        chosen = _centers(groups, centers)
        links = _links(groups, chosen, sets)
        components = components if links.isEmpty() else with_links(components, links)
        done = chosen.select("key", F.col("center_node").alias("node"))
        groups = _open(_labelled(groups.join(done, ["key", "node"], "left_anti"), components))
        centers *= 4

    label = nodes.join(components.withColumnRenamed("id", "node"), "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    full, rest = signed.where("n_shingles > 0 and doc_id is not null"), signed.where("n_shingles = 0 or doc_id is null")
    return full.join(label, same).select("doc_id", "n_shingles", "component_id").union(
        rest.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
