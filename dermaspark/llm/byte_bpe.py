"""Byte-level byte-pair encoding of whole texts by joining encoded halves.

A split pattern cuts a text into pieces that are encoded apart. Encoding is a
reduction with an associative join: both halves of a piece are encoded, then a window
around their boundary is encoded afresh and grows until the tokens on both sides stay
as they are. Two neighbouring tokens are stable if their bytes together encode to just
these two; a sequence in which all neighbours are stable is the encoding of its bytes,
because the first merge across a boundary would also happen between the two alone.
Decoding joins the bytes of neighbouring tokens, then of neighbouring groups, up to the
whole text.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pieces that the published 50,256-token vocabulary encodes apart.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task keeps; it starts afresh beyond that.
CACHED = 250_000
#: Characters of a text that are split at a time, and tokens whose bytes are joined at a time.
CHUNK, FAN = 1 << 19, 256

# Before a single space with other characters on both sides, one piece always ends.
_CUT = regex.compile(r"(?<=\S)(?= \S)")


def read_ranks(text: str) -> dict[bytes, int]:
    """The rank of each token in a rank file: lines of base64 bytes and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, text.splitlines()))}


class TreeEncoder:
    """Encodes pieces of bytes by the ranks of their tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens, self.merge = lru_cache(CACHED)(self._tokens), lru_cache(CACHED)(self._merge)
        self.stable = lru_cache(CACHED)(lambda left, right: len(merged := self.merge(left + right)) == 2 and merged[0] == left)

    def _merge(self, piece: bytes) -> list[bytes]:
        """Merge the neighbours of lowest rank, the first of equals, until none has a rank."""
        ranks, size = self.ranks, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(size - 1) if piece[i : i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or middle == size or ends[middle] != end:
                continue  # one of the two has been merged with another token
            ends[start], ends[middle] = end, 0
            if end < size:
                before[end] = start
                if (rank := ranks.get(piece[start : ends[end]])) is not None:
                    heappush(waiting, (rank, start, ends[end]))
            if start and (rank := ranks.get(piece[before[start] : end])) is not None:
                heappush(waiting, (rank, before[start], end))
        return [piece[i:end] for i, end in enumerate(ends) if end]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two encoded neighbours together."""
        if self.stable(left[-1], right[0]):
            return left + right
        first, last = len(left) - 1, 1
        while True:
            window = self.merge(b"".join(left[first:] + right[:last]))
            begins = not first or self.stable(left[first - 1], window[0])
            ends = last == len(right) or self.stable(window[-1], right[last])
            if begins and ends:
                return left[:first] + window + right[last:]
            if not begins:  # twice as wide each time, so that long windows stay cheap
                first = max(0, 2 * first - len(left))
            if not ends:
                last = min(len(right), 2 * last)

    def _tokens(self, piece: bytes) -> list[bytes]:
        if len(piece) == 1:
            return [piece]
        middle = len(piece) // 2
        return self.join(self.tokens(piece[:middle]), self.tokens(piece[middle:]))

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece; one that is a token itself is not taken apart."""
        rank = self.ranks.get(piece)
        return [self.ranks[token] for token in self._tokens(piece)] if rank is None else [rank]


class _Pieces(dict):
    """Token ids of the pieces met so far."""

    def __init__(self, encoder: TreeEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> list[int]:
        self[piece] = ids = self.encoder.encode(piece.encode())
        return ids


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``CHUNK`` characters that split like the whole."""
    start = 0
    while len(text) - start > CHUNK and (cut := _CUT.search(text, start + CHUNK)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class TextEncoder:
    """Encodes lists of texts and remembers their pieces."""

    def __init__(self, ranks: str, split: str):
        self.find = regex.compile(split).findall
        self.encoder = TreeEncoder(read_ranks(ranks))
        self.pieces = _Pieces(self.encoder)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        ids, bounds = array("i"), array("i", [0])
        for text in texts:
            for part in _parts(text.as_py() or ""):
                ids.extend(chain.from_iterable(map(self.pieces.__getitem__, self.find(part))))
                if len(self.pieces) > CACHED:
                    self.pieces = _Pieces(self.encoder)
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(np.frombuffer(bounds, np.int32)), pa.array(np.frombuffer(ids, np.int32)))


def _groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists of these sizes in groups of up to ``FAN`` neighbours: all bounds, and how many groups each list has."""
    groups = -(-sizes // FAN)
    place = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
    return np.append(np.repeat(np.cumsum(sizes) - sizes, groups) + FAN * place, sizes.sum()), groups


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    nodes, sizes = tokens.take(ids.flatten()), pc.fill_null(pc.list_value_length(ids), 0).to_numpy().astype(np.int64)
    while sizes.max(initial=0) > 1:
        bounds, sizes = _groups(sizes)
        nodes = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), nodes), b"")
    return pc.fill_null(nodes.take(pa.array(np.cumsum(sizes) - 1, mask=sizes == 0)), b"")


def token_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every token, by its id."""
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


_loaded: dict[tuple[str, str], TextEncoder] = {}


def _encoder(ranks: Broadcast, split: str) -> TextEncoder:
    """The encoder of this worker process, so that later tasks find its pieces."""
    if (ranks.value, split) not in _loaded:
        _loaded.clear()
        _loaded[ranks.value, split] = TextEncoder(ranks.value, split)
    return _loaded[ranks.value, split]


def _slices(batch: pa.RecordBatch, width: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose rows have a ``width`` of about ``CHUNK`` together, or single rows."""
    part = np.cumsum(pc.fill_null(width, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def encode(texts: DataFrame, rank_file: str, split: str = SPLIT) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    ``texts`` has doc_id (whole numbers) and text; ``rank_file`` is the path of a file
    of token ranks that the calling process can read. Returns ``doc_id`` and ``ids``,
    one row per row, null and repeated doc_ids included. Null and empty texts have no
    ids. Other columns are ignored.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(Path(rank_file).read_text(encoding="ascii"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, split)
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch["text"])):
                yield pa.RecordBatch.from_arrays([part["doc_id"], encoder.encode(part["text"])], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``bytes`` that its ids stand for; no ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_text(encoding="ascii"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(read_ranks(ranks.value))
        for batch in batches:
            for part in _slices(batch, pc.list_value_length(batch["ids"])):
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], join_tokens(part["ids"], tokens)], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, bytes binary")
