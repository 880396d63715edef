"""Byte-pair encoding of whole texts with an automaton made from the merges.

The automaton reads tokens and accepts exactly the sequences that merging in
order of rank produces, so a word's encoding is its only path. It starts with one
state in which any base symbol may follow any other. The gadget of each merge
(u, v), in order of rank, removes the arc v after u, and adds an arc for the
merged token wherever u, v could be read; the new token leads to a state that
continues like v. Decoding writes the labels of the arcs.

A vocabulary of 49,000 tokens makes hundreds of millions of arcs, of which texts
use few. An arc is therefore derived from the gadgets when it is first tried, and
then stays in the transition table.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Distinct strings between white space whose encodings a task keeps, and derived arcs; it starts afresh beyond that.
CACHED_WORDS, CACHED_ARCS = 250_000, 500_000
CHUNK_BYTES = 1 << 20

_NEVER = 1 << 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Automaton:
    """Transitions between the tokens of a word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.longest = max(len(token.removesuffix(WORD_END)) for token in vocabulary)
        self.rank, self.parts = {}, {}
        for at, (left, right) in enumerate(merges):
            u, v, merged = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if merged in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.rank[u, v], self.parts[merged] = at, (at, u, v)
        self.removed: dict[tuple[int, int], int] = {}
        # A merge whose parts an earlier merge always takes away makes no arc.
        self.tokens: dict[str, int] = {t: i for t, i in vocabulary.items() if i not in self.parts}
        made = set(self.tokens.values())
        for left, right in merges:
            u, v = vocabulary[left], vocabulary[right]
            if u in made and v in made and self.removal(u, v) >= self.rank[u, v]:
                made.add(vocabulary[left + right])
                self.tokens[left + right] = vocabulary[left + right]

    def removal(self, a: int, b: int) -> int:
        """Rank of the merge whose gadget removes the arc b after a; -1 if there never was one."""
        known = self.removed.get((a, b))
        if known is None:
            at_a, _, tail = self.parts.get(a, (-1, a, a))
            at_b, head, _ = self.parts.get(b, (-1, b, b))
            if at_a > at_b:  # a's state began as a copy of its right part's
                gone = self.removal(tail, b) < at_a
            else:  # b's arcs began where its left part could be read
                gone = at_b >= 0 and self.removal(a, head) <= at_b
            known = self.removed[a, b] = -1 if gone else self.rank.get((a, b), _NEVER)
        return known

    def encode(self, word: str) -> list[int]:
        """The path that spells ``word``, given as byte symbols."""
        length, longest, tokens, removed = len(word), self.longest, self.tokens, self.removed
        spelled = word + WORD_END
        path, ends, failed = [], [0], set()
        start, stop = 0, min(length, longest)
        while start < length:
            while stop > start:
                token = tokens.get(spelled[start:] if stop == length else word[start:stop])
                if token is not None and (not path or (removed.get((path[-1], token)) or self.removal(path[-1], token)) == _NEVER):
                    if not failed or (stop, token) not in failed:
                        break
                stop -= 1
            if stop > start:
                path.append(token)
                ends.append(stop)
                start, stop = stop, min(length, stop + longest)
            elif path:  # go back and try a shorter token
                stop = ends.pop()
                start = ends[-1]
                failed.add((stop, path.pop()))
                stop -= 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path


def _normalized(text: str) -> str:
    """NFC with each character in lower case by itself, so that a final sigma is like any other."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


class _Words(dict):
    """Numbers strings in order of appearance; each is encoded once, into ``tokens``."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode, self.tokens, self.ends = encode, array("i"), array("q", [0])

    def add(self, word: str, tokens: list[int]) -> int:
        self.tokens.extend(tokens)
        self.ends.append(len(self.tokens))
        self[word] = len(self.ends) - 2
        return self[word]

    def __missing__(self, word: str) -> int:
        return self.add(word, self.encode(word))


class WordTokenizer:
    """Encodes texts by the JSON description of a lower-case BPE tokenizer with word ends."""

    def __init__(self, description: str):
        model = json.loads(description)
        self.automaton = Automaton(model["model"]["vocab"], [tuple(m) for m in model["model"]["merges"]])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern).findall
        self.spaced = regex.compile(r"\S+").findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.symbols = byte_symbols()
        self.spell = lru_cache(CACHED_WORDS // 4)(self.automaton.encode)
        self.words = _Words(self._encode_spaced)

    def _encode_spaced(self, spaced: str) -> list[int]:
        """Ids of a string without white space; words and normal forms never reach across it."""
        return [i for word in self.split(_normalized(spaced))
                for i in self.spell("".join([self.symbols[b] for b in word.encode()]))]

    def _numbers(self, text: str) -> Iterator[int]:
        if not any(s in text for s in self.special):
            odd = any(c in text for c in "\x1c\x1d\x1e\x1f")  # white space to str.split alone
            return map(self.words.__getitem__, self.spaced(text) if odd else text.split())
        return chain.from_iterable(
            [self.words.add(piece, [self.special[piece]])] if piece in self.special else self._numbers(piece)
            for piece in self.cut(text))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text; strings of special tokens become those tokens."""
        if len(self.words) > CACHED_WORDS:
            self.words = _Words(self._encode_spaced)
        if len(self.automaton.removed) > CACHED_ARCS:
            self.automaton.removed.clear()
        own = [np.fromiter(self._numbers(text), dtype=np.int64) for text in texts]
        numbers = np.concatenate([np.zeros(0, dtype=np.int64), *own])
        tokens, ends = np.array(self.words.tokens, dtype=np.int32, copy=False), np.array(self.words.ends, dtype=np.int64, copy=False)
        sizes = ends[numbers + 1] - ends[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = tokens[np.arange(after[-1]) + np.repeat(ends[numbers] - after[:-1], sizes)]
        bounds = after[np.cumsum([0, *map(len, own)])]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


def arc_labels(description: str) -> pa.Array:
    """The string of every token, by its id."""
    model = json.loads(description)
    tokens = {**model["model"]["vocab"], **{t["content"]: t["id"] for t in model["added_tokens"]}}
    return pa.array(sorted(tokens, key=tokens.get), pa.string())


def spell(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The labels of each list with single spaces between them, special tokens included."""
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), labels.take(ids.flatten())), " ")


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(description: Broadcast) -> WordTokenizer:
    """The tokenizer of this worker process, so that later tasks find its words encoded."""
    if description.value not in _loaded:
        _loaded.clear()
        _loaded[description.value] = WordTokenizer(description.value)
    return _loaded[description.value]


def _pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``column`` takes about ``CHUNK_BYTES``, or single rows."""
    width = pc.fill_null((pc.binary_length if pa.types.is_string(batch[column].type) or pa.types.is_large_string(batch[column].type) else pc.list_value_length)(batch[column]), 0)
    part = np.cumsum(width.to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text.

    ``texts`` has doc_id (whole numbers) and text; ``tokenizer`` is the path of a
    tokenizers JSON file that the calling process can read. Returns ``doc_id`` and
    ``ids``, one row per row. Null and empty texts have no ids. Other columns are
    ignored.
    """
    description = texts.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _tokenizer(description)
        for batch in batches:
            for part in _pieces(batch, 1):
                yield pa.RecordBatch.from_arrays([part[0], model.encode(part[1].fill_null("").to_pylist())], ["doc_id", "ids"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that its ids stand for."""
    description = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = arc_labels(description.value)
        for batch in batches:
            for part in _pieces(batch, 1):
                yield pa.RecordBatch.from_arrays([part[0], part[1], spell(part[1], labels)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
