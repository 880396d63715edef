"""Word and shingle hashes of many texts at once, with numpy over Arrow buffers.

A batch of texts is one byte buffer. Words are runs of word bytes; a word's
hash comes from running sums over the buffer, so no Python object is made per
word. Hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, *range(9, 14)]] = True

#: Runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _LETTERS
#: Runs of anything but ASCII white space.
NON_SPACE = ~_SPACES


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= _STEP
    x ^= x >> np.uint64(32)
    x *= _STEP
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_UP, _DOWN = _powers(_BASE, CHUNK_BYTES + 1), _powers(_BASE_INVERSE, CHUNK_BYTES + 1)


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(bounds) - 1`` of a batch.

    ``hashes`` has one value per word; text i owns those from ``bounds[i]`` to
    ``bounds[i + 1]``. ``starts`` has the same for each size of prefix asked for.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: list[np.ndarray]


def segments(values: np.ndarray, bounds: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over the values between neighbouring ``bounds``; 0 where there are none."""
    out = np.zeros(len(bounds) - 1, dtype=np.uint64)
    full = np.diff(bounds) > 0
    if full.any():
        out[full] = pick.reduceat(values, bounds[:-1][full])
    return out


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow string array; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES``, or of one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, last
        first = last


def split_words(texts: pa.Array, kind: np.ndarray, prefixes: tuple[int, ...] = ()) -> Iterator[Words]:
    """Hash the words of all texts, about ``CHUNK_BYTES`` at a time.

    ``kind`` is a table of the 256 bytes that tells which belong to words. For each
    number in ``prefixes``, the first so many bytes of every word are hashed too. A
    text longer than a chunk is handled in one piece.
    """
    offsets, data = buffers(texts)
    for first, last in chunks(offsets):
        yield _chunk(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], kind, prefixes)


def _chunk(first: int, offsets: np.ndarray, data: np.ndarray, kind: np.ndarray, prefixes: tuple[int, ...]) -> Words:
    n = len(data)
    if not n:
        return Words(first, np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), [np.zeros(0, dtype=np.uint64) for _ in prefixes])
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < n)])  # a text's end also ends its last word
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    first_bytes = [mix((sums[np.minimum(ends, starts + size)] - sums[starts]) * down[starts] + np.uint64(size)) for size in prefixes]
    return Words(first, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets), first_bytes)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``k`` consecutive words, and which word positions start one.

    The first array has a value for each word, valid where the second is true:
    where ``k`` words follow within the text.
    """
    h, bounds = words.hashes, words.bounds
    n = len(h)
    out = np.zeros(n, dtype=np.uint64)
    valid = np.zeros(n, dtype=bool)
    if n >= k:
        acc = h[: n - k + 1].copy()
        for j in range(1, k):
            acc *= _STEP
            acc += h[j : n - k + 1 + j]
        out[: n - k + 1] = mix(acc)
        valid[: n - k + 1] = True
        tail = bounds[1:, None] - np.arange(1, k)
        valid[tail[tail >= bounds[:-1, None]]] = False
    return out, valid


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted set of distinct ``k``-word shingles, one after another.

    A text of fewer words, but at least one, has its whole sequence as its only
    shingle. Text i owns the values from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    out, valid = shingles(words, k)
    count = np.diff(words.bounds)
    for short in range(1, k):
        own = words.bounds[:-1][count == short]
        if len(own):
            acc = words.hashes[own].copy()
            for j in range(1, short):
                acc = acc * _STEP + words.hashes[own + j]
            out[own] = mix(acc + np.uint64(short))
            valid[own] = True
    bounds = np.concatenate([[0], np.cumsum(valid)])[words.bounds]
    out = out[valid]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].sort()
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = out[1:] != out[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
