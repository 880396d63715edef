"""Statistics of whole texts, such as the share of digits or of repeated words.

They have a module of their own so that the workers that compute them load no
machine learning library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dermaspark.llm.words import NON_SPACE, buffers, chunks, segments, shingle_sets, split_words

#: Shares of a text's bytes: the characters counted for each.
SHARES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digits": b"0123456789", "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{}~", "bars": b"|", "stops": b".,;:", "lines": b"\n", "other": bytes(range(128, 256)),
}
STATISTICS = [*SHARES, "words", "word_bytes", "distinct_words", "repeats"]
_TABLES = {name: np.isin(np.arange(256), list(own)).astype(np.uint32) for name, own in SHARES.items()}


def _statistics(texts: pa.Array) -> Iterator[tuple[int, pa.StructArray]]:
    """The place of the first text and the statistics of some texts, until all are done."""
    offsets, data = buffers(texts)
    for (first, last), words in zip(chunks(offsets), split_words(texts, NON_SPACE), strict=True):
        at = offsets[first : last + 1] - offsets[first]
        own, size = data[offsets[first] : offsets[last]], np.maximum(np.diff(at), 1)
        count = np.diff(words.bounds)
        some = np.maximum(count, 1)
        repeats = np.zeros(len(words.hashes), dtype=np.uint32)
        repeats[1:] = words.hashes[1:] == words.hashes[:-1]
        repeats[words.bounds[:-1][count > 0]] = 0
        values = [segments(table[own], at, np.add) / size for table in _TABLES.values()]
        values += [np.log1p(count), np.diff(at) / some, np.diff(shingle_sets(words, 1)[1]) / some, segments(repeats, words.bounds, np.add) / some]
        yield first, pa.StructArray.from_arrays([pa.array(v, pa.float64()) for v in values], STATISTICS)


def _of_texts(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.struct([(n, pa.float64()) for n in STATISTICS])), *(found for _, found in _statistics(texts))])


def statistics(text: Column) -> Column:
    """``STATISTICS`` of every whole text, as a struct."""
    return F.arrow_udf(_of_texts, StructType([StructField(n, DoubleType()) for n in STATISTICS]))(text)
