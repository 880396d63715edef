"""Find email addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed forms are found by patterns. A semi-Markov conditional random field adds what
they miss, such as two card numbers in a row. It looks at stretches of words with
digits or ``@``, scores every candidate segment of bounded length by features of the
whole span, and chooses boundaries and kinds together by dynamic programming. It
learns from the fixed forms in a bounded sample: up to ``TRAINING_STRETCHES``
different stretches out of up to ``TRAINING_TEXTS`` documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents whose stretches the field can learn from, how many different stretches it
#: learns from at most, and the longest of them.
TRAINING_TEXTS, TRAINING_STRETCHES, TRAINING_CHARS = 20_000, 1_000, 200
#: Units (runs of letters and digits, or single other characters) of a segment.
LONGEST = 40

# A match can only start where a run of its first characters does, which keeps long runs linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_forms(text: str) -> list[Span]:
    """Spans (kind, start, end) that match a fixed form, by kind and start.

    Matches of one kind are the leftmost that do not overlap. One that fails its
    check, such as a part of an IP address over 255, is dropped as a whole.
    """
    out = [(0, *span) for span in _emails(text)]
    if _DIGITS.search(text):
        out += [(1, *m.span()) for m in _IP.finditer(text) if all(int(part) <= 255 for part in _short(m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((2, *m.span()))
        if "+" in text:
            out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.findall(m[0])) <= 15]
    return out


def _short(parts: list[str]) -> list[str]:
    """Numbers without leading zeros and cut to four digits, so that very long ones stay cheap."""
    return [(p.lstrip("0") or "0")[:4] for p in parts]


_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s[^\s0-9@]*+[0-9@]\S*+)*+")
_UNIT = re.compile(r"[^\W_]+|[\W_]")
_FORMS = (
    re.compile(r"[A-Za-z0-9._%+-]+ ?@ ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    re.compile(r"[0-9](?:[ .-]?[0-9]){15,18}"),
    re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){7,14}"),
)
_FEATURES = 14


def _features(text: str, start: int, end: int) -> np.ndarray:
    """What a span looks like as a whole, and how it meets its neighbours."""
    span = text[start:end]
    digits = "".join(_DIGITS.findall(span))
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    more_before = text[max(0, start - 2) : start].strip(" .-")[-1:].isdigit()
    more_after = text[end : end + 2].strip(" .-")[:1].isdigit()
    return np.array([
        1, before.isalnum(), after.isalnum(), more_before, more_after, span[0] == "+", len(digits) == 16, passes_luhn(digits) if digits else 0,
        len(groups) == 1, len(set(groups)) == 1, len(set(re.findall(r"[^0-9]", span))) > 1, " " in span, groups[-3:] == [3, 3, 4],
        len(digits) >= 10,
    ], dtype=float)


@dataclass
class Stretch:
    """Candidate segments of a stretch of text, by the units between which they lie."""

    start: int
    edges: list[int]
    segments: list[tuple[int, int, int]] = field(default_factory=list)
    features: list[np.ndarray] = field(default_factory=list)


def stretches(text: str) -> Iterator[Stretch]:
    """The stretches of ``text`` that have candidates.

    A candidate has one of the loose forms and passes the kind's check.
    """
    for found in _STRETCH.finditer(text):
        own = found[0]
        edges = [0, *(m.end() for m in _UNIT.finditer(own))]
        out = Stretch(found.start(), edges)
        for i, start in enumerate(edges[:-1]):
            for kind, form in enumerate(_FORMS):
                longest = form.match(own, start, edges[min(i + LONGEST, len(edges) - 1)])
                # The longest match can end inside a unit, such as the next number.
                for j in range(bisect_right(edges, longest.end()) - 1 if longest else 0, i, -1):
                    if _valid(kind, form, own[start : edges[j]]):
                        out.segments.append((i, j, kind))
                        out.features.append(_features(own, start, edges[j]))
        if out.segments:
            yield out


def _valid(kind: int, form: re.Pattern, span: str) -> bool:
    if not form.fullmatch(span):
        return False
    if kind == 1:
        return all(int(part) <= 255 for part in span.split("."))
    return kind != 2 or passes_luhn("".join(_DIGITS.findall(span)))


class SegmentField:
    """A weight for each kind and feature; text outside segments scores 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(KINDS), _FEATURES)) if weights is None else weights

    def _scores(self, stretch: Stretch) -> list[float]:
        return [float(self.weights[kind] @ x) for (_, _, kind), x in zip(stretch.segments, stretch.features, strict=True)]

    def best(self, stretch: Stretch) -> list[tuple[int, int, int]]:
        """The segments (first unit, end, kind) of the best segmentation."""
        ending: dict[int, list[int]] = {}
        for n, (_, j, _) in enumerate(stretch.segments):
            ending.setdefault(j, []).append(n)
        scores, total, chosen = self._scores(stretch), [0.0], [-1]
        for j in range(1, len(stretch.edges)):
            options = [(total[j - 1], -1), *((total[stretch.segments[n][0]] + scores[n], n) for n in ending.get(j, ()))]
            value, n = max(options, key=lambda o: o[0])
            total.append(value)
            chosen.append(n)
        out, j = [], len(stretch.edges) - 1
        while j > 0:
            if chosen[j] >= 0:
                out.append(stretch.segments[chosen[j]])
            j = out[-1][0] if chosen[j] >= 0 else j - 1
        return out[::-1]

    def _expected(self, stretch: Stretch) -> list[float]:
        """The probability of each candidate segment, by sums forward and backward."""
        scores, size = self._scores(stretch), len(stretch.edges)
        ahead, behind = [0.0] + [-math.inf] * (size - 1), [-math.inf] * (size - 1) + [0.0]
        ending: dict[int, list[int]] = {}
        beginning: dict[int, list[int]] = {}
        for n, (i, j, _) in enumerate(stretch.segments):
            ending.setdefault(j, []).append(n)
            beginning.setdefault(i, []).append(n)
        for j in range(1, size):
            ahead[j] = float(np.logaddexp.reduce([ahead[j - 1], *(ahead[stretch.segments[n][0]] + scores[n] for n in ending.get(j, ()))]))
        for i in range(size - 2, -1, -1):
            behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[stretch.segments[n][1]] + scores[n] for n in beginning.get(i, ()))]))
        return [math.exp(ahead[i] + s + behind[j] - ahead[-1]) for (i, j, _), s in zip(stretch.segments, scores, strict=True)]

    def fit(self, examples: list[tuple[Stretch, set[tuple[int, int, int]]]], rounds: int = 15, rate: float = 0.3, decay: float = 1e-3) -> SegmentField:
        """Climb the likelihood of the true segments of ``examples``, one after the other."""
        for step in range(rounds):
            for stretch, true in examples:
                for segment, x, p in zip(stretch.segments, stretch.features, self._expected(stretch), strict=True):
                    self.weights[segment[2]] += rate / (1 + step) * ((segment in true) - p) * x
                self.weights *= 1 - decay * rate
        return self


def _example(text: str) -> tuple[Stretch, set[tuple[int, int, int]]] | None:
    """The candidates of a stretch and those that are fixed forms; None if it has nothing to teach.

    Where long digits match a fixed form but fail its check, the truth is not known.
    """
    found = next(stretches(text), None)
    if found is None or any(len(_DIGITS.findall(m[0])) > 19 for m in _CARD.finditer(text)):
        return None
    fixed = set(fixed_forms(text))
    return found, {s for s in found.segments if (s[2], found.start + found.edges[s[0]], found.start + found.edges[s[1]]) in fixed}


def train_field(documents: DataFrame, training_stretches: int = TRAINING_STRETCHES) -> SegmentField:
    """Learn from the fixed forms in up to ``training_stretches`` different stretches.

    They are picked by their hash from up to ``TRAINING_TEXTS`` documents, which are
    picked by a hash of their ids.
    """
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {m[0] for text in batch["text"].to_pylist() if text for m in _STRETCH.finditer(text) if len(m[0]) <= TRAINING_CHARS}
            own = sorted(s for s in own if next(stretches(s), None))
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.string())], ["stretch"])

    found = documents.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(cut, "stretch string").distinct()
    texts = sorted(r["stretch"] for r in found.orderBy(F.xxhash64("stretch")).limit(training_stretches).collect())
    return SegmentField().fit([e for e in map(_example, texts) if e])


def find_spans(text: str, model: SegmentField) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, whether of a fixed form) by kind and start, in code points."""
    fixed = fixed_forms(text)
    found = [(*span, True) for span in fixed]
    if _DIGITS.search(text) or "@" in text:
        for stretch in stretches(text):
            for i, j, kind in model.best(stretch):
                start, end = stretch.start + stretch.edges[i], stretch.start + stretch.edges[j]
                if not any(a < end and start < b for _, a, b in fixed):
                    found.append((kind, start, end, False))
    return [(KINDS[kind], *rest) for kind, *rest in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))


def find_personal_data(documents: DataFrame, training_stretches: int = TRAINING_STRETCHES) -> DataFrame:
    """The personal data in every document.

    ``documents`` has doc_id (whole numbers) and text. Returns ``doc_id``, ``text`` and
    ``spans``: an array of kind, start, end (code points, end exclusive) and ``fixed``,
    sorted by kind (email, ip, card, phone) and start. Added spans overlap no others.
    Null texts are empty; texts without findings have an empty array. Other columns
    are ignored. The field learns from up to ``training_stretches`` stretches.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    weights = train_field(documents, training_stretches).weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentField(weights)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "fixed"), s, strict=True)) for s in find_spans(str(t), model)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(spans, _SPANS)], ["doc_id", "text", "spans"])

    return documents.mapInArrow(run, "doc_id bigint, text string, spans array<struct<kind string, start bigint, end bigint, fixed boolean>>")


def redact(documents: DataFrame, training_stretches: int = TRAINING_STRETCHES) -> DataFrame:
    """``documents`` with each piece of personal data in ``text`` replaced by its kind, like ``[email]``.

    All columns stay as they are but ``text``, and null texts stay null. Where fixed
    forms of two kinds overlap, the first one names the whole. The field learns from up
    to ``training_stretches`` stretches.
    """
    weights = train_field(documents.select("doc_id", "text"), training_stretches).weights
    place = documents.columns.index("text")

    def clean(text: str | None, model: SegmentField) -> str | None:
        out, done = [], 0
        for kind, start, end, _ in sorted(find_spans(text or "", model), key=lambda s: s[1:3]):
            if start >= done:
                out += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SegmentField(weights)
        for batch in batches:
            texts = pa.array([clean(t, model) for t in batch[place].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return documents.mapInArrow(run, documents.schema)
