"""Strict JSON parsing of free-form model answers, as Column expressions.

Spark's ``try_parse_json`` already rejects single quotes, duplicate keys, NaN
and raw control characters, but it stops at the end of the first value and
ignores trailing text. Wrapping the text as ``[<text>, "<hash of the text>"]``
turns any trailing text into a syntax error or into another second element, as no
text contains its own hash. So "exactly one JSON value" is decided without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARSE_ERROR = "answer is not a single valid JSON value"
NULL_ERROR = "answer text is missing"


def strip_fences(text: Column) -> Column:
    """Delete every ```json and ``` marker, then strip backticks, LF and spaces at both ends."""
    no_fences = F.regexp_replace(text, r"```(json)?", "")
    return F.regexp_replace(no_fences, r"^[`\n ]+|[`\n ]+\z", "")


def _marker(cleaned: Column) -> Column:
    return F.sha2(cleaned.cast("binary"), 256)


def wrapped_variant(cleaned: Column) -> Column:
    """Variant of ``[<cleaned>, marker]``; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit(',"'), _marker(cleaned), F.lit('"]')))


def single_value_ok(cleaned: Column) -> Column:
    """True when ``cleaned`` is exactly one RFC 8259 JSON value."""
    w = wrapped_variant(cleaned)
    tail_ok = F.try_variant_get(w, "$[1]", "string") == _marker(cleaned)
    no_extra = F.try_variant_get(w, "$[2]", "variant").isNull()
    return F.coalesce(cleaned.isNotNull() & tail_ok & no_extra, F.lit(False))


def parsed_value(cleaned: Column) -> Column:
    """The parsed value as a variant (valid only where ``single_value_ok``)."""
    return F.try_variant_get(wrapped_variant(cleaned), "$[0]", "variant")
