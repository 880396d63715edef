"""Concern dictionary: sectioned text lines to a term -> concern table.

Text format, per file: a trimmed line ``=== NAME ===`` opens the section
``name``; a trimmed line ``- term`` inside an open section files ``term`` under
it; every other line is ignored and does not close the section. Files are read
in ascending name and lines in ascending number, and a term filed more than
once keeps the concern of its last occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.functions.text import trim_ws
from dermaspark.operators.carry import carry_forward


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``trimmed``, ``header`` (concern name or NULL), ``term`` (or NULL) and
    ``section``: the concern of the section open at the line (NULL if none)."""
    trimmed = trim_ws(F.col("line"))
    is_header = trimmed.startswith("=== ") & trimmed.endswith(" ===")
    header = F.when(is_header, F.lower(trim_ws(F.regexp_replace(trimmed, "===", "")))).cast("string")
    is_term = trimmed.startswith("- ")
    term = F.when(is_term, F.lower(trim_ws(F.substring(trimmed, 3, 1 << 30)))).cast("string")
    staged = lines.select(
        "source_file", "line_no", "line",
        trimmed.alias("trimmed"), header.alias("header"), term.alias("term"),
    )
    return carry_forward(staged, "source_file", "line_no", "header", "section")


def term_occurrences(lines: DataFrame) -> DataFrame:
    """Every term line that falls inside an open section, before last-wins."""
    return (
        classify_lines(lines)
        .where(F.col("term").isNotNull() & F.col("section").isNotNull())
        .select("term", F.col("section").alias("concern"), "source_file", "line_no")
    )


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """``(term, concern)``, one row per distinct term, the last occurrence winning."""
    return (
        term_occurrences(lines)
        .groupBy("term")
        .agg(F.max_by("concern", F.struct("source_file", "line_no")).alias("concern"))
    )


def dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """Terms filed under two or more distinct concerns, with the winning concern."""
    return (
        term_occurrences(lines)
        .groupBy("term")
        .agg(
            F.array_sort(F.collect_set("concern")).alias("concerns"),
            F.count(F.lit(1)).alias("occurrences"),
            F.max_by("concern", F.struct("source_file", "line_no")).alias("winner"),
        )
        .where(F.size("concerns") >= 2)
    )


def dictionary_lint(lines: DataFrame) -> DataFrame:
    """Non-empty lines the parser ignores, with the reason an editor should fix."""
    c = classify_lines(lines)
    t = F.col("trimmed")
    used = F.col("header").isNotNull() | (F.col("term").isNotNull() & F.col("section").isNotNull())
    reason = (
        F.when(t.startswith("- ") & F.col("section").isNull(), "no_section")
        .when(t.startswith("==="), "bad_header")
        .when(t.startswith("-"), "term_format")
        .otherwise("other")
    )
    return c.where(~used & (t != "")).select("source_file", "line_no", "line", reason.alias("reason"))
