"""Stored text-model answers: strict parsing, flattening and outcome counts.

Parsing never drops a row: an answer that is not exactly one JSON value is
kept with ``ok = false``, its raw text and an error message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.functions.jsonparse import NULL_ERROR, PARSE_ERROR, single_value_ok, strip_fences

ITEM_FIELDS = ("product_name", "brand_name", "skin_type", "concerns", "ingredients", "price", "justification")


def parsed_columns(answers: DataFrame) -> DataFrame:
    """``(request_id, ok, answer, raw, error)`` for each input row (no de-duplication)."""
    text = F.col("response_text")
    cleaned = strip_fences(text)
    ok = single_value_ok(cleaned)
    return (
        answers.select("request_id", "response_text", ok.alias("ok"), cleaned.alias("_cleaned"))
        .select(
            "request_id",
            "ok",
            F.when(F.col("ok"), F.col("_cleaned")).alias("answer"),
            F.when(~F.col("ok"), text).alias("raw"),
            F.when(text.isNull(), F.lit(NULL_ERROR)).when(~F.col("ok"), F.lit(PARSE_ERROR)).alias("error"),
        )
    )


def parse_answers(answers: DataFrame) -> DataFrame:
    """``(request_id, ok, answer, raw, error)`` per distinct request_id.

    Rows repeating a request_id are re-delivered copies; a distinct over the
    two used columns removes them.
    """
    return parsed_columns(answers.select("request_id", "response_text").distinct())


def _field_text(item, name: str):
    """A field as text: strings as they are, other JSON values as JSON text."""
    return F.try_variant_get(item, f"$.{name}", "string")


def flatten_answers(parsed: DataFrame) -> DataFrame:
    """One row per suggested product; failures give one row with NULL fields.

    A null in a list of concerns is kept as the text ``null``.
    """
    v = F.parse_json(F.col("answer"))
    kind = F.schema_of_variant(v)
    staged = parsed.select(
        "request_id",
        F.when(~F.col("ok"), F.lit("error"))
        .when(~kind.startswith("ARRAY"), F.lit("not_array"))
        .otherwise(F.lit("items")).alias("_status"),
        F.when(F.col("ok"), v).alias("_v"),
    )
    failures = staged.where(F.col("_status") != "items").select(
        "request_id", F.col("_status").alias("status"), F.lit(None).cast("int").alias("item_no"),
        *[F.lit(None).cast("string").alias(f) for f in ITEM_FIELDS])
    items = staged.where(F.col("_status") == "items").select(
        "request_id", F.expr("posexplode(cast(_v as array<variant>))").alias("pos", "item"))
    is_obj = F.schema_of_variant(F.col("item")).startswith("OBJECT")
    concerns_list = F.try_variant_get(F.col("item"), "$.concerns", "array<string>")
    concerns = F.when(concerns_list.isNotNull(), F.array_join(concerns_list, ", ", "null")).otherwise(
        _field_text(F.col("item"), "concerns"))
    fields = []
    for f in ITEM_FIELDS:
        val = concerns if f == "concerns" else _field_text(F.col("item"), f)
        fields.append(F.when(is_obj, val).cast("string").alias(f))
    rows = items.select("request_id", F.lit("item").alias("status"), (F.col("pos") + 1).cast("int").alias("item_no"),
                        *fields)
    return failures.unionByName(rows)


def answer_outcomes(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """Requests per (channel, outcome): items, empty, not_array, error or missing.

    ``requests`` holds distinct (channel, request_id).
    """
    v = F.parse_json(F.col("answer"))
    kind = F.schema_of_variant(v)
    outcome = (
        F.when(F.col("ok").isNull(), F.lit("missing"))
        .when(~F.col("ok"), F.lit("error"))
        .when(~kind.startswith("ARRAY"), F.lit("not_array"))
        .when(F.array_size(F.expr("cast(parse_json(answer) as array<variant>)")) == 0, F.lit("empty"))
        .otherwise(F.lit("items"))
    )
    return (
        requests.select("channel", "request_id").distinct()
        .join(parsed.select("request_id", "ok", "answer"), "request_id", "left")
        .groupBy("channel", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
