"""Customer requests from the JSON API and the web form, brought to one shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.functions.text import normalize_terms, trim_ws

QUERY_INFIX = " skin with concerns: "
BLANK_SKIN_TYPE = "skin type is missing"


def _skin(col) -> F.Column:
    return F.coalesce(trim_ws(col), F.lit(""))


def _shaped(rows: DataFrame, channel: str, concerns, ingredients, keep: tuple[str, ...]) -> DataFrame:
    return rows.select(
        F.lit(channel).alias("channel"),
        "request_id",
        _skin(F.col("skin_type")).alias("skin_type"),
        normalize_terms(concerns).alias("concerns"),
        normalize_terms(ingredients).alias("ingredients"),
        *keep,
    )


def shape_api(requests: DataFrame, *keep: str) -> DataFrame:
    """JSON requests row by row in the common shape, with the columns ``keep`` unchanged."""
    return _shaped(requests, "api", F.col("concerns"), F.col("ingredients"), keep)


def normalize_api(requests: DataFrame) -> DataFrame:
    """``(channel='api', request_id, skin_type, concerns, ingredients)``, one row per id.

    Rows repeating a request_id are re-delivered copies, so a plain distinct
    over the used columns removes them.
    """
    return shape_api(requests.select("request_id", "skin_type", "concerns", "ingredients").distinct())


def normalize_form(forms: DataFrame, *keep: str) -> DataFrame:
    """Form strings split on commas, then normalised like API arrays (ids are unique); ``keep`` stays unchanged."""
    return _shaped(forms, "form", F.split(F.col("concerns"), ","), F.split(F.col("ingredients"), ","), keep)


def normalize_requests(requests: DataFrame, forms: DataFrame) -> DataFrame:
    """Both channels in one table, one row per (channel, request_id)."""
    return normalize_api(requests).unionByName(normalize_form(forms))


def validate_forms(normalized_forms: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``error``: a blank skin type is rejected."""
    accepted = F.col("skin_type") != ""
    return normalized_forms.withColumn("accepted", accepted).withColumn(
        "error", F.when(accepted, F.lit(None).cast("string")).otherwise(F.lit(BLANK_SKIN_TYPE)))


def query_text(normalized: DataFrame) -> DataFrame:
    """Add the retrieval text ``<skin_type> skin with concerns: <a, b>``."""
    return normalized.withColumn(
        "query_text", F.concat(F.col("skin_type"), F.lit(QUERY_INFIX), F.array_join("concerns", ", ")))


def ranking_requests(normalized: DataFrame) -> DataFrame:
    """``(request_id, query_text, terms)``: what the ranking needs from a request."""
    return query_text(normalized).select("request_id", "query_text", F.col("ingredients").alias("terms"))
