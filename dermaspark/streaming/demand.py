"""Weekly counts of what customers ask for, kept current as requests arrive.

Deliveries can repeat at any time, so the ids of counted requests are remembered, but
only while their week is open. A week closes for good some whole weeks after its end;
then Spark drops its ids from the state and ignores whatever still arrives for it, which
can only be repeats, because requests first arrive in the order of their submission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.operators.requests import normalize_form, shape_api
from dermaspark.sources import storage
from dermaspark.streaming.common import run_until_caught_up, stream_location, stream_table

COUNTS_SCHEMA = "week date, kind string, term string, requests bigint"

_WEEK = 7 * 86_400
#: The first Monday of Unix time, 1970-01-05.
_MONDAY = 4 * 86_400


def with_week(requests: DataFrame) -> DataFrame:
    """Add ``week_end``, the Monday 00:00 UTC after ``submitted_at``, in any session time zone."""
    week = F.floor((F.unix_seconds("submitted_at") - _MONDAY) / _WEEK)
    return requests.withColumn("week_end", F.timestamp_seconds((week + 1) * _WEEK + _MONDAY))


def count_terms(requests: DataFrame) -> DataFrame:
    """Requests per week, kind of term and term; a request counts once for a term that it repeats.

    ``requests`` has each request once, with ``week_end`` and the lists ``concerns`` and ``ingredients``.
    """
    week = F.date_from_unix_date((F.unix_seconds("week_end") / 86_400).cast("int") - 7)

    def terms(kind: str, column: str) -> Column:
        return F.transform(F.array_distinct(column), lambda term: F.struct(F.lit(kind).alias("kind"), term.alias("term")))

    asked = F.concat(terms("concern", "concerns"), terms("ingredient", "ingredients"))
    return requests.select(week.alias("week"), F.explode(asked).alias("asked")).groupBy("week", "asked.kind", "asked.term").agg(F.count("*").alias("requests"))


def streaming_weekly_demand(spark: SparkSession, folder: str, open_weeks: int = 1) -> DataFrame:
    """Requests of both channels per week and requested concern or ingredient, each request counted once.

    A week is final once a request has arrived that was submitted more than
    ``open_weeks`` weeks after its end. Each micro-batch adds its new requests to the
    counts so far and publishes them under its batch id, so a replayed batch adds nothing.
    """
    loc = stream_location(spark, folder, f"weekly_demand-{open_weeks}")
    # Each channel has its own watermark and the later one waits, so neither closes a week for the other.
    shapes = {"requests": shape_api, "form_requests": normalize_form}
    api, forms = (
        with_week(shape(stream_table(spark, folder, name), "submitted_at")).withWatermark("week_end", f"{open_weeks + 1} weeks")
        for name, shape in shapes.items())
    new = api.unionByName(forms).dropDuplicates(["channel", "request_id", "week_end"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_terms(batch)
        earlier = storage.latest(spark, f"{loc}/counts")
        if earlier:
            counts = counts.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(earlier[0]))
        counts = counts.groupBy("week", "kind", "term").agg(F.sum("requests").alias("requests"))
        storage.publish_batch(spark, counts, f"{loc}/counts", batch_id)

    run_until_caught_up(new.writeStream.foreachBatch(per_batch), f"{loc}/checkpoint")
    done = storage.latest(spark, f"{loc}/counts")
    return spark.read.schema(COUNTS_SCHEMA).parquet(done[0]) if done else spark.createDataFrame([], COUNTS_SCHEMA)
