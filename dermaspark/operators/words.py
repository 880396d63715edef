"""Word analysis of review titles: cleaned text, polar words and their counts.

These feed word clouds of what recommending and non-recommending reviewers
say: positive words of recommended reviews, negative words of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import clean_title
from dermaspark.operators.sentiment import ALPHA

POLAR_THRESHOLD = 0.05
DEFAULT_TOP_N = 200


def clean_titles(reviews: DataFrame) -> DataFrame:
    """``(review_seq, review_title, clean_title)`` per distinct review."""
    return reviews.dropDuplicates(["review_seq"]).select(
        "review_seq", "review_title", clean_title(F.col("review_title")).alias("clean_title"))


def polar_words(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(review_seq, polarity, word)`` with repeats, from catalog rows."""
    words = rows.select(
        "review_seq", "is_recommended",
        F.explode(F.split(clean_title(F.col("review_title")), " ")).alias("word"),
    ).where(F.col("word") != "")
    valences = lexicon.where(F.col("kind") == "word").groupBy("token").agg(F.max("valence").alias("valence"))
    v = F.coalesce(F.col("valence"), F.lit(0.0))
    score = v / F.sqrt(v * v + F.lit(ALPHA))
    scored = words.join(valences, words["word"] == valences["token"], "left")
    polarity = (
        F.when((F.col("is_recommended") == 1) & (score > POLAR_THRESHOLD), F.lit("positive"))
        .when((F.col("is_recommended") == 0) & (score < -POLAR_THRESHOLD), F.lit("negative"))
    )
    return scored.select("review_seq", polarity.alias("polarity"), "word").where(F.col("polarity").isNotNull())


def polar_word_counts(polar: DataFrame, lexicon: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``top_n`` words per polarity by occurrences, stop words removed."""
    stops = lexicon.where(F.col("kind") == "stop").select(F.col("token").alias("word")).distinct()
    counts = polar.join(stops, "word", "left_anti").groupBy("polarity", "word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("polarity").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
