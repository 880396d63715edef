"""A sentence encoder given as a table of word pieces and their weights.

A text is split into words and punctuation marks in lower case, and each word, from its
start on, into the longest pieces that the table has; pieces from inside a word begin
with ``##``. A word that cannot be spelled so is the unknown piece. The embedding is the
mean of the weights of all pieces, scaled to length 1.

The table is joined, not loaded by every worker, so it may be of any size.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN, INSIDE = "[UNK]", "##"
#: Longer words are unknown.
LONGEST_WORD = 100


def text_words(text: Column) -> Column:
    """Words (runs of letters, digits and their marks) and single punctuation marks of a text in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s\p{Cntrl}]"), F.lit(0))


def word_pieces(words: DataFrame, encoder: DataFrame) -> DataFrame:
    """``(word, pieces)`` for each distinct ``word``."""
    words = words.select("word").distinct()
    size = F.length("word")
    starts = words.where(size <= LONGEST_WORD).select("word", F.explode(F.sequence(F.lit(1), size)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.lit(1), size - F.col("start") + 1)).alias("length"))
    piece = F.concat(F.when(F.col("start") > 1, INSIDE).otherwise(""), F.substring("word", F.col("start"), F.col("length")))
    longest = (
        spans.withColumn("piece", piece).join(encoder.select("piece"), "piece", "left_semi")
        .groupBy("word", "start").agg(F.max(F.struct("length", "piece")).alias("found"))
        .groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("start", "found"))).alias("found"))
    )
    # Follow the longest pieces from the first character; ``next`` stays where none begins.
    spelled = F.aggregate(
        F.sequence(F.lit(1), size), F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("pieces")),
        lambda state, at: F.when((at == state["next"]) & F.try_element_at("found", at).isNotNull(), F.struct(
            (at + F.try_element_at("found", at)["length"]).alias("next"),
            F.array_append(state["pieces"], F.try_element_at("found", at)["piece"]).alias("pieces"))).otherwise(state))
    spelled = longest.withColumn("spelled", spelled).where(F.col("spelled.next") > size).select("word", F.col("spelled.pieces").alias("pieces"))
    return words.join(spelled, "word", "left").select("word", F.coalesce("pieces", F.array(F.lit(UNKNOWN))).alias("pieces"))


def embed_texts(texts: DataFrame, text: str, encoder: DataFrame) -> DataFrame:
    """``(text, embedding)`` for each distinct text that has words; ``encoder`` has ``piece`` and ``weights``."""
    words = texts.select(text).distinct().select(text, F.explode(text_words(F.col(text))).alias("word"))
    pieces = word_pieces(words, encoder).select("word", F.explode("pieces").alias("piece"))
    used = words.join(pieces, "word").groupBy(text, "piece").agg(F.count("*").cast("double").alias("times"))
    vectors = encoder.select("piece", array_to_vector(F.col("weights").cast("array<double>")).alias("weights"))
    mean = used.join(vectors, "piece").groupBy(text).agg(vector_to_array(Summarizer.mean(F.col("weights"), F.col("times"))).alias("mean"))
    norm = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    return mean.withColumn("norm", norm).select(
        text, F.transform("mean", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(0.0).cast("float")).alias("embedding"))
