"""Lexicon-based compound sentiment of short texts (review titles).

Rules: a title is split on white space; each token is stripped of edge
punctuation and lowercased for lookup. A ``word`` token starts at its valence,
gains 0.733 in its sign when written in capitals inside a title that also has
lower-case letters, then for each of the three preceding tokens (nearest first)
gains ``booster amount x (1, 0.95, 0.9)`` in the sign that it then has, or is
multiplied by -0.74 for a negation: "really not good" is worse than "not good". With a ``but`` token, words before the first ``but``
weigh 0.5 and words after it 1.5. The sum ``s``, when non-zero, gains 0.292 per
``!`` (at most four) and 0.18 per ``?`` for two or three of them (0.96 beyond)
in its sign. The score is ``s / sqrt(s^2 + 15)`` rounded to 4 places.

Scores depend only on the title text, so each distinct title is scored once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import lookup_token, split_ws

CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
BANG_BOOST, BANG_MAX = 0.292, 4
QUESTION_BOOST, QUESTION_MAX = 0.18, 0.96
ALPHA = 15.0


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per token: word valence, booster amount and negation flag."""
    kind = F.col("kind")
    return lexicon.groupBy("token").agg(
        F.max(F.when(kind == "word", F.col("valence"))).alias("word_valence"),
        F.max(F.when(kind == "booster", F.col("valence"))).alias("booster"),
        F.max(kind == "negation").alias("negation"),
    ).where(F.col("word_valence").isNotNull() | F.col("booster").isNotNull() | F.col("negation"))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def punctuation_boost(text: Column) -> Column:
    """What the exclamation and question marks of a text add to its sum."""
    q = _count_char(text, "?")
    return F.least(_count_char(text, "!"), F.lit(BANG_MAX)) * F.lit(BANG_BOOST) + (
        F.when(q > 3, F.lit(QUESTION_MAX)).when(q > 1, q * F.lit(QUESTION_BOOST)).otherwise(0.0))


def compound(s: Column) -> Column:
    """Squash a summed valence into -1..1 and round half away from zero to 4 places."""
    return F.round(s / F.sqrt(s * s + F.lit(ALPHA)), 4)


def score_texts(texts: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment") -> DataFrame:
    """``(text, out)`` for each distinct non-blank text of ``texts[text]``."""
    t = F.col(text)
    distinct = texts.select(text).where(t.isNotNull()).distinct()
    staged = distinct.select(
        text,
        F.posexplode(split_ws(t)).alias("pos", "raw"),
        (F.upper(t) != t).alias("has_lower"),
    ).withColumn("token", lookup_token(F.col("raw")))

    joined = staged.join(lexicon_entries(lexicon), "token", "left")

    w = Window.partitionBy(text).orderBy("pos")
    is_caps = (F.upper("raw") == F.col("raw")) & (F.lower("raw") != F.col("raw"))
    v = F.col("word_valence") + F.when(is_caps & F.col("has_lower"), F.lit(CAPS_BOOST) * F.signum("word_valence")).otherwise(0.0)
    for d, scale in enumerate(DISTANCE_SCALE, start=1):
        boost = F.coalesce(F.lag("booster", d).over(w), F.lit(0.0)) * F.lit(scale) * F.signum(v)
        negate = F.when(F.coalesce(F.lag("negation", d).over(w), F.lit(False)), F.lit(NEGATION_FACTOR)).otherwise(1.0)
        v = (v + boost) * negate
    # Null without a ``but``. Found among the tokens at hand: a look at the whole title would be repeated for each of them.
    but_at = F.min(F.when(F.col("token") == "but", F.col("pos"))).over(Window.partitionBy(text))
    weight = (
        F.when(F.col("pos") < but_at, F.lit(BUT_BEFORE))
        .when(F.col("pos") > but_at, F.lit(BUT_AFTER))
        .otherwise(1.0)
    )
    contributions = joined.select(text, F.when(F.col("word_valence").isNotNull(), v * weight).alias("c"))
    sums = contributions.groupBy(text).agg(F.coalesce(F.sum("c"), F.lit(0.0)).alias("s"))

    s = F.col("s")
    boosted = F.when(s != 0, s + F.signum(s) * punctuation_boost(t)).otherwise(s)
    scored = distinct.join(sums, text, "left").select(text, compound(F.coalesce(boosted, F.lit(0.0))).alias(out))
    return scored


def attach_sentiment(rows: DataFrame, lexicon: DataFrame, title: str = "review_title",
                     out: str = "review_sentiment", save: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Add ``out`` to ``rows`` from their title; NULL or blank titles score 0.

    ``save`` may write the scores of the distinct titles and read them back: the
    join then stands alone, so that Spark can split a title that many rows share.
    """
    scores = save(score_texts(rows, title, lexicon, "_score"))
    return (
        rows.join(scores, title, "left")
        .withColumn(out, F.coalesce(F.col("_score"), F.lit(0.0)))
        .drop("_score")
    )
