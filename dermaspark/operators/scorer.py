"""The full rule-based sentiment scorer: idioms, emoticons and words with their context.

The rules are those of the published scorer for short social texts (Hutto and Gilbert,
ICWSM 2014). A text is split on white space. From left to right, the longest entry that
begins at a word counts, so idioms of several words and emoticons are found before
single words. Each entry with a valence is then changed by the three before it, nearest
first, as in ``dermaspark.operators.sentiment``, with three more rules: boosters in
capitals count more, "never so" and "never this" strengthen, and "least" negates unless
it follows "at" or "very".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import split_ws
from dermaspark.operators.sentiment import (BUT_AFTER, BUT_BEFORE, CAPS_BOOST, DISTANCE_SCALE, NEGATION_FACTOR,
                                            compound, punctuation_boost)

NEVER_SO = 1.25
MOST_WORDS = 3


def _word(raw: Column) -> Column:
    """A word without punctuation around it; where at most two characters would be left it stays, as emoticons do."""
    bare = F.regexp_replace(raw, r"^\p{Punct}+|\p{Punct}+$", "")
    return F.lower(F.when(F.length(bare) > 2, bare).otherwise(raw))


def _entries(lexicon: DataFrame) -> DataFrame:
    """One row per entry; an idiom has a valence like a word."""
    value = lambda *kinds: F.max(F.when(F.col("kind").isin(*kinds), F.col("valence")))
    return lexicon.groupBy("entry").agg(
        value("word", "idiom").alias("valence"), value("booster").alias("booster"), F.max(F.col("kind") == "negation").alias("negation"))


def _units(texts: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Each text as ``units``: the longest entries from left to right, and the words between them."""
    words = F.transform(split_ws(F.col(text)), lambda raw: F.struct(raw.alias("raw"), _word(raw).alias("word")))
    spread = texts.select(text, words.alias("words")).select(text, "words", F.posexplode("words").alias("at", "own"))
    size = F.size("words") - F.col("at")
    phrases = F.filter(
        F.array(*(F.struct(F.lit(n).alias("length"), F.when(size >= n, F.array_join(F.slice(F.col("words")["word"], F.col("at") + 1, F.lit(n)), " ")).alias("entry"))
                  for n in range(1, MOST_WORDS + 1))), lambda p: p["entry"].isNotNull())
    found = (
        spread.select(text, "at", F.col("own.raw").alias("raw"), F.explode(phrases).alias("phrase")).select(text, "at", "raw", "phrase.*")
        .join(_entries(lexicon).withColumn("known", F.lit(True)), "entry", "left").where("length = 1 OR known")
    )
    unit = F.struct("length", "raw", "entry", "valence", "booster", F.coalesce("negation", F.lit(False)).alias("negation"))
    longest = found.groupBy(text, "at").agg(F.max_by(unit, "length").alias("unit"))
    units = longest.groupBy(text).agg(F.array_sort(F.collect_list(F.struct("at", "unit"))).alias("units"))
    # A unit counts if it begins where the one before it that counts has ended.
    begins = F.aggregate(
        "units", F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("kept")),
        lambda state, u: F.when(u["at"] < state["next"], state).otherwise(
            F.struct((u["at"] + u["unit"]["length"]).alias("next"), F.array_append(state["kept"], u["at"]).alias("kept"))))["kept"]
    return units.select(text, F.posexplode(F.transform(begins, lambda at: F.col("units")[at]["unit"])).alias("place", "unit")).select(text, "place", "unit.*")


def score_texts(texts: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment") -> DataFrame:
    """``(text, out)`` for each distinct text; null texts are left out, blank ones score 0.

    ``lexicon`` has ``entry`` (lower case), ``kind`` (word, idiom, booster or negation)
    and ``valence``, an amount with a sign for boosters. A word that also negates, such
    as "no", has no valence of its own before another entry with one.
    """
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct()
    order = Window.partitionBy(text).orderBy("place")
    upper = (F.upper("raw") == F.col("raw")) & (F.lower("raw") != F.col("raw"))
    mixed = F.min(upper).over(Window.partitionBy(text)) != F.max(upper).over(Window.partitionBy(text))
    units = _units(distinct, text, lexicon).withColumn("capitals", upper & mixed)
    before = lambda column, distance, default: F.coalesce(F.lag(column, distance).over(order), F.lit(default))

    v = F.when(F.col("booster").isNull() & ~(F.col("negation") & F.lead("valence").over(order).isNotNull()), F.col("valence"))
    own = v.isNotNull()
    v = v + F.when(F.col("capitals"), CAPS_BOOST * F.signum(v)).otherwise(0.0)
    strengthens = F.lit(False)
    for distance, scale in enumerate(DISTANCE_SCALE, 1):
        amount = before("booster", distance, 0.0)
        louder = F.when((amount != 0) & before("capitals", distance, False), CAPS_BOOST).otherwise(0.0)
        v = v + (amount * F.signum(v) + louder * F.signum(v)) * scale
        negates = before("negation", distance, False)
        if distance == 1:
            negates = negates | ((before("entry", 1, "") == "least") & ~before("entry", 2, "").isin("at", "very"))
        never = (before("entry", distance, "") == "never") & strengthens
        v = v * F.when(never, NEVER_SO).when(negates, NEGATION_FACTOR).otherwise(1.0)
        strengthens = strengthens | before("entry", distance, "").isin("so", "this")
    but = F.min(F.when(F.col("entry") == "but", F.col("place"))).over(Window.partitionBy(text))
    weight = F.when(F.col("place") < but, BUT_BEFORE).when(F.col("place") > but, BUT_AFTER).otherwise(1.0)
    sums = units.select(text, F.when(own, v * weight).alias("value")).groupBy(text).agg(F.sum("value").alias("total"))
    total = F.coalesce("total", F.lit(0.0))
    return distinct.join(sums, text, "left").select(text, compound(total + F.signum(total) * punctuation_boost(F.col(text))).alias(out))
