"""Judge URLs by host rules and, where none fits, by two character language models.

URLs that rules allow or block train one model each: smoothed Markov models whose
order varies with what was seen. The probability of a character after a context
mixes its count there with the probability after the context's shorter form, down
to single characters. A URL's score is the mean difference of log-probabilities
under both models; the threshold lies midway between the median scores of allowed
and blocked URLs.

Counts are gathered over all URLs. Scores are looked up once per distinct string
of ``ORDER`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved

#: Longest string counted: a character and the context before it.
ORDER = 5
#: Weight of the shorter context's probability, in characters seen.
SMOOTHING = 2.0
#: Characters that stand for the start of a URL.
START = "\x02" * (ORDER - 1)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the start of a path, like ``example.org/en/``. It fits the
    host and its subdomains.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _windows(urls: DataFrame) -> DataFrame:
    """Every character of ``judged`` with the ``ORDER - 1`` characters before it, as ``window``."""
    padded = F.concat(F.lit(START), F.col("judged"))
    places = F.sequence(F.lit(1), F.length("judged"))
    strings = F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))
    return urls.where(F.length("judged") > 0).select("*", F.explode(strings).alias("window"))


def character_model(windows: DataFrame) -> DataFrame:
    """Log-probability ratio of the last character of each ``window``, given its counts in allowed and blocked URLs.

    Counts for shorter contexts follow from those of the windows. A window need not
    have been counted: contexts never seen leave the shorter ones' probability.
    """
    table = windows.select("window", *(F.lit(1 / 256).alias(f"p_{c}") for c in ("allowed", "blocked")), "allowed", "blocked")
    for size in range(1, ORDER + 1):
        tail = F.substring("window", ORDER - size + 1, size)
        context = F.substring("window", ORDER - size + 1, size - 1)
        table = table.withColumns({"tail": tail, "context": context})
        own = table.groupBy("context", "tail").agg(*(F.sum(c).alias(f"n_{c}") for c in ("allowed", "blocked")))
        all_of = own.groupBy("context").agg(*(F.sum(f"n_{c}").alias(f"all_{c}") for c in ("allowed", "blocked")))
        table = table.join(own.join(all_of, "context").drop("context"), "tail").withColumns({
            f"p_{c}": (F.col(f"n_{c}") + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING) for c in ("allowed", "blocked")
        }).select("window", "p_allowed", "p_blocked", "allowed", "blocked")
        table = saved(table, "url-model")
    return table.select("window", (F.log("p_allowed") - F.log("p_blocked")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The host, path, fitting rule and verdict of every page.

    ``pages`` has page_id and url; ``rules`` maps a host and start of a path to
    ``allow`` or ``block``. Returns ``page_id``, ``host``, ``path``, ``rule`` (null
    where none fits), ``score`` (null for URLs with a rule and for empty ones) and
    ``verdict``.

    Null URLs and those without ``://`` have an empty host and path. Without a rule,
    an empty URL is allowed, and so is every URL when the rules leave nothing to
    learn from. Repeated rows each get a row. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    urls = urls.withColumns({"decided": verdict, "judged": F.concat("host", "path")})
    distinct = saved(urls.groupBy("judged", "decided").agg(F.count("*").alias("pages")), "urls")

    windows = saved(_windows(distinct).groupBy("judged", "decided", "pages", "window").agg(F.count("*").alias("times")), "url-windows")
    counts = windows.groupBy("window").agg(*(
        F.sum(F.when(F.col("decided") == d, F.col("times") * F.col("pages")).otherwise(0)).alias(name)
        for d, name in (("allow", "allowed"), ("block", "blocked"))))
    ratios = character_model(counts)
    scores = saved(
        windows.join(ratios, "window").groupBy("judged", "decided", "pages")
        .agg((F.sum(F.col("ratio") * F.col("times")) / F.sum("times")).alias("score")), "url-scores")
    middle = scores.agg(*(F.percentile_approx(F.when(F.col("decided") == d, F.col("score")), 0.5, 10_000).alias(d) for d in ("allow", "block"))).first()
    known = middle["allow"] is not None and middle["block"] is not None
    least = (middle["allow"] + middle["block"]) / 2 if known else float("-inf")
    own = scores.where("decided is null").select("judged", "score")
    decided, open_urls = urls.where("decided is not null"), urls.where("decided is null")
    return decided.select("page_id", "host", "path", "rule", F.lit(None).cast("double").alias("score"), F.col("decided").alias("verdict")).union(
        open_urls.join(own, "judged", "left").select(
            "page_id", "host", "path", "rule", "score",
            F.when(F.coalesce("score", F.lit(float("inf"))) >= least, "allow").otherwise("block").alias("verdict")))
