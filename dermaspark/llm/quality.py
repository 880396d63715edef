"""Score the quality of documents by a sparse ensemble of rules.

Statistics of the whole text feed a forest of shallow trees. Every path from a root
to a node is a rule, a conjunction of comparisons; a logistic regression with a
lasso penalty keeps the few that matter. The kept rules and their weights become
one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dermaspark.llm.labelled import training_labels
from dermaspark.llm.storage import saved
from dermaspark.llm.text_statistics import STATISTICS, statistics

TREES, DEPTH, PENALTY = 20, 3, 0.002


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons (statistic, whether it is above, value)."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self, found: Column) -> Column:
        """1.0 where all comparisons hold for the statistics ``found``, else 0.0."""
        out = F.lit(True)
        for name, above, value in self.terms:
            own = found[name]
            out = out & (own > value if above else own <= value)
        return out.cast("double")


_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", re.M)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The paths to all nodes below the root of a tree that Spark describes as text."""
    path, rules = [], set()
    for indent, feature, sign, value in _SPLIT.findall(description):
        path = [(d, t) for d, t in path if d < len(indent)] + [(len(indent), (names[int(feature)], sign == ">", float(value)))]
        rules.add(Rule(tuple(sorted(t for _, t in path))))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, found: Column) -> Column:
        """A column expression over the statistics ``found``, from 0 to 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + rule.column(found) * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(examples: DataFrame) -> RuleEnsemble:
    """Fit an ensemble on ``found`` (statistics) and ``label`` (0.0 or 1.0).

    With one label only, or none, there are no rules, and the score is that label or 0.5.
    """
    found = sorted(r["label"] for r in examples.select("label").distinct().collect())
    if len(found) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}[found[0]] if found else 0.0, {})
    vectors = examples.withColumn("features", array_to_vector(F.array(*(F.col("found")[n] for n in STATISTICS))))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)), key=lambda r: r.terms)
    if not rules:
        share = examples.agg(F.avg("label")).first()[0]
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    fired = examples.select("label", array_to_vector(F.array(*(r.column(F.col("found")) for r in rules))).alias("features"))
    fired = saved(fired, "rule-examples")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100).fit(fired)
    return RuleEnsemble(lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w})


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """A column expression over ``text`` that scores quality, from 0 to 1, higher is better.

    ``documents`` has doc_id and text; ``labels`` has doc_id and quality (0 or 1).
    Training takes a bounded sample of the labels, without held-out documents. The
    expression fits any table with a ``text``, whatever other columns it has: only the
    text is sent to Python, and nothing is shuffled. Null and empty texts get a score
    like all others. With one label only, or none, the score is that label or 0.5.
    """
    labelled = documents.select("doc_id", "text").join(F.broadcast(training_labels(labels, "quality")), "doc_id")
    rules = fit_rules(saved(labelled.select("label", statistics(F.col("text")).alias("found")), "quality-examples"))
    # Bound once to a variable, as many rules read the statistics.
    return F.transform(F.array(statistics(F.col("text"))), rules.score)[0]
