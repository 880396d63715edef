"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``links`` (a, b), as (id, component).

    Each step gives every id the smallest label among its neighbours and then
    that label's own label, so long chains shorten by half or more. Labels are
    pre-aggregated before they are shuffled, whatever the number of neighbours.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["id"])
            .groupBy("a").agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("id"))
            .select("id", F.col("component").alias("before"), F.least("near", "component").alias("near"))
        )
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("further"))
        after = saved(near.join(jump, "near").select("id", "before", F.least("near", "further").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.where("component < before").isEmpty():
            return labels


def with_links(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (id, component) after more ``links`` (a, b), which may bring new ids.

    Only the components that the links join are worked on, not their members.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select("b"))
    known = components.union(ends.select("id", F.col("id").alias("component"))).groupBy("id").agg(F.min("component").alias("component"))
    known = saved(known, "labels")
    a, b = (known.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b"))
    joined = links.join(a, "a").join(b, "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    after = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("further"))
    return saved(known.join(after, "component", "left").select("id", F.coalesce("further", "component").alias("component")), "labels")
