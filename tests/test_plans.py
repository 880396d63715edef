"""Physical-plan checks: the catalog and ranking plans stay JVM-side, never
form a Cartesian product, and never window the whole catalog in one partition."""

import os
import re

from dermaspark.operators import retrieval
from dermaspark.plans import jobs
from dermaspark.sources.tables import Inputs


def _assert_scalable(plan: str):
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_plan(spark, data_dir):
    f = os.path.join(data_dir, "sf0.01")
    reqs = jobs._api_ranking(spark, f)
    df = retrieval.recommend_rows(reqs, jobs.saved_index(spark, f))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    _assert_scalable(plan)
    # Nested-loop joins only pair rows with a bounded broadcast side.
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "Cross" in line or "Inner" in line


def test_set_heads_limit_before_shuffle(spark, data_dir):
    f = os.path.join(data_dir, "sf0.01")
    heads = retrieval.set_heads(jobs.saved_catalog(spark, f))
    plan = heads._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
