"""Session settings the jobs are designed around.

The jobs never force a physical strategy where Spark can measure instead:
adaptive execution turns joins against small derived tables into broadcasts
after seeing their real size, splits a partition that a hot key (for example
one product holding a third of all reviews) makes much larger than its
neighbours, and coalesces tiny shuffles. Stream de-duplication keeps one key
per request id, so the state store should spill to local disk (RocksDB).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "dermaspark", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings; ``extra_conf`` wins over them.

    ``spark.checkpoint.dir`` is taken from the cluster's configuration and is
    not set here: it must name a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
