"""Versioned publishing: a stopped write is never taken as complete."""

import json
import os
import tempfile

from dermaspark.sources import storage


def test_unpublished_or_incomplete_versions_are_ignored(spark):
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert storage.latest(spark, loc) is None

    # Data written but the build stopped before its marker: invisible.
    spark.range(3).write.parquet(f"{loc}/version-0000000000001-dead")
    assert storage.latest(spark, loc) is None

    # A marker whose data never completed (no _SUCCESS): ignored as well.
    os.makedirs(f"{loc}/version-0000000000002-half")
    os.makedirs(f"{loc}/{storage.MARKERS}", exist_ok=True)
    with open(f"{loc}/{storage.MARKERS}/0000000000002-half.json", "w") as fh:
        json.dump({"path": f"{loc}/version-0000000000002-half", "version": "0000000000002-half"}, fh)
    assert storage.latest(spark, loc) is None

    first = storage.publish(spark, spark.range(5), loc, {"kind": "test"})
    path, meta = storage.latest(spark, loc)
    assert path == first and meta["kind"] == "test"
    second = storage.publish(spark, spark.range(7), loc)
    assert storage.latest(spark, loc)[0] == second
    assert spark.read.parquet(second).count() == 7  # a rerun replaces, never adds rows
    assert [p for p, _ in storage.published(spark, loc)] == [first, second]


def test_batch_publish_is_idempotent(spark):
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    storage.publish_batch(spark, spark.range(4), loc, 0)
    storage.publish_batch(spark, spark.range(9), loc, 0)  # a replayed batch is skipped
    outs = storage.published(spark, loc)
    assert len(outs) == 1 and spark.read.parquet(outs[0][0]).count() == 4
