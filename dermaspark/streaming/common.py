"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dermaspark.sources import schemas, storage


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Arriving Parquet files of table ``name`` in ``folder`` as a stream.

    Files and folders of part files named ``<name>*.parquet`` (for example one
    per export delivery) are picked up as they appear, read with the table's
    declared schema. A micro-batch takes up to ``max_files_per_trigger`` files.
    """
    return (
        spark.readStream.schema(schemas.BY_NAME[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{folder}/{name}*.parquet")
    )


# Layout version of stream checkpoints and outputs; bump when a streaming
# plan changes in a way its old checkpoint cannot resume (stateful operators).
STREAM_FORMAT = 5


def stream_location(spark: SparkSession, folder: str, job: str) -> str:
    """Folder of a streaming job below the shared work folder.

    It is keyed by the source folder's path, not its contents, so that a
    restart after new files arrive resumes from the same checkpoint.
    """
    key = hashlib.md5(folder.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{storage.work_root(spark)}/streams/{key}/{job}-format-{STREAM_FORMAT}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Long-running deployments use a processing-time trigger instead; the plan,
    checkpoint and sink are the same.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()
