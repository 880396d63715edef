"""Versioned, atomically published tables on any Hadoop-compatible file system.

A table location holds immutable version folders and a ``_published`` folder
of small marker files. A version becomes visible only when its marker is
renamed into place, after all data files and Spark's ``_SUCCESS`` file exist,
so a build stopped at any point leaves nothing a reader would take as
complete; a rerun simply writes a new version. Old versions are never removed
here: retention is left to the operator of the storage.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a hidden sibling, then rename."""
    jvm = _jvm(spark)
    fs, p = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    jvm = _jvm(spark)
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the names, sizes and modification times of all files under ``paths``."""
    h = hashlib.md5()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for e in sorted(entries):
            h.update(repr(e).encode())
    return h.hexdigest()[:16]


def new_version_id() -> str:
    """A sortable, unique version name: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def latest(spark: SparkSession, location: str):
    """``(data_path, metadata)`` of the newest published version, or None."""
    names = [n for n in list_names(spark, f"{location}/{MARKERS}") if n.endswith(".json") and not n.startswith(".")]
    for name in sorted(names, reverse=True):
        meta = json.loads(read_text(spark, f"{location}/{MARKERS}/{name}"))
        data = meta["path"]
        if exists(spark, f"{data}/_SUCCESS"):
            return data, meta
    return None


def published(spark: SparkSession, location: str) -> list[tuple[str, dict]]:
    """Every complete published version at ``location``, oldest first."""
    out = []
    names = [n for n in list_names(spark, f"{location}/{MARKERS}") if n.endswith(".json") and not n.startswith(".")]
    for name in sorted(names):
        meta = json.loads(read_text(spark, f"{location}/{MARKERS}/{name}"))
        if exists(spark, f"{meta['path']}/_SUCCESS"):
            out.append((meta["path"], meta))
    return out


def _batch_marker(location: str, batch_id: int) -> str:
    return f"{location.rstrip('/')}/{MARKERS}/batch-{batch_id:012d}.json"


def batch_output(spark: SparkSession, location: str, batch_id: int) -> str | None:
    """Where the output of a stream micro-batch lies, or None before it is published."""
    marker = _batch_marker(location, batch_id)
    return json.loads(read_text(spark, marker))["path"] if exists(spark, marker) else None


def publish_batch(spark: SparkSession, df: DataFrame, location: str, batch_id: int) -> None:
    """Publish the output of one stream micro-batch exactly once.

    The marker name is derived from the batch id, so a batch that Spark replays
    after a failure is skipped when its output is already published; output of
    an attempt that died before publishing stays invisible.
    """
    marker = _batch_marker(location, batch_id)
    if exists(spark, marker):
        return
    data = f"{location.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(data)
    write_text(spark, marker, json.dumps({"batch_id": batch_id, "path": data}, sort_keys=True))


def publish(spark: SparkSession, df: DataFrame, location: str, metadata: dict | None = None,
            partition_by: str | None = None, partitions: int | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``location`` and publish it atomically.

    ``partition_by``/``partitions`` hash-partition the files by a column so that
    readers and joins on that key find rows of one key in one file set.
    """
    version = new_version_id()
    data = f"{location.rstrip('/')}/version-{version}"
    out = df
    if partition_by is not None:
        out = out.repartition(partitions, partition_by) if partitions else out.repartition(partition_by)
    out.write.mode("errorifexists").format(fmt).save(data)
    meta = dict(metadata or {})
    meta.update({"version": version, "path": data})
    write_text(spark, f"{location.rstrip('/')}/{MARKERS}/{version}.json", json.dumps(meta, sort_keys=True))
    return data


@contextmanager
def steps(spark: SparkSession, location: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame below ``location`` and reads it back.

    A long job saves its intermediate tables so: each is computed once, survives
    lost executors, and has a known size in later joins. They are removed when the
    block ends.
    """
    base = f"{location.rstrip('/')}/steps-{new_version_id()}"
    saved: list[str] = []

    def save(df: DataFrame) -> DataFrame:
        path = f"{base}/{len(saved)}"
        saved.append(path)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    try:
        yield save
    finally:
        fs, p = _fs(spark, base)
        fs.delete(p, True)


def read_latest(spark: SparkSession, location: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Rows of the newest published version at ``location``."""
    found = latest(spark, location)
    if found is None:
        raise FileNotFoundError(f"nothing published at {location}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(found[0])


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str,
                   metadata: dict | None = None) -> str:
    """Write several tables as one version (one sub-folder each) and publish them together."""
    version = new_version_id()
    data = f"{location.rstrip('/')}/version-{version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{data}/{name}")
    write_text(spark, f"{data}/_SUCCESS", "")
    meta = dict(metadata or {})
    meta.update({"version": version, "path": data, "tables": sorted(tables)})
    write_text(spark, f"{location.rstrip('/')}/{MARKERS}/{version}.json", json.dumps(meta, sort_keys=True))
    return data


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Derived tables (catalog snapshots, result folders, stream checkpoints) live
    below it so that every executor sees them. Where it is unset, a session whose
    executors all run in this process gets a new temporary folder; others raise.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(root)
    return root.rstrip("/")
