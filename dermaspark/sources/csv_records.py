"""Records of large CSV files, read by many tasks.

Quoted fields may span lines, so where a record begins depends on all quotes before it.
A file is read as lines, in splits of equal size. A first pass counts for each split its
quotes and the records that begin in it; adding these up tells whether a split starts
inside a quoted field and how many records lie before it. A second pass joins lines to
records. Only records that lie across splits are shuffled.

Quoting is that of RFC 4180: quotes stand around fields, and doubled inside them.
Lines end in ``\\n`` or ``\\r\\n``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
PIECES = "file int, record bigint, split int, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, start, value)``: lines, with their file's place by name and where their split starts in it.

    Both passes must see the same splits. By default their size follows the executors at
    hand, so the files are read by a session of their own in which it is fixed now.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    own.conf.set("spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))
    text = own.read.option("lineSep", "\n").text(path)
    files = sorted(f.replace("file:///", "file:/", 1) for f in text.inputFiles())
    place = F.array_position(F.array(*map(F.lit, files)), F.col("_metadata.file_path")).cast("int")
    lines = text.select(place.alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    return spark.createDataFrame([], "file int, start bigint, value string").limit(0).union(lines)


def _by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The parts of a batch that lie in one split each."""
    file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
    cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield (int(file[a]), int(start[a])), batch.slice(a, b - a)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its quotes, and the records that begin in it if it starts outside or inside a quoted field."""
    found: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        for split, part in _by_split(batch):
            seen = found.setdefault(split, [0, 0, 0])
            quotes, filled = part["quotes"].to_numpy(), part["filled"].to_numpy(zero_copy_only=False)
            odd = (seen[0] + np.cumsum(quotes) - quotes) % 2 == 1
            seen[0] += int(quotes.sum())
            seen[1] += int((filled & ~odd).sum())
            seen[2] += int((filled & odd).sum())
    rows = [(*split, *seen) for split, seen in found.items()]
    names = ("file", "start", "quotes", "outside", "inside")
    yield pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(names)})


def _join(starts: dict[tuple[int, int], tuple[int, bool, int]]):
    """Lines to records; a record that lies across splits comes in pieces that name their split."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number, inside, torn, held, record = None, 0, False, False, [], 0
        for batch in batches:
            out = []
            for at, part in _by_split(batch):
                if at != split:
                    if held:
                        out.append((split[0], record, number, "\n".join(held)))
                    split, held = at, []
                    number, inside, record = starts[at]
                    torn = inside
                for line in part["value"].to_pylist():
                    if not inside:
                        if line in ("", "\r"):
                            continue
                        record += 1
                    held.append(line)
                    inside ^= line.count('"') % 2 == 1
                    if not inside:
                        out.append((split[0], record, number if torn else None, "\n".join(held)))
                        torn, held = False, []
            yield _pieces(out)
        if held:
            yield _pieces([(split[0], record, number, "\n".join(held))])
    return run


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    file, record, split, text = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), pa.array(record, pa.int64()), pa.array(split, pa.int32()),
                                       pa.array(text, pa.string())], ["file", "record", "split", "text"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The fields of a CSV file with a header as text, and ``_record``, the record's position from 1.

    ``path`` may be a folder of files that continue each other in the order of their names,
    each with the same header. The files are read once when this is called.
    """
    lines = _lines(spark, path)
    marks = lines.select("file", "start", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
                         (~F.col("value").isin("", "\r")).alias("filled"))
    tallies = marks.mapInArrow(_tally, "file bigint, start bigint, quotes bigint, outside bigint, inside bigint").collect()

    starts, torn, before = {}, [], {}
    file, inside, record, total = None, False, 0, 0
    for number, t in enumerate(sorted(tallies)):
        if t.file != file:
            # The header is record 1 of each file.
            total += max(record - 1, 0)
            file, inside, record = t.file, False, 0
            before[file] = total - 1
        starts[t.file, t.start] = (number, inside, record)
        ends_inside = inside ^ (t.quotes % 2 == 1)
        if inside or ends_inside:
            torn.append(f"{t.file}:{t.start}")
        record += t.inside if inside else t.outside
        inside = ends_inside

    records = lines.mapInArrow(_join(starts), PIECES).where("split IS NULL").drop("split")
    if torn:
        pieces = lines.where(F.concat_ws(":", "file", "start").isin(torn)).mapInArrow(_join(starts), PIECES)
        whole = F.array_sort(F.collect_list(F.struct("split", "text")))
        records = records.union(pieces.where("split IS NOT NULL").groupBy("file", "record").agg(
            F.array_join(whole["text"], "\n").alias("text")))

    names = spark.read.options(header=True, **OPTIONS).csv(path).columns
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map(F.lit(0), F.lit(0))
    text = F.regexp_replace("text", r"\r\z", "")
    return (
        records.where(F.col("record") > 1)
        .select((F.col("record") + offset[F.col("file")]).cast("bigint").alias("_record"),
                F.from_csv(text, schema, {**OPTIONS, "lineSep": "\n"}).alias("_fields"))
        .select("_record", "_fields.*")
    )
