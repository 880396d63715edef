"""Write web pages as deduplicated WARC archives, and read them back.

Only headers are shuffled by payload digest: among records with equal payloads the
one with the smallest id is the original response, and the others become revisit
records that name it and carry no payload. Archives hold WARC 1.1 records with fresh
headers, each compressed on its own, so that readers can start at any of them.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved

#: Payloads under this many bytes are always written in full.
SMALLEST_SHARED = 100
#: Payload bytes for one archive file, which one task reads whole.
ARCHIVE_BYTES = 32 << 20

_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELD = re.compile(rb"([^:\r\n]+): ([^\r\n]*)\r\n")


def _record_id(page: Column, digest: Column) -> Column:
    """A UUID that a page's id and payload decide."""
    return F.regexp_replace(F.md5(F.concat_ws(" ", page.cast("string"), digest)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def find_revisits(headers: DataFrame) -> DataFrame:
    """Records that repeat the payload of another: record_id and the ``original`` record's id.

    ``headers`` has page_id, payload_bytes, payload_digest and record_id. Of equal
    payloads of at least ``SMALLEST_SHARED`` bytes, that with the smallest page_id is
    the original; null ids come last. Copies are counted before they are shuffled.
    """
    large = headers.where(F.col("payload_bytes") >= SMALLEST_SHARED)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return (
        large.join(first, "payload_digest").where("not page_id <=> first")
        .select("record_id", _record_id(F.col("first"), F.col("payload_digest")).alias("original")).distinct()
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each ``record`` as a gzip member that lacks the zero byte at its end.

    A member ends with the size of its content, whose last byte is zero below 16 MB. A
    larger one is complete, and readers skip the zero byte that then follows as padding.
    """
    for batch in batches:
        members = (gzip.compress(record.as_py(), 6, mtime=0) for record in batch["record"])
        yield pa.RecordBatch.from_arrays([pa.array([m[:-1] if m[-1] == 0 else m for m in members], pa.binary())], ["member"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every page (page_id, url, html) to archives in the new ``folder``.

    A null html is an empty payload and a null url is written as ``about:blank``.
    Rows that repeat both the id and the payload of another are all written in full.
    Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload.cast("binary"), 256).alias("payload_digest"))
    pages = pages.withColumn("record_id", _record_id(F.col("page_id"), F.col("payload_digest")))
    headers = saved(pages.drop("payload", "url"), "warc-headers")
    # With fewer partitions than a shuffle usually has, the join would shuffle the payloads again.
    files = max((headers.agg(F.sum("payload_bytes")).first()[0] or 0) // ARCHIVE_BYTES + 1,
                int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("payload_bytes"), F.lit(2 * _END))
    revisit = F.col("original").isNotNull()
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha-256:"), "payload_digest")),
        ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        ("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "original", F.lit(">"))),
        ("Page-ID", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")),
    ]
    header = F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in fields))
    record = F.concat(F.lit(f"WARC/1.1{_END}"), header, F.lit(_END), http, F.when(revisit, "").otherwise(F.col("payload")), F.lit(2 * _END))
    records = (
        pages.repartition(files, "record_id").join(find_revisits(headers).repartition(files, "record_id"), "record_id", "left")
        .select(record.cast("binary").alias("record"))
    )
    # The text writer puts the zero byte after each member and writes the rest as it is.
    records.mapInArrow(_compress, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _records(archive: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and payload of each record of an archive."""
    at = 0
    while at < len(archive):
        block = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(_FIELD.findall(archive, archive.index(b"\r\n", at) + 2, block - 2))
        end = block + int(fields[b"Content-Length"])
        yield fields, archive[archive.index(b"\r\n\r\n", block) + 4 : end]
        at = end + 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for fields, payload in _records(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())).read()):
                whole = fields[b"WARC-Type"] == b"response"
                refers = fields.get(b"WARC-Refers-To")
                rows.append((
                    int(fields[b"Page-ID"]) if b"Page-ID" in fields else None, fields[b"WARC-Type"].decode(), fields[b"WARC-Record-ID"].decode(),
                    refers and refers.decode(), len(payload) if whole else None, hashlib.sha256(payload).hexdigest() if whole else None,
                    payload.decode() if whole else None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


_NAMES = ["page_id", "record_type", "record_id", "original", "payload_bytes", "payload_digest", "payload"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder`` that ``write_archives`` made.

    Returns ``page_id``, ``record_type``, ``record_id``, ``original`` (the record id
    that a revisit names) and, for responses, the size, SHA-256 and text of the payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(_parse, ", ".join(f"{n} {'bigint' if t == pa.int64() else 'string'}" for n, t in zip(_NAMES, _TYPES, strict=True)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with what each revisit repeats: ``refers_to`` (a page_id), payload size and digest.

    Payloads are left out; a response's record_id leads to it.
    """
    headers = saved(records.drop("payload"), "warc-records")
    revisits, responses = headers.where("record_type = 'revisit'"), headers.where("record_type = 'response'")
    own = responses.select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["original"])
    names = ["page_id", "record_type", "record_id", "refers_to", "payload_bytes", "payload_digest"]
    return responses.withColumn("refers_to", F.lit(None).cast("long")).select(names).union(
        revisits.drop("payload_bytes", "payload_digest").join(own, "original").select(names))
