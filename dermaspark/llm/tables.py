"""The operators applied to the tables of a data folder.

Every function takes a session and a folder with one Parquet file or folder per
table, reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.llm import bpe, byte_bpe, decontamination, divergence, near_duplicates, personal_data, quality, sharding, sketches, toxicity, url_filter, warc
from dermaspark.llm.labelled import held_out
from dermaspark.llm.storage import new_folder

#: Hosts and path starts whose verdict is settled; the longest that fits decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SHARDS = 8
#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of ``benchmark``, and in how many of its items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and whether the document is the one to keep."""
    groups = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), _sha256(F.col("text")).alias("decoded_sha256"))


def document_byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level tokens of each document, with digests of its ids and of what they decode to.

    The ranks are those of ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source of ``documents`` are from the other sources of its language, and which words stand out."""
    return divergence.audit_sources(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and tell which page holds each payload."""
    archives = new_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.resolve_revisits(warc.read_archives(spark, archives)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it tells an edited copy and the next document apart.

    The edited copy has the last third of its characters replaced by the start of
    the next document.
    """
    documents = sketches.with_next(_table(spark, folder, "documents"))
    length = F.length("text")
    cut = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    documents = documents.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
    documents = documents.withColumn("edited_sketch", sketches.sketch(F.col("edited")))
    return documents.select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
        sketches.serialized(F.col("sketch")).alias("fingerprint"), sketches.serialized(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard once there is one more."""
    tree = sharding.even_tree(SHARDS)
    grown = [*tree, sharding.Shard(SHARDS, "added", "added")]
    return sharding.assign_shards(_table(spark, folder, "documents"), tree, grown).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document and whether it is good enough to keep."""
    documents = _table(spark, folder, "documents")
    scores = documents.select("doc_id", quality.quality_score(documents, _table(spark, folder, "labels")).alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document and whether it counts as toxic."""
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: counts and a digest of fixed forms, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(_span_list(fixed)).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))
