"""Prepare the documents of a data folder for training, stage by stage.

The stages reject documents of low quality, keep one of each group of near
duplicates, drop documents with benchmark passages, replace personal data by its
kind, and encode the rest. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dermaspark.llm import bpe, decontamination, near_duplicates, personal_data, quality
from dermaspark.llm.storage import saved
from dermaspark.llm.tables import LEAST_QUALITY


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those whose doc_id is in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose quality score is under ``LEAST_QUALITY``.

    An empty document is judged by its score like any other.
    """
    return docs.where(quality.quality_score(docs, spark.read.parquet(f"{folder}/labels.parquet")) >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest doc_id.

    Of rows that repeat its doc_id one stays. Texts without words are no duplicates of
    each other, and rows without a doc_id stay.
    """
    groups = saved(near_duplicates.group_near_duplicates(docs), "near-duplicate-groups")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id").union(repeated.select("doc_id"))).union(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; n_chars follows the new text."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document and the text that they decode to.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
