"""Few-shot prompts and batch text generation.

Every prompt carries the same example rows, picked by a seeded hash order so
that the choice is reproducible and independent of partitioning. Generation
calls a caller-supplied text model once per distinct prompt from Python
workers (``mapInPandas``), records a per-row error instead of failing the
job, and should be published before anything reads it, so that retries and
recomputation do not repeat paid calls.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.functions.text import python_repr_list
from dermaspark.operators.common import catalog_order_cols, with_one_row
from dermaspark.sources import storage

DEFAULT_SEED = 42
DEFAULT_EXAMPLES = 3
SAMPLE_COLUMNS = ("review_seq", "product_name", "brand_name", "skin_type", "concerns", "ingredients", "price_usd")
ANSWER_FIELDS = ("product_name", "brand_name", "skin_type", "concerns", "ingredients", "price", "justification")


def seeded_sample(catalog: DataFrame, n: int = DEFAULT_EXAMPLES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` rows (all if fewer) ordered by md5('<seed>:<review_seq>')."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_seq").cast("string")))
    top = (
        catalog.select(*SAMPLE_COLUMNS).withColumn("_k", key)
        .orderBy(F.col("_k").asc(), *catalog_order_cols()[1:]).limit(n)
    )
    w = F.row_number().over(Window.orderBy(F.col("_k").asc(), *catalog_order_cols()[1:]))  # at most n rows
    return top.select(w.alias("sample_no"), *SAMPLE_COLUMNS)


def plain_decimal(x) -> F.Column:
    """A double as plain decimal text without exponent or trailing zeros."""
    own = F.col(x).cast("string")
    s = F.when(own.contains("E"), F.col(x).cast("decimal(38,18)").cast("string")).otherwise(own)
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*[1-9])0+$", "$1"), r"\.0+$", "")


def fewshot_examples(sample: DataFrame) -> DataFrame:
    """One row: ``examples_text`` (numbered JSON-object lines) and ``examples`` (count)."""
    obj = F.to_json(F.struct(
        F.col("product_name"), F.col("brand_name"), F.col("skin_type"),
        python_repr_list(F.col("concerns")).alias("concerns"),
        F.col("ingredients"), plain_decimal("price_usd").alias("price"),
    ))
    line = F.concat(F.col("sample_no").cast("string"), F.lit(". "), obj)
    lines = sample.select(F.struct("sample_no", line.alias("line")).alias("l")).agg(
        F.array_sort(F.collect_list("l")).alias("ls"))
    return lines.select(
        F.coalesce(F.array_join(F.transform("ls", lambda s: s["line"]), "\n"), F.lit("")).alias("examples_text"),
        F.size("ls").alias("examples"),
    )


def prompt_text() -> F.Column:
    """The prompt of a normalised request row joined with ``examples_text``."""
    has_terms = F.size("ingredients") > 0
    clause = F.when(
        has_terms,
        F.concat(F.lit("\nMust contain: "), F.array_join("ingredients", ", "), F.lit(" (leave out any product without them)")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit("Catalog entries, for orientation:\n"), F.col("examples_text"),
        F.lit("\n\nShopper profile\nSkin: "), F.col("skin_type"), F.lit("\nConcerns: "), F.array_join("concerns", ", "), clause,
        F.lit(f"\n\nReply in JSON only: an array of 3 objects, one per recommended product, with the keys {', '.join(ANSWER_FIELDS)}."),
    )


def build_prompts(normalized: DataFrame, examples: DataFrame) -> DataFrame:
    """``(request_id, prompt, has_ingredient_clause)`` per normalised request."""
    return with_one_row(normalized, examples.select("examples_text")).select(
        "request_id", prompt_text().alias("prompt"), (F.size("ingredients") > 0).alias("has_ingredient_clause"))


def answer_prompts(prompts: DataFrame, client_factory: Callable[[], object], concurrency: int) -> DataFrame:
    """Answer every distinct prompt once; ``(prompt, response_text, error)``.

    The prompts are dealt to ``concurrency`` tasks. ``client_factory`` is called once
    per task and must return an object with a ``generate(prompt: str) -> str`` method.
    A failed call gives NULL ``response_text`` and the error text, never a failed job.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            texts, errors = [], []
            for p in batch["prompt"]:
                try:
                    texts.append(client.generate(p))
                    errors.append(None)
                except Exception as exc:  # the error is recorded on the row
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt": batch["prompt"], "response_text": texts, "error": errors})

    dealt = prompts.select("prompt").distinct().repartition(concurrency, "prompt")
    return dealt.mapInPandas(call, "prompt string, response_text string, error string")


def batch_generate(prompts: DataFrame, client_factory: Callable[[], object], location: str,
                   model_name: str = "model", concurrency: int = 16) -> DataFrame:
    """One answer or error per request: ``(request_id, prompt, response_text, error, model_name)``.

    Answers are published at ``location`` before they are joined to the requests. A
    later run with the same ``location`` calls the model only for prompts that have
    no answer there yet.
    """
    spark = prompts.sparkSession
    asked = prompts.select("prompt").distinct()
    earlier = [spark.read.parquet(path).where("error IS NULL") for path, _ in storage.published(spark, location)]
    if earlier:
        asked = asked.join(reduce(DataFrame.unionByName, earlier), "prompt", "left_anti")
    new = spark.read.parquet(storage.publish(spark, answer_prompts(asked, client_factory, concurrency), location))
    answers = reduce(DataFrame.unionByName, earlier, new)
    return prompts.join(answers, "prompt").select(
        "request_id", "prompt", "response_text", "error", F.lit(model_name).alias("model_name"))
