"""Score the toxicity of documents by a factorization machine over hashed terms.

Terms are words and the starts of words, in lower case. Those that tell toxic
documents best from others become features. The machine has a weight for each term
and one for each pair, the product of two short vectors, so a harmless word may
count together with an insult and an insult may count less in some company.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermaspark.llm.labelled import training_labels
from dermaspark.llm.storage import saved
from dermaspark.llm.words import ALPHANUMERIC, Words, split_words

#: Bytes of the word starts that are terms of their own.
STARTS = (4, 5, 6, 7)
TERM_BITS = 22
TERMS, FACTORS = 400, 4


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text: its place in the chunk, and the term."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    terms = np.concatenate([words.hashes, *words.starts]) >> np.uint64(64 - TERM_BITS)
    both = np.unique(np.tile(owner, 1 + len(STARTS)) << TERM_BITS | terms.astype(np.int64))
    return both >> TERM_BITS, both & (1 << TERM_BITS) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch["label"].to_numpy()
        for words in split_words(batch["text"], ALPHANUMERIC, STARTS):
            owner, terms = _terms(words)
            found, place = np.unique(terms, return_inverse=True)
            toxic = np.bincount(place, label[words.first + owner], len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(toxic), pa.array(np.bincount(place, minlength=len(found)).astype(float))], ["term", "toxic", "texts"])


def telling_terms(examples: DataFrame, number: int = TERMS) -> list[int]:
    """The ``number`` hashed terms whose presence tells most about ``label`` in ``examples`` (text, label)."""
    size = examples.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).first()
    counts = examples.mapInArrow(_count, "term bigint, toxic double, texts double").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    toxic, clean = F.col("toxic") / size["toxic"], (F.col("texts") - F.col("toxic") + 0.5) / (size["texts"] - size["toxic"])
    worth = F.abs(toxic - clean) * F.abs(F.log((toxic + 1e-4) / clean))
    return [r["term"] for r in counts.where("texts > 2").orderBy(worth.desc(), "term").limit(number).collect()]


def _present(documents: DataFrame, terms: list[int], kept: str) -> DataFrame:
    """``documents`` with those of ``terms`` that each text has, as strings, in place of text."""
    wanted = np.sort(np.array(terms, dtype=np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TERM_BITS, dtype=bool)
        table[wanted] = True
        for batch in batches:
            for words in split_words(batch["text"], ALPHANUMERIC, STARTS):
                found = []
                for hashes in (words.hashes, *words.starts):
                    own = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
                    at = np.flatnonzero(table[own])
                    found.append((np.searchsorted(words.bounds, at, side="right") - 1) << TERM_BITS | own[at])
                both = np.unique(np.concatenate(found))
                n = len(words.bounds) - 1
                bounds = np.searchsorted(both >> TERM_BITS, np.arange(n + 1)).astype(np.int32)
                names = pa.array(both & (1 << TERM_BITS) - 1).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch[0].slice(words.first, n), pa.ListArray.from_arrays(pa.array(bounds), names)], [kept, "terms"])

    kind = documents.schema[kept].dataType.simpleString()
    return documents.select(kept, "text").mapInArrow(find, f"{kept} {kind}, terms array<string>")


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity ``score`` (0 to 1, higher is more toxic) of every document.

    ``documents`` has doc_id and text; ``labels`` has doc_id and toxic (0 or 1).
    Training takes a bounded sample of the labels, without held-out documents. Every
    row gets a score, those with null or empty texts too. With one label only, or
    none, the score is that label or 0.5. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    examples = saved(documents.join(F.broadcast(training_labels(labels, "toxic")), "doc_id").select("text", "label"), "toxic-examples")
    found = [r["label"] for r in examples.select("label").distinct().collect()]
    if len(found) < 2:
        return documents.select("doc_id", F.lit(found[0] if found else 0.5).alias("score"))
    terms = telling_terms(examples)
    vectors = CountVectorizerModel.from_vocabulary([str(t) for t in terms] or ["none"], "terms", "features")
    vectors.setBinary(True)
    training = saved(vectors.transform(_present(examples, terms, "label")).select("label", "features"), "toxic-vectors")
    machine = FMClassifier(factorSize=FACTORS, stepSize=0.05, maxIter=200, regParam=0.0005, seed=1).fit(training)
    scored = machine.transform(vectors.transform(_present(documents, terms, "doc_id")))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
