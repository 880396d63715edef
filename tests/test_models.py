"""The full sentiment scorer and the word-piece encoder against hand-worked cases and plain restatements."""

import math
import re

import numpy as np
import pytest

from dermaspark.operators import pieces, scorer
from dermaspark.operators.retrieval import WEIGHTS
from dermaspark.plans import jobs, model_jobs

# A made-up lexicon for the hand-worked cases.
LEXICON = [("good", "word", 2.0), ("dented", "word", -1.5), ("love", "word", 3.0), ("no", "word", -1.0), ("no", "negation", None),
           ("not", "negation", None), ("never", "negation", None), ("very", "booster", 0.3), ("barely", "booster", -0.3),
           ("holy grail", "idiom", 2.9), ("good for nothing", "idiom", -2.0), ("for nothing", "idiom", -0.5), ("nothing good", "idiom", -1.0),
           (":)", "word", 1.9), ("😍", "word", 2.8)]


TITLES = [
    ("good", 2.0), ("Good, really", 2.0), ("arrived on monday", 0), ("", 0), ("   ", 0),
    ("my holy grail", 2.9), ("holy, grail", 2.9), ("very holy grail", 3.2), ("not holy grail", -0.74 * 2.9),
    ("good for nothing", -2.0), ("good for nothing good", -2.0 + 2.0), ("works for nothing good", -0.5 + 2.0),
    ("ok :)", 1.9), (":) 😍", 4.7), ("😍!", 0),
    ("VERY good", 2.0 + 0.3 + 0.733), ("very GOOD", 2.733 + 0.3), ("VERY GOOD", 2.3), ("barely good", 1.7),
    ("very so good", 2.0 + 0.3 * 0.95), ("really not good", -1.48), ("very not good", -1.48 - 0.3 * 0.95),
    ("never so good", 2.0 * 1.25), ("never ever good", -1.48), ("least good", -1.48), ("at least good", 2.0),
    ("no", -1.0), ("no good", -1.48), ("no way", -1.0),
    ("good but dented", 1.0 - 2.25), ("but good but dented", 3.0 - 2.25),
    ("good!!", 2.0 + 2 * 0.292), ("dented!", -1.792), ("good??", 2.36), ("good????", 2.96), ("hello!!", 0),
]


def test_titles_score_by_hand(spark):
    lexicon = spark.createDataFrame(LEXICON, "entry string, kind string, valence double")
    texts = spark.createDataFrame([(None,), *((title,) for title, _ in TITLES * 2)], "t string")
    got = scorer.score_texts(texts, "t", lexicon).collect()
    assert len(got) == len(TITLES)
    assert {r.t: r.sentiment for r in got} == {t: pytest.approx(s / math.sqrt(s * s + 15), abs=5.1e-5) for t, s in TITLES}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_every_review_has_a_score(spark, data_dir, name):
    rows = model_jobs.score_titles(spark, f"{data_dir}/{name}").collect()
    assert {r.review_seq for r in rows} == {r.review_seq for r in jobs.review_sentiment(spark, f"{data_dir}/{name}").collect()}
    assert len(rows) == len({r.review_seq for r in rows}) and all(-1 <= r.review_sentiment <= 1 for r in rows)
    assert len({r.review_sentiment for r in rows}) > 10


def plain_pieces(text, table):
    """The longest pieces of every word, by trying ends from the last on."""
    out = []
    for word in re.findall(r"\w+|[^\w\s]", text.lower()):
        own, start = [], 0
        while start < len(word):
            ends = [e for e in range(len(word), start, -1) if ("##" if start else "") + word[start:e] in table]
            if not ends:
                own = ["[UNK]"]
                break
            own.append(("##" if start else "") + word[start:ends[0]])
            start = ends[0]
        out += own
    return out


def plain_embedding(text, table):
    mean = np.mean([table[p] for p in plain_pieces(text, table)], axis=0)
    return mean / max(np.linalg.norm(mean), 1e-300)


def test_words_split_into_the_longest_pieces(spark):
    table = dict.fromkeys(["[UNK]", "a", "ab", "abc", "##d", "##de", "##c", "##f", "x", "##x", "é"])
    encoder = spark.createDataFrame([(p,) for p in table], "piece string")
    words = ["a", "abcd", "abcde", "abdef", "abcx", "abdf", "xx", "zz", "xyx", "é", "a" * 101]
    got = {r.word: r.pieces for r in pieces.word_pieces(spark.createDataFrame([(w,) for w in words * 2], "word string"), encoder).collect()}
    assert got == {w: plain_pieces(w, table) for w in words} and got["abdef"] == ["ab", "##de", "##f"] and got["xyx"] == ["[UNK]"]


def encoder_table(spark, folder):
    return {r.piece: np.array(r.weights, dtype=float) for r in spark.read.parquet(f"{folder}/encoder_pieces.parquet").collect()}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_concern_embeddings_equal_a_plain_mean(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    table, got = encoder_table(spark, folder), model_jobs.embed_concerns(spark, folder).collect()
    assert {r.concern_text for r in got} == {r.concern_text for r in jobs.concern_text(spark, folder).collect()}
    for r in got:
        assert len(r.embedding) == 384
        np.testing.assert_allclose(r.embedding, plain_embedding(r.concern_text, table), atol=1e-6)


def test_recommendations_equal_all_cosines(spark, data_dir):
    """Every request is compared with every catalog row; many cosines are negative."""
    folder = f"{data_dir}/odd"
    table = encoder_table(spark, folder)
    rows = jobs.saved_catalog(spark, folder).drop("embedding").toPandas().sort_values(["review_seq", "product_name", "brand_name", "price_usd"], kind="stable")
    vectors = {text: plain_embedding(text, table) for text in {str([*c]) for c in rows.concerns}}
    keys = [str([*c]) for c in rows.concerns]
    got = {}
    for r in model_jobs.recommend(spark, folder).collect():
        got.setdefault(r.request_id, {})[r["rank"]] = r
    requests = {r.request_id: r for r in jobs.normalize_requests(spark, folder).where("channel = 'api'").collect()}
    texts = {r.request_id: r.query_text for r in jobs.query_text(spark, folder).collect()}
    assert requests and set(texts) == set(requests)
    for request_id, text in texts.items():
        query = plain_embedding(text, table)
        sims = {key: float(vector @ query) for key, vector in vectors.items()}
        pool = rows.assign(sim=[round(sims[k], 12) for k in keys]).sort_values("sim", ascending=False, kind="stable").head(100)
        terms = requests[request_id].ingredients
        hits = pool[[not terms or any(t in token for t in terms for token in tokens) for tokens in pool.ingredient_list]]
        pool = (hits if len(hits) else pool).dropna(subset=["sentiment_score_norm", "rating_norm"])
        parts = zip(WEIGHTS, ("sim", "sentiment_score_norm", "rating_norm", "recommend_norm"), strict=True)
        totals = sorted(sum(w * pool[c] for w, c in parts), reverse=True)[:3]
        mine = got.get(request_id, {})
        np.testing.assert_allclose([mine[n].total_score for n in sorted(mine)], totals, atol=1e-6)
