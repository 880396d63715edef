"""Corpus operators against plain restatements, on small rows made up for the tests."""

import glob
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dermaspark.llm import bpe, decontamination, near_duplicates, personal_data, quality, sharding, sketches, toxicity, url_filter, warc
from dermaspark.llm.labelled import held_out
from dermaspark.llm.storage import new_folder

COLUMNS = "doc_id bigint, text string, row string, node string, _text string"


def documents(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "a b c d")]
    for _ in range(30):
        base = [pick.choice(vocabulary) for _ in range(pick.randrange(8, 120))]
        for _ in range(pick.randrange(1, 5)):
            copy = [pick.choice(vocabulary) if pick.random() < 0.02 else w for w in base]
            out.append((len(out), " ".join(copy)))
    return out + [(len(out), out[20][1]), (len(out) + 1, "long " * 30_000)]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets, component = {}, {}
    for i, text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        component[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    got = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {tuple(r) for r in got} == {(i, len(s), component[i]) for i, s in sets.items()} and len(got) == len(texts)


def test_passages_of_any_length_are_found(spark):
    item = " ".join(f"q{i}" for i in range(25))
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny Item"), (3, None), (4, "")], "item_id bigint, text string")
    words = item.split()
    docs = documents(spark, [(1, "x " + " ".join(words[3:13]).upper() + ". y"), (2, " ".join(words[3:12])), (3, "a tiny-item"), (4, None), (5, item), (5, item)])
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, benchmark).collect())
    assert got == [(1, 12, 10, ["1"]), (2, 9, 0, []), (3, 3, 2, ["2"]), (4, 0, 0, []), (5, 25, 25, ["1"]), (5, 25, 25, ["1"])]


def test_tokens_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [(900, "Don't<|endoftext|>STOP\x1cnow ΣΣ 12½"), (901, "aaaaaaaaaaaaaaaaaaaaaaaa!!!!!!!!!!!"), (902, "日本語 \U0001f600")]
    got = bpe.decode(bpe.encode(documents(spark, texts + odd), path), path).collect()
    for (_, text), row in zip(texts + odd, sorted(got, key=lambda r: r.doc_id), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)


def test_archives_hold_each_payload_once(spark):
    same = "<p>\r\n\r\nWARC/1.1\r\n" + "é" * 200
    pages = spark.createDataFrame([(1, "http://a/", None), (3, "http://a/ b", same), (2, None, same), (4, "u", "short"), (5, "u", "short")], "page_id bigint, url string, html string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    records = warc.read_archives(spark, folder)
    assert {r.page_id: r.payload for r in records.collect()} == {1: "", 2: same, 3: None, 4: "short", 5: "short"}
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.resolve_revisits(records).collect()}
    size = len(same.encode())
    assert got == {1: ("response", None, 0), 2: ("response", None, size), 3: ("revisit", 2, size), 4: ("response", None, 5), 5: ("response", None, 5)}


def test_each_record_is_a_gzip_member(spark):
    pages = [(i, f"http://a/{i}", f"page {i} é") for i in range(40)] + [(40, "http://a/long", "x" * (17 << 20))]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    members = []
    for path in glob.glob(f"{folder}/part-*"):
        with open(path, "rb") as file:
            rest = file.read()
        while rest := rest.lstrip(b"\0"):
            member = zlib.decompressobj(31)
            members.append(member.decompress(rest))
            assert member.eof
            rest = member.unused_data
    assert len(members) == 41 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    assert {r.page_id: r.payload for r in warc.read_archives(spark, folder).collect()} == {i: html for i, _, html in pages}


def test_url_rules_and_model(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = ["https://A.Example.ORG/es/1?x", "http://example.org", "ftp://notorg/", "no scheme", None, "http://org/#a"]
    urls += [f"http://good{i}.org/" for i in range(30)] + [f"http://bad{i}.example.org/es/" for i in range(30)] + ["http://good7.net/", "http://bad7.example.net/es/"]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in range(1, 6)] == [None, None, None, None, "org/"]
    assert (got[66].verdict, got[67].verdict, got[4].verdict, got[3].host) == ("allow", "block", "allow", "")


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    docs = documents(spark, [(i, "t") for i in range(4000)] + [(None, None)])
    rows = sharding.assign_shards(docs, tree, [*tree, sharding.Shard(8, "new", "new")]).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600


def test_sketches_estimate_containment(spark, texts):
    whole = " ".join(f"v{i}" for i in range(4000))
    part = " ".join(f"v{i}" for i in range(400))
    row = spark.createDataFrame([(part, whole)], "a string, b string").select(
        sketches.containment(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("c"),
        sketches.likeness(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("l")).first()
    assert row.c == 1 and abs(row.l - 0.1) < 0.04
    ordered = sorted(texts, reverse=True)
    following = {i: ordered[(n + 1) % len(ordered)][1] or "" for n, (i, _) in enumerate(ordered)}
    for rows in (sketches.BLOCK_ROWS, 7, 1):
        assert {r.doc_id: r.next_text for r in sketches.with_next(documents(spark, texts), rows).collect()} == following


def test_ids_are_cut_into_ranges_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketches, "RANGES", 4)
    ids = [*range(0, 60, 3), 7, 7, 7, None]
    ordered = sorted(((-(2**63) if i is None else i, f"t{n}") for n, i in enumerate(ids)), key=lambda r: (-r[0], r[1]))
    got = sketches.with_next(documents(spark, [(i, f"t{n}") for n, i in enumerate(ids)]), 2).collect()
    assert {r.text: r.next_text for r in got} == {text: ordered[(n + 1) % len(ordered)][1] for n, (_, text) in enumerate(ordered)} and len(got) == len(ids)


@pytest.mark.parametrize("seed", range(3))
def test_passages_equal_a_search_at_every_word(spark, seed):
    pick = random.Random(seed)
    shared = [f"w{pick.randrange(30)}" for _ in range(60)]

    def piece(most):
        start = pick.randrange(60)
        return shared[start:start + pick.randrange(most)]

    items = [(i, " ".join(piece(25))) for i in range(25)] + [(25, "w1"), (26, "W1!"), (None, "w2 w3")]
    docs = [(i, " ".join(w for _ in range(pick.randrange(6)) for w in [*piece(40), pick.choice("xyz")])) for i in range(40)]
    want = []
    for doc, text in docs:
        words, hit, found = text.split(), set(), set()
        for item, passage in items:
            theirs = re.findall(r"[a-z0-9]+", passage.lower())
            width = min(10, len(theirs))
            windows = {tuple(theirs[k:k + width]) for k in range(len(theirs) - width + 1)} if theirs else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k:k + width]) in windows:
                    hit |= set(range(k, k + width))
                    found |= {str(item)} - {"None"}
        want.append((doc, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_passages(documents(spark, docs), benchmark).collect()
    assert sorted(map(tuple, got)) == want and any(r.n_hit for r in got)


def test_personal_data_and_redaction(spark):
    text = "é a.b@mail.example.com 10.0.0.300 1.2.3.4 +1 (980) 555-6268 or 4111 1111 1111 1111"  # made up for the test
    docs = documents(spark, [(1, text), (2, None), (3, "1" * 50_000)])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.fixed] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: [("email", 2, 22), ("ip", 34, 41), ("card", 63, 82), ("phone", 42, 59)], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[2] is None and clean[1] == "é [email] 10.0.0.300 [ip] [phone] or [card]"


def test_adjacent_card_numbers_are_all_found(spark):
    first, second = "7536784127813050", "4845168114407329"  # made up for the test, like all numbers below
    alone = [(i, f"paid by {n} today") for i, n in enumerate([first, second, "4111111111111111", "5500000000000004"])]
    docs = documents(spark, [*alone, (10, f"from {first} {second} to"), (11, f"card {second} 2024 x")])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).where("doc_id >= 10").collect()}
    assert got == {10: [("card", 5, 21), ("card", 22, 38)], 11: [("card", 5, 21)]}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).where("doc_id >= 10").collect()}
    assert clean == {10: "from [card] [card] to", 11: "card [card] 2024 x"}
    untrained = personal_data.find_personal_data(docs, training_stretches=0).where("doc_id >= 10")
    assert [r.spans for r in untrained.collect()] == [[], []]


@pytest.mark.parametrize("score,label,column", [
    (lambda d, n: d.select("doc_id", quality.quality_score(d, n).alias("score")), "quality", "score"), (toxicity.score_toxicity, "toxic", "score")])
def test_classifiers_on_held_out_documents(spark, data_dir, score, label, column):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, labels)
    assert scored.count() == docs.count()
    right = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select(F.avg(((F.col(column) >= 0.5) == (F.col(label) == 1)).cast("int"))).first()[0]
    assert right > 0.93
    assert {r[column] for r in score(docs.limit(5), labels.limit(0)).collect()} == {0.5}


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    folder = new_folder(spark, "archives")
    warc.write_archives(pages, folder)
    tree = sharding.even_tree(2)
    for found in (near_duplicates.group_near_duplicates(none), decontamination.find_passages(none, benchmark), personal_data.find_personal_data(none),
                  sketches.with_next(none), sharding.assign_shards(none, tree, tree), url_filter.judge_urls(pages, {"org/": "allow"}),
                  warc.resolve_revisits(warc.read_archives(spark, folder))):
        assert found.count() == 0
