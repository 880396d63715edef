"""Source divergence, byte-level tokens and conversation repair against plain restatements, on rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import pairwise

import pytest
import tiktoken

from dermaspark.llm import byte_bpe, conversations, divergence


def plain_divergence(rows, least, leading):
    """Every term of every pair of groups, one by one."""
    used, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = []
    for lang, own in texts.items():
        kept = [t for t, n in own.items() if n >= least]
        groups = {s: c for (other, s), c in used.items() if other == lang}
        whole = sum(groups.values(), Counter())
        size = {id(c): sum(c[t] for t in kept) for c in [whole, *groups.values()]}
        share = lambda c, t: 1 + 10**9 * (c[t] + 2) // (size[id(c)] + 2 * len(kept))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, c in groups.items():
            pairs = [(o, sum(gap(share(c, t), share(d, t)) for t in kept)) for o, d in groups.items() if o != source]
            leaders = [(t, gap(share(c, t), share(whole, t))) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", leaders, leading)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergence_equals_all_terms_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_BYTES", 10)
    pick = random.Random(5)
    rows = [(" ".join(pick.choices([f"{c}é" for c in "abcdefghij"] + ["Zed9zed"], range(1, 12), k=pick.randrange(30))), lang, f"s{pick.randrange(4)}")
            for lang in ("en", "de") for _ in range(40)]
    rows += [(None, "en", None), ("aé aé", None, "s0"), ("", "fr", "s0"), ("rare", "fr", "s1"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, total int")
    got = divergence.audit_sources(table, least_documents=5, leading=3).collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, 5, 3)
    assert divergence.audit_sources(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_tokens_equal_the_library(spark, rank_file):
    pick = random.Random(7)
    alphabets = ["ab", "aeiou nst", "  \n\t", "é😀ß中文", "0123456789", "'s've're", "-_=#.", "\x00\x1c\x85　a", "thequickbrownfox "]
    texts = [None, "", " ", "x", "<|endoftext|>", "a" * 3000, " " * 3000 + "x", "word " * 200_000]
    texts += ["".join(pick.choices(pick.choice(alphabets), k=pick.choice([1, 2, 5, 17, 80]))) for _ in range(2000)]
    rows = [(i if i % 7 else None, text, "y") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    with open(rank_file, encoding="ascii") as file:
        library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(file.read()), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(table, rank_file), rank_file).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids, bytes(r.bytes)) for r in got), key=order) == sorted(
        ((i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, _ in rows), key=order)
    assert byte_bpe.encode(table.limit(0), rank_file).count() == 0


def test_halves_join_to_the_same_tokens_at_every_cut(rank_file):
    with open(rank_file, encoding="ascii") as file:
        encoder = byte_bpe.TreeEncoder(byte_bpe.read_ranks(file.read()))
    for piece in (b" unbelievably", b"aaaaaaaaaaaaaaaaa", b"internationalisation", "größenwahnsinnig".encode()):
        whole = encoder.merge(piece)
        assert all(encoder.join(encoder.merge(piece[:i]), encoder.merge(piece[i:])) == whole for i in range(1, len(piece)))


def plain_repair(turns):
    """Faults, cost, audit and repaired turns of one conversation, searched from the cheapest partial repair on."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    rows, faults = [(role or " ", text or " ") for _, role, text in turns], []
    for i, (role, text) in enumerate(rows):
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else "" if end in ".!?" else "truncated")
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    waiting, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, out = heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, out)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            heappush(waiting, (cost + 4, audit + "D", at + 1, roles, out))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                steps += [(3 + extra, "R", 1, (role, rows[at][1])) for role in ("user", "assistant")] + [(extra, "K", 1, rows[at])]
        for more, edit, used, turn in steps:
            if re.fullmatch("s?(ua)*u?", roles + turn[0][0]):
                heappush(waiting, (cost + more, audit + edit, at + used, roles + turn[0][0], [*out, turn]))


def test_repairs_equal_a_search(spark):
    # Chat turns made up for the test, most of them damaged.
    pick = random.Random(11)
    talks = {i: [(pick.choice([None, 0, 1, 2, 3, 7]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                  pick.choice(["Yes.", "No!", "Why?  ", "cut off", "", " \n", None, "So. And"])) for _ in range(pick.randrange(1, 6))] for i in range(150)}
    rows = [(i, *turn, "x", 0) for i, turns in talks.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, audit string, place int").repartition(3)
    audits = conversations.audit_conversations(table)
    repaired = defaultdict(list)
    for r in conversations.repair_turns(table, audits).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: (*tuple(r)[1:], repaired[r.conv_id]) for r in audits.collect()}
    assert got == {i: plain_repair(turns) for i, turns in talks.items()}
    assert conversations.audit_conversations(table.limit(0)).count() == 0


def test_long_conversation_of_an_unnamed_customer(spark):
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(25_000)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    audits = conversations.audit_conversations(table)
    assert [tuple(r) for r in audits.collect()] == [(None, 0, 0, 0, 0, 0, 0, "K" * 25_000)]
    assert conversations.repair_turns(table, audits).where("edit = 'K'").count() == 25_000
