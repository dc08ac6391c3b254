"""Conversation trie, tokenizer alignment and URL filter against brute force, on small made-up tables."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agripanel.llm import token_alignment, turn_trie, url_filter

TALKS = "conv_id long, turn long, role string, text string, depth string"


def talks(spark):
    """Made-up turns: shared beginnings, a repeated row, ties, nulls and a conversation inside another."""
    rows = [(1, 0, "user", "good day"), (1, 1, "assistant", "hello there you"), (2, 0, "user", "good day"),
            (3, 0, "user", "good day"), (3, 1, "assistant", "hello there you"), (3, 2, "user", "bye"),
            (4, 0, "user", "good day"), (4, 1, "assistant", "no"), (5, None, None, None), (5, 0, "user", "good day"),
            (6, 0, "user", "good day"), (6, 0, "user", "good day"), (7, 0, "user ", "good day"), (8, 0, "user", " x\x0b\u00a0y z "),
            (9, 0, "user", "good day"), (9, 1, "assistant", "hello there you"), (None, 0, "user", "lost")]
    return spark.createDataFrame([(*r, "x") for r in rows], TALKS).repartition(3)


def brute_trie(turns, ids):
    own = defaultdict(list)
    for r in turns:
        if r["conv_id"] is not None:
            own[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    sequences = {c: tuple(x[2:] for x in sorted(own.get(c, []))) for c in {*own, *ids}}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns_ in sequences.items():
        for depth in range(len(turns_) + 1):
            members[turns_[:depth]].append(c)
            if depth:
                children[turns_[:depth - 1]].add(turns_[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    nodes = {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()}
    return nodes, {c: (min(members[s]), len(s)) for c, s in sequences.items()}


NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


@pytest.mark.parametrize("silent", [[], [0, 1, 70]])
def test_trie_equals_all_prefixes_counted_one_by_one(spark, silent):
    turns = talks(spark)
    listed = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    nodes, ends = turn_trie.prefix_trie(turns, listed)
    nodes = nodes.collect()
    want, want_ends = brute_trie(turns.collect(), silent)
    assert len(nodes) == len(want) and {tuple(r[c] for c in NODE) for r in nodes} == want
    place = {bytes(r["node"]): (r["conv_id"], r["depth"]) for r in nodes}
    assert {r["conv_id"]: place[bytes(r["node"])] for r in ends.collect()} == want_ends


def test_trie_of_nothing_is_empty(spark):
    nodes, ends = turn_trie.prefix_trie(talks(spark).where("conv_id = -1"))
    assert nodes.count() == 0 and ends.count() == 0


def test_common_ends_are_all_found():
    pick = random.Random(3)
    for n in [1, 2, 40, 3000]:
        for share in [0.01, 0.5, 0.99]:
            a, b = ([x for x in range(1, n) if pick.random() < share] + [n] for _ in range(2))
            i, j = token_alignment.shared_cuts(np.array(a), np.array(b), short=8)
            both = sorted(set(a) & set(b))
            assert sorted(i.tolist()) == i.tolist() and [a[x - 1] for x in i] == both == [b[x - 1] for x in j]


def test_links_count_every_pair_of_a_group():
    pick = random.Random(4)
    a, b = np.array([pick.randrange(5) for _ in range(300)]), np.array([pick.randrange(7) for _ in range(200)])
    a_ends, b_ends = np.array([1, 3, 150, 300]), np.array([2, 3, 100, 200])
    want, i, j = Counter(), 0, 0
    for x, y in zip(a_ends, b_ends):
        want.update((p << 32 | q) for p in a[i:x].tolist() for q in b[j:y].tolist())
        i, j = x, y
    links, times = token_alignment.links_of(a, b, a_ends, b_ends)
    assert dict(zip(links.tolist(), times.tolist())) == want


# Made up: white space of all kinds, marks of special tokens, rare letters and long runs.
TEXTS = ["  a  b\n\n c\td ", "<s> </s> <|endoftext|> x", "a\x00b  c\x1c d", "你好 世界 🎉🎉 ﬁ é é x ", " ", "a_b  (c).   d \r\n e",
         "▁ ▁a", "x" * 3000 + " " + "ab" * 999, " " * 6000 + "a", None, "", "one two", "one two", "one three don't"]


@pytest.fixture(scope="module")
def aligned(spark):
    docs = spark.createDataFrame([(i or None, x, "y") for i, x in enumerate(TEXTS)], "doc_id long, text string, links string")
    return docs, token_alignment.align_tokens(docs.repartition(3))


def test_groups_hold_the_tokens_of_both_tokenizers(aligned):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    got = {r["doc_id"]: r for r in aligned[1].collect()}
    for i, text in enumerate(TEXTS):
        row = got[i or None]
        if not text or "▁" in text:  # the second tokenizer turns that mark into a space
            assert (row["n_a"], row["n_links"], row["groups"], row["links"]) == (0, 0, "", [])
            continue
        sides = [g.split("|") for g in row["groups"].split(";")]
        ids = [[int(x) for g in sides for x in g[side].split(",")] for side in (0, 1)]
        assert ids == [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(ids[0]), len(ids[1]), len(sides))


@pytest.mark.parametrize("sent", [0, 10**6])
def test_links_are_rated_over_all_rows(aligned, sent):
    rows = aligned[1].collect()
    count = Counter(x for r in rows for x in r["links"])
    best = defaultdict(int)
    for link, n in count.items():
        best[link >> 32] = max(best[link >> 32], n)
    want = sorted((r["doc_id"] or 0, sum(n for x, n in zip(r["links"], r["times"]) if count[x] == best[x >> 32]),
                   sum(n * count[x] for x, n in zip(r["links"], r["times"]))) for r in rows)
    got = token_alignment.rate_links(aligned[1].drop("groups"), sent).collect()
    assert sorted((r["doc_id"] or 0, r["n_best"], r["count_sum"]) for r in got) == want


def test_cascade_parts_listed_keys_from_all_others():
    keys = np.random.default_rng(0).integers(0, 2**63, (60000, 2), "uint64")
    for n in [0, 1, 3000, 59999, 60000]:
        cascade = url_filter.build_cascade(keys[:n], keys[n:])
        assert url_filter.is_listed(keys, cascade).tolist() == [i < n for i in range(len(keys))]
    assert sum(len(x.bits) for x in url_filter.build_cascade(keys[:3000], keys[3000:])) < 6000


# Made-up addresses, some without a host.
URLS = ["http://a.com/x", "HTTP://WWW.Shop.Com/en/1?q#f", "https://shop.com/en/", "https://shop.com", "ftp://bad.org/", "x://sub.bad.org?y",
        "x://notbad.org/a#b", "no address", None, "", "://", "http://ÄB.net/es/:// z", "http://é.bad.org\n/es/", "http://a.com/x"]
RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "net", "/es/")]


@pytest.mark.parametrize("part_hosts,most_bytes", [(10**6, 10**6), (2, 10)])
def test_urls_are_judged_by_the_longest_rule_or_the_list(spark, part_hosts, most_bytes):
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(URLS)], "page_id long, url string, host int")
    listed = spark.createDataFrame([("bad.org",), ("unseen.org",), (None,), ("bad.org",)], "host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES, listed, part_hosts, most_bytes).collect()}
    assert got == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"), 2: ("shop.com", "/en/", "shop.com/en/", "block"),
        3: ("shop.com", "", None, "allow"), 4: ("bad.org", "/", None, "block"), 5: ("sub.bad.org", "", None, "block"),
        6: ("notbad.org", "/a", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"),
        11: ("Äb.net", "/es/:// z", "net/es/", "block"), 12: ("é.bad.org\n", "/es/", None, "allow"), 13: ("a.com", "/x", "com/", "allow")}
    none = url_filter.judge_urls(pages.where("page_id < 0"), RULES, listed.where("host = ''"), part_hosts, most_bytes)
    assert none.columns == ["page_id", "host", "path", "rule", "verdict"] and none.count() == 0


def test_a_full_word_table_keeps_words_that_recur():
    from agripanel.llm.word_table import WordTable
    made = []
    table = WordTable(lambda w: made.append(w) or len(w), most_bytes=2000)
    for i in range(500):
        assert list(table.of(["often", f"rare{i}", "often", ""])) == [5, len(f"rare{i}"), 5, 0]
        assert table.bytes < 3000 and len(table.known) + len(table.older) < 60
    assert made.count("often") == 1 and len(made) == 502 and table.one("once more") == 9


def test_plain_words_are_remembered_once():
    from pathlib import Path

    from agripanel.llm.packing import WordEncoder

    encoder = WordEncoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    text = "harvest Harvest harvest, Market. été Été !"
    ids = encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"été", "harvest"} <= set(encoder.known.known) and "market" in encoder.parts.known
    encoder.encode("plain")
    assert "plain" not in encoder.parts.known
