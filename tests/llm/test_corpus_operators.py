"""Corpus operators against brute force, round trips and held-out labels, on small made-up tables."""

import hashlib
import os
import random
import re
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from agripanel.llm import chat, fingerprints, jobs, licenses, mixing, near_duplicates, packing, pieces, search, sharding, toxicity
from agripanel.llm.components import components
from agripanel.llm.running import running_total, shuffled_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a, b in product(["ba", "ko", "lu", "mi", "ne", "the", "of"], ["", "ra", "so", "ti", "vu"])]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(n))


def odd_rows():
    """Null, blank, very long, repeated and tied rows (all made up)."""
    long_text = prose(1, 20000)
    return [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, "one", "en", "a", 3),
            (5, "ONE", "de", "b", 3), (6, long_text, "en", "a", 9), (7, long_text + " end", "en", "b", 9),
            (8, prose(2, 40), "en", "b", 9), (8, prose(2, 40), "en", "b", 9), (None, prose(2, 40), "en", "b", 9),
            (10, prose(3, 300), "fr", None, 9), (11, prose(3, 290), "fr", "c", 9), (12, "é\x00<|endoftext|>x", "fr", "c", 9)]


@pytest.fixture(scope="module")
def odd(spark):
    return (spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
            .withColumns({"n_shingles": F.lit(1), "component": F.lit("x"), "path": F.lit(2), "epoch": F.lit(0), "row": F.lit(0)}))


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("doc_id = -1")


def word_sets(rows):
    out = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        out[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    return out


def linked(sets):
    """Smallest document reached from each by links of at least 0.75, by comparing all pairs."""
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def edited(text, changes, seed):
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    texts = [prose(i, 60 + i) for i in range(20)]
    texts += [edited(texts[i % 4], 1 + i % 5, i) for i in range(120)] + texts[:3]
    rows = list(enumerate(texts))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets, expected = word_sets(rows), linked(word_sets(rows))
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_outlines_differ_in_no_more_bits_than_sets_in_shingles():
    for i in range(40):
        a, b = (near_duplicates.shingles(x) for x in (prose(i, 30 * i + 1), edited(prose(i, 30 * i + 1), i, i)))
        bits = near_duplicates.outline(a) ^ near_duplicates.outline(b)
        assert np.bitwise_count(bits.view("uint64")).sum() <= len(np.setxor1d(a, b))


def test_near_duplicates_of_odd_rows(odd, none):
    got = near_duplicates.near_duplicates(odd)
    assert got.count() == len(odd_rows())
    assert {r.doc_id: r.component_id for r in got.collect()} == {
        None: None, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 10: 10, 11: 10, 12: 12}
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8, 10, 12]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(chain.unionByName(spark.createDataFrame([(900, 901)], "a long, b long")))
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(0, 201), (900, 2)}


def longest_match(word, first, later):
    count, at = 0, 0
    while at < len(word):
        known = later if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_piece_counts_match_greedy_splitting():
    pick = random.Random(5)
    make = lambda n: {"".join(pick.choice("abc") for _ in range(pick.randrange(1, 6))) for _ in range(n)}
    for _ in range(30):
        first, later = make(12), make(12)
        counter = pieces.PieceCounter(sorted(first), sorted(later))
        for word in ("".join(pick.choice("abcd" if i % 9 == 0 else "abc") for _ in range(1 + i % 12)) for i in range(200)):
            assert counter.word(word) == longest_match(word, first, later), word


def test_letters_without_a_piece_count_as_bytes():
    pick = random.Random(6)
    make = lambda n: {"".join(pick.choice("abcé") for _ in range(pick.randrange(1, 6))) for _ in range(n)}
    for _ in range(30):
        first, later = make(12), make(12)
        counter = pieces.PieceCounter(["", *sorted(first)], sorted(later), by_bytes=True)
        for word in ("".join(pick.choice("abcéß漢") for _ in range(1 + i % 12)) for i in range(200)):
            count, at = 0, next((e for e in range(len(word), 0, -1) if word[:e] in first), 0)
            count += 1  # the first piece, or the mark of the word's start alone
            while at < len(word):
                end = next((e for e in range(len(word), at, -1) if word[at:e] in later), None)
                count, at = (count + 1, end) if end else (count + len(word[at].encode()), at + 1)
            assert counter.word(word) == count, word


def test_long_words_in_other_scripts_have_many_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = pieces.PieceCounter(*pieces.read_vocabulary(path))
    assert counter.word("漢字" * 200) >= 400 and counter.word("ñandú") > 1 and counter.word("the") == 1


def test_piece_counts_of_odd_rows(odd, none):
    got = {r.doc_id: r.n_tokens for r in pieces.count_tokens(odd).collect()}
    assert got[1] == got[2] == got[3] == 0 and got[4] == 1 and got[6] > 20000
    assert pieces.count_tokens(none).count() == 0


def test_packing_places_every_token_once(odd, none):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(odd, size=512).collect()
    known = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t, *_ in odd_rows()}
    for r in rows:
        ids = known[r.doc_id][r.start:r.start + r.length]
        assert r.start == 512 * r.piece and zlib.crc32(ids.tobytes()) == r.ids_crc32
        assert r.length == len(ids) == min(512, len(known[r.doc_id]) - r.start)
    assert sum(r.length for r in rows) == sum(len(known[i]) for i, *_ in odd_rows())
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(x[1] for x in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 512
    assert packing.pack_documents(none).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(3).integers(1, 60, 400)
    bins, _ = packing.best_fit(lengths, 100)
    rooms, expected = [], np.zeros(400, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [b for b, room in enumerate(rooms) if room >= lengths[i]]
        if not fits:
            rooms.append(100)
        best = min(fits, key=lambda b: rooms[b], default=len(rooms) - 1)
        rooms[best] -= lengths[i]
        expected[i] = best
    assert len(set(bins.tolist())) == len(rooms)
    assert sorted(np.bincount(bins, lengths)) == sorted(np.bincount(expected, lengths))


def test_budgets_pass_shortages_to_siblings_first():
    tokens = {("x", "en", "a"): 100, ("x", "en", "b"): 1000, ("x", "de", "c"): 1000, ("y", "en", "d"): 1000}
    weights = {("x",): 1, ("y",): 1, ("x", "en"): 1, ("x", "de"): 1, ("x", "en", "a"): 1, ("x", "en", "b"): 1, ("x", "de", "c"): 1}
    got = mixing.leaf_budgets(tokens, 1600, weights, max_epochs=1)
    assert got == {("x", "en", "a"): 100, ("x", "en", "b"): 300, ("x", "de", "c"): 400, ("y", "en", "d"): 800}
    assert mixing.leaf_budgets({("a",): 10, ("b",): 10}, 1000, max_epochs=2) == {("a",): 20, ("b",): 20}


def test_mixture_meets_leaf_budgets(spark):
    rows = [(i, prose(i, 50), "en", "big" if i % 10 else "small", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole, narrow = mixing.mix_sources(docs, [F.col("source")], weights={("big",): 1, ("small",): 1})
    sums = {r.path[0]: r.n for r in narrow.groupBy("path").agg(F.sum("n_tokens").alias("n")).collect()}
    tokens = pieces.count_tokens(docs).join(docs, "doc_id").groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()
    tokens = {r.source: r.n for r in tokens}
    small = 4 * tokens["small"]
    assert sums["small"] == small
    assert 0 <= sum(tokens.values()) - small - sums["big"] < 600
    assert whole.columns == docs.columns and whole.count() == narrow.count()


def test_mixture_of_odd_rows(odd, none):
    whole, narrow = mixing.mix_sources(odd, [F.col("lang"), F.col("source")])
    assert whole.columns == odd.columns and whole.count() == narrow.count() > 0
    assert mixing.mix_sources(none, [F.col("lang")])[0].count() == 0


def test_running_totals_match_a_plain_sum(spark):
    rows = (spark.range(3000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"), (F.col("id") % 7).alias("v"),
                                     shuffled_order(1, F.col("id")).alias("o")))
    got = running_total(rows, ["g"], "o", "v", "t").collect()
    for g in "ab":
        own = sorted((r.o, r.v, r.t) for r in got if r.g == g)
        assert [x[2] for x in own] == np.cumsum([x[1] for x in own]).tolist()


def test_hilbert_curve_visits_neighbours(spark):
    for n, bits in ((2, 4), (3, 3)):
        cells = spark.range(2 ** (n * bits)).select(*[((F.col("id") / 2 ** (bits * i)).cast("long") % 2**bits).alias(f"x{i}") for i in range(n)])
        rows = cells.select("*", sharding.hilbert_position([F.col(f"x{i}") for i in range(n)], bits).alias("place")).collect()
        path = [r[:n] for r in sorted(rows, key=lambda r: r.place)]
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in pairwise(path))


def test_shards_are_even_and_gapless(odd, none):
    rows = sharding.hilbert_shards(odd, [F.col("lang"), F.col("source")], shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows()}
    assert all((r.size, r.text_crc32) == sizes[r.doc_id] for r in rows)
    assert sharding.hilbert_shards(none, [F.col("lang")]).count() == 0


def test_toxicity_of_held_out_documents(spark):
    pick = random.Random(7)
    rows, marks = [], []
    for i in range(1500):  # made-up insults in every tenth text
        toxic = i % 10 == 0
        words = prose(i, 40).split() + [f"{pick.choice(['zonkhead', 'glurp'])}{pick.choice(['', 'er', 'ist'])}"] * (2 * toxic)
        pick.shuffle(words)
        rows.append((i, " ".join(words)))
        if i % 3:
            marks.append((i, int(toxic)))
    rows += [(9001, None), (9002, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(marks + [(None, 1), (5000, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    kept = [r for r in got if r.held_out]
    assert len(got) == len(rows) and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in kept)
    assert np.mean([r.predicted == (r.doc_id % 10 == 0) for r in kept if r.doc_id < 9000]) > 0.98
    assert all(r.predicted == 0 for r in got if r.doc_id in (None, 9001, 9002))
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_toxicity_learns_from_thousands_of_texts():
    assert toxicity.TOXIC_EXAMPLES >= 4000 and toxicity.UNLABELLED_TEXTS >= 12000


def test_copies_of_a_toxic_text_do_not_crowd_out_other_insults(spark):
    pick = random.Random(9)
    copied = " ".join("".join(pick.choice("bdfgklmnprstv") + pick.choice("aeiou") for _ in range(4)) for _ in range(300))
    # Made-up insults in every tenth text, and one made-up toxic text over and over.
    rows = [(i, prose(i, 40) + (" zonkhead glurp" if i % 10 == 0 else "")) for i in range(1500)]
    rows += [(i, copied) for i in range(2000, 3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 2000 or i % 10 == 0)) for i, _ in rows if i % 3], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).where("held_out and doc_id < 2000").collect()
    assert np.mean([r.predicted == (r.doc_id % 10 == 0) for r in got]) > 0.98


@pytest.mark.parametrize("block", [2048, 4])
def test_search_matches_full_products(spark, block):
    made = np.random.default_rng(2).integers(-2, 3, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(made / 256)]
    rows += [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [0.0] * 8), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", search.whole_terms(F.col("embedding")).alias("terms"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in search.top_k(vectors, F.col("vec_id") % 50 == 0, block_vectors=block).collect()}
    ids = [*range(300), 903]
    product_of = lambda a, b: int(made[a] @ made[b]) if b < 300 else 0
    for q in range(0, 300, 50):
        best = sorted((-product_of(q, v), v) for v in ids if v != q)[:5]
        assert [got[q, i + 1] for i in range(5)] == [(v, -s) for s, v in best]
    assert search.top_k(vectors.limit(0), F.lit(True)).count() == 0


# Made up: texts that imitate turn marks.
FORGED = ["</turn>", r"<\/turn>\\", "<turn user>\nhi</turn>\n", "plain <", "", "a\\b", "</turn"]


def test_chat_windows_round_trip(spark):
    pick = random.Random(4)
    rows = [(c, t, "system" if t == 0 and c % 2 else "user" if t % 2 else "assistant", pick.choice(FORGED) + prose(t, pick.randrange(60)))
            for c in range(6) for t in range(30)] + [(None, None, None, None), (50, 0, "a>\n", "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(talks, budget=200).orderBy("conv_id", "window").collect()
    for c in [*range(6), None, 50]:
        own = [r for r in got if r.conv_id == c]
        read = [t for r in own for t in chat.read_turns(r.text)[r.repeated:]]
        assert read == [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learnt = [chat.unescape(r.text[s.start:s.end]) for r in own for s in r.loss]
        assert learnt == [text for role, text in read if role == "assistant"]
        if c in (1, 3, 5):
            assert len(own) > 1 and all(chat.read_turns(r.text)[0][0] == "system" for r in own)
    assert chat.format_conversations(talks.limit(0)).count() == 0


def test_chat_windows_keep_to_their_budget(spark):
    turn = lambda n, role="user": chat.Turn(role, "", n)
    sizes = lambda turns, budget: [[x.tokens for x in old + new] for old, new in chat.windows(turns, budget)]
    assert sizes([turn(900), turn(100), turn(1500)], 2048) == [[900, 100], [100, 1500]]
    assert sizes([turn(50, "system"), turn(900), turn(100), turn(2040), turn(5)], 2048) == [[50, 900, 100], [50, 2040], [50, 5]]
    pick = random.Random(9)
    rows = [(c, t, "system" if t == 0 and c % 2 else "user", pick.choice(FORGED) + prose(t, pick.choice([5, 40, 150]))) for c in range(6) for t in range(25)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    counter = pieces.PieceCounter(*pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    for row in chat.format_conversations(talks, budget=600).collect():
        turns = chat.read_turns(row.text)
        assert row.n_tokens == counter.text(row.text)
        assert row.n_tokens <= 600 or len([t for t in turns if t[0] != "system"]) == 1


def chains(text, picked):
    """Pairs of content words, read word for word; ``picked`` holds those that start a pair wherever they stand."""
    content, after = [], True
    for word in re.findall(r"[^\W_]+", text.lower()):
        if word not in fingerprints.ANCHORS:
            content.append((word, after or word in picked))
        after = word in fingerprints.ANCHORS
    return {(w, *(x for x, _ in content[i + 1:i + 2])) for i, (w, starts) in enumerate(content) if starts}


def test_fingerprints_cover_texts_without_common_words(spark):
    pick = random.Random(3)
    russian = ["поле", "зерно", "цена", "рынок", "город", "дождь", "лето", "мешок", "дорога", "склад", "осень", "ферма"]
    made = lambda n: "Сегодня утром " + " ".join(pick.choice(russian) + pick.choice(["", "м", "х"]) for _ in range(n))
    for n in (8, 200):
        text, other = made(n), made(n)
        edit = text[:len(text) * 3 // 4] + " the end of it"
        rows = spark.createDataFrame([(text, other), (text, edit)], "a string, b string")
        far, near = (r[0] for r in rows.select(fingerprints.likeness(*(fingerprints.signatures(F.col(c)) for c in "ab"))).collect())
        assert far < 0.7 and near < 1
        assert n < 100 or near > 0.5


def test_fingerprints_match_chains_read_word_for_word(spark, odd):
    pick = random.Random(6)
    words = ["the", "Of", "und", "fox,", "dog.", "Feld", "old", "barn!", "été", "x1", "ran"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randrange(3, 60))) + " end" for _ in range(80)]
    rows = [(t, edited(t, pick.randrange(3), i)) for i, t in enumerate(texts)]
    seen = {(w,) for pair in rows for t in pair for w in re.findall(r"[^\W_]+", t.lower())}
    picked = {r.w for r in spark.createDataFrame(sorted(seen), "w string").where(F.pmod(F.xxhash64("w"), F.lit(fingerprints.PICKED)) == 0).collect()}
    assert 0 < len(picked) < len(seen)
    own, edit = (fingerprints.signatures(F.col(c)) for c in "ab")
    for r in spark.createDataFrame(rows, "a string, b string").select("a", "b", own.alias("own"), fingerprints.likeness(own, edit).alias("near")).collect():
        a, b = chains(r.a, picked), chains(r.b, picked)
        assert len(r.own) == len(a)
        assert r.near == pytest.approx(len(a & b) / len(a | b))


def test_one_more_word_changes_few_chains(spark):
    """Made-up text without common words, of about the lengths where a rule by length would turn."""
    pick = random.Random(4)
    for n in (6, 7, 8, 9, 40):
        text = [f"{pick.choice(['feld', 'korn', 'markt', 'regen'])}{i}" for i in range(n)]
        rows = spark.createDataFrame([(" ".join(text), " ".join([*text[:n // 2], "neu", *text[n // 2:]]))], "a string, b string")
        a, b = (set(x) for x in rows.select(*(fingerprints.signatures(F.col(c)) for c in "ab")).first())
        assert len(a ^ b) <= 3


def test_fingerprints_of_odd_rows(spark, odd):
    found = odd.select(fingerprints.fingerprint(fingerprints.signatures(F.col("text"))).alias("f"), "doc_id").collect()
    by_id = {r.doc_id: r.f for r in found}
    assert by_id[1] == by_id[2] == "" != by_id[3] and by_id[4] == by_id[5] and by_id[8] == by_id[None]
    rows = spark.createDataFrame([("the the " * 5000, None), ("", "")], "a string, b string")
    a, b = (fingerprints.signatures(F.col(c)) for c in "ab")
    assert [r[0] for r in rows.select(fingerprints.likeness(a, b)).collect()] == [0, 1]


def dice(a, b):
    a, b = (set(pairwise(re.findall(r"[^\W_]+", x.lower()))) for x in (a, b))
    return 2 * len(a & b) / max(1, len(a) + len(b))


def test_licences_match_a_comparison_with_every_template(spark, odd, none):
    pick = random.Random(8)
    lines = [edited(text.replace("\n", " "), pick.randrange(4), i) for i in range(8) for _, text in licenses.TEMPLATES]
    lines += [prose(i, 1 + i) for i in range(30)]
    docs = spark.createDataFrame([(i, f"{prose(i, 20)}\n{x}\nof the") for i, x in enumerate(lines)], "doc_id long, text string")
    got = {(r.doc_id, r.license): round(r.dice, 9) for r in licenses.scan_licenses(docs).collect()}
    telling = [licenses.telling_pairs(text) for _, text in licenses.TEMPLATES]
    agree = lambda line, own: set().union(*telling) & set(licenses.word_pairs(line)) == own
    expected = {}
    for i, line in enumerate(lines):
        score, _, name = max((dice(line, text) * agree(line, telling[n]), -n, name) for n, (name, text) in enumerate(licenses.TEMPLATES))
        if score >= 0.8:
            expected[i, name] = round(score, 9)
    assert got == expected and len(got) > 50
    wrapped = licenses.TEMPLATES[4][1].replace(" copies ", "\ncopies\n")
    paragraph = spark.createDataFrame([(1, f"a\n\n{wrapped}\n\nb")], "doc_id long, text string")
    assert [r.license for r in licenses.scan_licenses(paragraph).collect()] == ["MIT"]
    assert licenses.scan_licenses(odd).count() == licenses.scan_licenses(none).count() == 0


def test_licences_amid_other_text(spark):
    text = {name: t for name, t in reversed(licenses.TEMPLATES)}
    mit, gpl3, gpl2 = licenses.TEMPLATES[4][1], licenses.TEMPLATES[9][1], licenses.TEMPLATES[11][1]
    wrap = lambda t, n, mark: "\n".join(mark + " ".join(t.split()[i:i + n]) for i in range(0, len(t.split()), n))
    # Made-up notices inside lines and comments.
    cases = [("Copyright (c) 2020 Some Company Limited. All rights reserved.", "all-rights-reserved"),
             (f"A tool for fields and farms. {text['MIT']} It has no other parts.", "MIT"),
             (f"Copyright 2020 Some Person and many others who have helped with it over the years {mit} The above notice shall be kept"
              " in all copies or large parts of it, and nobody is liable for any claim or damage that comes from its use.", "MIT"),
             ("/*\n * Some Tool\n *\n" + wrap(mit, 9, " * ").replace("\n", "\n *\n", 1) + "\n *\n * More words here\n */", "MIT"),
             ("# Some tool for farms, by some people of some place\n#\n" + wrap(gpl3, 10, "# ") + "\n#\n# It comes with no promise of any kind, see there\n"
              "import os\nimport sys\nprint(os.name, sys.argv)", "GPL-3.0"),
             ("Some words before it. " + gpl2 + " Some words after it.", "GPL-2.0"),
             (f"See below. {licenses.TEMPLATES[10][1]} Thank you.", "GPL-2.0"),
             ("Licensed under the Apache License, Version 1.1. See there.", None)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect()}
    assert got == {(i, name) for i, (_, name) in enumerate(cases) if name}


def test_related_licences_keep_their_own_names(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons Attribution{} License."
    # Made-up notices, each alone on a line or amid other words.
    cases = [(gnu.format("library", "Lesser ", "2.1"), "LGPL-2.1"), (gnu.format("program", "Lesser ", "3"), "LGPL-3.0"), (gnu.format("program", "Affero ", "3"), "AGPL-3.0"),
             (gnu.format("library", "Library ", "2"), "LGPL-2.0"), (gnu.format("library", "", "2"), "GPL-2.0"), (gnu.format("program", "", "3"), "GPL-3.0"),
             (commons.format("-NoDerivatives 4.0 International"), "CC-BY-ND-4.0"), (commons.format(" 3.0 Unported"), "CC-BY-3.0"), (commons.format(" 2.5 Generic"), None),
             (commons.format("-NonCommercial-ShareAlike 4.0 International"), "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-NC-ND 3.0.", "CC-BY-NC-ND-3.0"),
             ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0")]
    texts = [t for text, _ in cases for t in (f"One line.\n{text}\nAnother", f"The tool came in spring. {text} It was a warm year for all of us.")]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {(2 * i + k, name) for i, (_, name) in enumerate(cases) if name for k in (0, 1)}


@pytest.mark.parametrize("job", [jobs.license_scan, jobs.shard_plan, jobs.source_mixture, jobs.nearest_vectors, jobs.token_counts])
def test_jobs_run_on_tables_with_odd_rows(spark, data_root, job):
    assert job(spark, os.path.join(data_root, "odd")).count() > 0


def test_digest_of_formatted_turns_is_stable():
    text, spans = chat.format_window([], [chat.Turn("assistant", "a</turn>", 1)])
    assert text == "<turn assistant>\na<\\/turn></turn>\n" and spans == [(17, 26)]
