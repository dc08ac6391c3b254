"""Alignment of two tokenizers' tokens over the same texts, and how firmly their tokens go together."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

# How the byte-level tokenizer parts a text before merging: short forms, letters, digits, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder cannot take much longer runs of white space than this.
LONG_BLANK = re.compile(r"\s{5000}")
# Stretches of so many tokens are no longer halved: all their ends are looked up at once.
SHORT_STRETCH = 256
# Groups with more pairs than this are counted by distinct ids.
LARGE_GROUP = 4096
# Up to so many distinct links are sent to all executors; more are joined by a shuffle.
SENT_LINKS = 1_000_000
# Rows that a task returns at a time.
OUTPUT_ROWS = 200


def _common(a: np.ndarray, b: np.ndarray, first: int, last: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a[first:last]`` and ``b[low:high]`` of the ends that both have, found by bisection."""
    at = low + np.searchsorted(b[low:high], a[first:last])
    found = np.flatnonzero(b[np.minimum(at, high - 1)] == a[first:last])
    return first + found, at[found]


def shared_cuts(a: np.ndarray, b: np.ndarray, short: int = SHORT_STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before each end that both lists of rising token ends have.

    Both close at the same offset.  A common end near the middle parts a stretch, and both halves
    are searched in turn; a stretch without one is a single group.
    """
    cuts, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        first, last, low, high = todo.pop()
        if last - first <= short:
            cuts.append(_common(a, b, first, last, low, high))
            continue
        middle, reach = (first + last) // 2, 8
        found = _common(a, b, middle - 1, middle, low, high)
        while not len(found[0]) and reach < 4 * (last - first):
            found = _common(a, b, max(first, middle - reach), min(last - 1, middle + reach), low, high)
            reach *= 4
        if len(found[0]):
            near = np.abs(found[0] - middle).argmin()
            i, j = int(found[0][near]) + 1, int(found[1][near]) + 1
            todo += [(i, last, j, high), (first, i, low, j)]
        else:
            cuts.append((np.array([last - 1]), np.array([high - 1])))
    return np.concatenate([x for x, _ in cuts]) + 1, np.concatenate([y for _, y in cuts]) + 1


def links_of(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair of ids that share a group, as A id times 2^32 plus B id, and how often they do."""
    a_size, b_size = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    pairs = a_size * b_size
    large = np.flatnonzero(pairs > LARGE_GROUP)
    extra: Counter = Counter()
    for g in large.tolist():
        own_a, own_b = Counter(a[a_ends[g] - a_size[g]:a_ends[g]].tolist()), Counter(b[b_ends[g] - b_size[g]:b_ends[g]].tolist())
        for (x, n), (y, m) in product(own_a.items(), own_b.items()):
            extra[x << 32 | y] += n * m
    pairs[large] = 0
    group = np.repeat(np.arange(len(pairs)), pairs)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    i, j = (a_ends - a_size)[group] + nth // b_size[group], (b_ends - b_size)[group] + nth % b_size[group]
    links, times = np.unique(a[i] << 32 | b[j], return_counts=True)
    if extra:
        extra.update(dict(zip(links.tolist(), times.tolist(), strict=True)))
        links, times = np.fromiter(extra, "int64", len(extra)), np.fromiter(extra.values(), "int64", len(extra))
    return links, times


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model (B), which sets a space before a text.

    The byte-level vocabulary must number its merges in their order, as is usual.
    """

    def __init__(self, a: str, b: bytes):
        self.definitions, self.b = (a, b), None

    def __getstate__(self) -> dict:
        return {"definitions": self.definitions, "b": None}

    def _start(self) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        definition = json.loads(self.definitions[0])
        special = {x["content"] for x in definition["added_tokens"]}
        # Byte-level BPE writes printable bytes as themselves and all others, in order, as the letters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [x for x in range(256) if x not in plain]
        byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(rest)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in definition["model"]["vocab"].items() if token not in special}
        self.a, self.slow_a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), None
        self.b = SentencePieceProcessor(model_proto=self.definitions[1])
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # Ids as text with what follows them: another one, the other side of the group, or the next group.
        n, m = range(len(self.a_bytes)), range(len(pieces))
        self.written = [f"{i}," for i in n] + [f"{i}|" for i in n] + [f"{i}," for i in m] + [f"{i};" for i in m]

    def _encode_a(self, text: str) -> list[int]:
        if not LONG_BLANK.search(text):
            return self.a.encode_ordinary(text)
        if self.slow_a is None:
            from tokenizers import Tokenizer
            self.slow_a = Tokenizer.from_str(self.definitions[0])
            self.slow_a.encode_special_tokens = True
        return self.slow_a.encode(text, add_special_tokens=False).ids

    def text(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Counts, groups and links of a text; zeros and an empty text where nothing can be aligned."""
        if self.b is None:
            self._start()
        nothing = 0, 0, 0, 0, "", np.zeros(0, "int64"), np.zeros(0, "int32")
        if not text:
            return nothing
        a, b, whole = self._encode_a(" " + text), self.b.encode(text), (" " + text).encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return nothing
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = shared_cuts(np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b]))
        links, times = links_of(a, b, a_ends, b_ends)
        # Every A token stands after the B tokens of all earlier groups, and every B token after the A tokens up to its own.
        a_size, b_size, n = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0), len(self.a_bytes)
        order = np.empty(len(a) + len(b), int)
        a_last, b_last = np.zeros(len(a), int), np.zeros(len(b), int)
        a_last[a_ends - 1] = b_last[b_ends - 1] = 1
        order[np.arange(len(a)) + np.repeat(b_ends - b_size, a_size)] = a + n * a_last
        order[np.arange(len(b)) + np.repeat(a_ends, b_size)] = b + 2 * n + len(self.b_bytes) * b_last
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), len(a_ends), int((a_size * b_size).sum()), groups, links, times.astype("int32")


def align_tokens(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """The tokens that two tokenizers make of every text, grouped where their ends meet.

    ``a`` is the path of a byte-level BPE definition and ``b`` that of a sentencepiece model, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  Both see
    the text after a space.  Marks of special tokens in a text are plain text.

    Returns for every row ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links (pairs of
    an A and a B token in one group), ``groups`` (ids such as ``a1,a2|b1;a3|b2``), ``links`` (each distinct
    pair as A id times 2^32 plus B id) and ``times``, how often each is linked.  Null and empty texts, and
    those whose bytes a tokenizer changes, have no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(b or os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        aligner = docs.sparkSession.sparkContext.broadcast(Aligner(f.read(), g.read()))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_ROWS):
                rows = batch.iloc[start:start + OUTPUT_ROWS]
                found = pd.DataFrame([aligner.value.text(x) for x in rows["text"]], columns=names)
                yield pd.concat([rows["doc_id"].reset_index(drop=True), found], axis=1)

    # As text, since a nullable number would reach Python as a rounded one.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        align, "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def rate_links(aligned: DataFrame, sent_links: int = SENT_LINKS) -> DataFrame:
    """Tell for each row of ``aligned`` how common its links are in all of them.

    A link's count is the number of rows that have it.  Adds ``n_best``, how many of a row's links have
    the highest count of their A token (ties included), and ``count_sum``, the sum of their counts.  The
    columns ``links`` and ``times`` fall away.  ``aligned`` is computed once and kept in the work folder.
    """
    kept = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = cut_lineage(kept.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
                         .withColumn("a", F.shiftright("link", 32)))
    best = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = cut_lineage(counts.join(best, "a").select("link", "count", (F.col("count") == F.col("most")).alias("best")))
    rated = F.broadcast(rated) if rated.count() <= sent_links else rated
    each = kept.select("_row", "times", F.posexplode("links").alias("at", "link")).select("_row", "link", F.get("times", "at").alias("n"))
    sums = (each.join(rated, "link").groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    return kept.drop("links", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
