"""Packing tokenised documents into training sequences of fixed length, best fit first."""

from __future__ import annotations

import os
import re
import zlib
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.word_table import WordTable
from agripanel.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces that one task packs together.  A group leaves about one sequence part-filled.
GROUP_PIECES = 8192
# What a worker remembers of whole words and of their parts, each at most twice this.
WORD_BYTES, PART_BYTES = 40 << 20, 12 << 20
# Marks that the tokenizer takes together where they follow one another; none stands in a special token.
MARKS = ",.!?;:*#&"
# Letters whose lower case depends on their place, or is more than one letter.
SPECIAL_CASE = re.compile("[\u03a3\u0130]")


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts, with each word encoded once per worker.

    Made for lower-casing BPE tokenizers with word ends, which treat a run of letters alike
    wherever it stands.  Most words are letters and a mark or two after them; their parts go
    straight to the tokenizer's BPE model.  All other words take the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "tokenizer": None}

    def _start(self) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.model = self.tokenizer.model
        # Most words are plain and stand in the first table alone; the second has the parts of marked or capitalised ones.
        self.known, self.parts = WordTable(self._word, WORD_BYTES), WordTable(self._part, PART_BYTES)
        # How the vocabulary spells the bytes of letters beyond ASCII, which all start at 128 or more.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        sample = "".join(chr(c) for c in range(0x80, 0x800)) + "\u0800\u1000\u2000\u3000\u4000\u5000\u6000\u7000\u8000\u9000\ua000\ub000\uc000\uf900"
        self.letters = dict(zip(sample.encode(), "".join(p for p, _ in spell(sample))))

    def _part(self, part: str) -> bytes:
        """The ids of one run of letters or of punctuation."""
        text = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return id_bytes([t.id for t in self.model.tokenize(text)])

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if (letters.isalpha() or not letters) and (
                letters.isascii() or is_normalized("NFC", letters) and not SPECIAL_CASE.search(letters)):
            lower = letters.lower()
            if lower == word:  # the table of whole words keeps it
                return self._part(word)
            ids = self.known.known.get(lower) or self.parts.one(lower)
            return ids if letters == word else ids + self.parts.one(word[len(letters):])
        return id_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if self.tokenizer is None:
            self._start()
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(self.known.of(words))


def _token_pieces(spark: SparkSession, text: Column, path: str, size: int) -> Column:
    with open(path, encoding="utf-8") as f:
        encoder = spark.sparkContext.broadcast(WordEncoder(f.read()))
    end = np.array([END_ID], "<u4").tobytes()

    @F.pandas_udf("array<struct<length: long, ids_crc32: long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            ids = encoder.value.encode(text) + end
            out.append([{"length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for part in (ids[i:i + 4 * size] for i in range(0, len(ids), 4 * size))])
        return pd.Series(out)

    # Otherwise Spark also tokenizes every text in a filter of its own, to skip empty arrays.
    return pieces.asNondeterministic()(text)


class OpenBins:
    """Open bins by room left, in a segment tree: the tightest bin that fits is found in log(size) steps."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least ``length``; returns it and its room."""
        node = length + self.leaves
        while not self.count[node]:  # step to the next subtree on the right
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.bins[room].pop(), room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's bin and its offset there."""
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    open_bins, made = OpenBins(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_bins.take(length)
        if found is None:
            found, made = (made, size), made + 1
        bin_id, room = found
        bins[i], offsets[i] = bin_id, size - room
        if room > length:
            open_bins.put(bin_id, room - length)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    A document is its token ids and an end id.  Only a longer one is cut, into pieces of
    ``size`` tokens and a rest.  Pieces are dealt at random into groups of about 8192, each
    packed by best-fit decreasing, so tasks stay small at any input size and a group leaves
    one sequence in thousands part-filled.  Null and empty texts are a lone end id.  Repeated
    rows are packed as often as they occur.  Returns a row per piece: ``doc_id``, ``piece``,
    ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in that sequence.

    ``tokenizer`` is the path of a tokenizer definition, by default ``word_bpe_49k.json`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = docs.select("doc_id", _token_pieces(docs.sparkSession, F.col("text"), path, size).alias("p"))
    pieces = cut_lineage(
        cut.select("doc_id", F.posexplode("p").alias("piece", "p"))
        .select("doc_id", "piece", (F.col("piece").cast("long") * size).alias("start"), "p.*",
                F.monotonically_increasing_id().alias("_row")))
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), size)
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": rows["_group"] * 2**32 + bins, "offset": offsets})

    placed = (pieces.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
              .groupBy("_group").applyInPandas(pack_group, "_row long, sequence_id long, offset long"))
    return pieces.join(placed, "_row").drop("_row")
