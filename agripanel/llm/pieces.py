"""Token counts by greedy longest match, in one pass over each word's letters."""

from __future__ import annotations

import os
from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.word_table import WordTable


class PieceCounter:
    """An automaton that counts the word pieces of greedy longest-match splitting.

    The vocabulary has pieces that start a word and pieces that go on in it.  Both kinds
    form tries.  Where no letter fits, the failure link of a node leads to the node that
    the letters left over after the longest pieces reach, and ``popped`` says how many
    pieces that takes off.  A word is counted in time linear in its length, and no piece is
    ever built.  A word that the vocabulary cannot spell counts as one unknown piece.

    With ``by_bytes`` the vocabulary also has a piece for every byte.  A letter that no piece
    fits then counts as its UTF-8 bytes, and so does a missing mark of a word's start (an empty
    piece in ``first``).
    """

    START, INNER = 0, 1

    def __init__(self, first: list[str], later: list[str], by_bytes: bool = False):
        self.by_bytes = by_bytes
        self.next: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((self.START, first), (self.INNER, later)):
            for piece in filter(None, pieces):
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                    node = self.next[node][letter]
                ends.add(node)
        if by_bytes:
            for letter in sorted({x for piece in [*first, *later] for x in piece} - set(self.next[self.INNER])):
                self.next[self.INNER][letter] = len(self.next)
                self.next.append({})
        self.fail: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        if by_bytes or "" in first:
            self.fail[self.START], self.popped[self.START] = self.INNER, 1 if "" in first else len("▁".encode())
        queue = deque([self.START, self.INNER])
        while queue:
            parent = queue.popleft()
            for letter, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.fail[node], self.popped[node] = self.INNER, 1
                    continue
                if by_bytes and parent == self.INNER:
                    self.fail[node], self.popped[node] = self.INNER, len(letter.encode())
                    continue
                left, popped = self.fail[parent], self.popped[parent]
                while left is not None and letter not in self.next[left]:
                    popped += self.popped[left]
                    left = self.fail[left]
                if left is not None:
                    self.fail[node], self.popped[node] = self.next[left][letter], popped
        self.counts = WordTable(self.word)

    def word(self, word: str) -> int:
        """How many pieces one word has."""
        following, fail, popped = self.next, self.fail, self.popped
        node, count = self.START, 0
        for letter in word:
            while letter not in following[node]:
                if fail[node] is None:
                    break
                count += popped[node]
                node = fail[node]
            if letter in following[node]:
                node = following[node][letter]
            elif self.by_bytes:
                count += len(letter.encode())
            else:
                return 1
        while node != self.INNER:
            if fail[node] is None:
                return 1
            count += popped[node]
            node = fail[node]
        return count

    def text(self, text: str | None) -> int:
        """How many pieces the words of a text have together."""
        return sum(self.counts.of(text.split())) if text else 0


def read_vocabulary(path: str) -> tuple[list[str], list[str], bool]:
    """The pieces of a sentencepiece model that start a word, those that go on in it, and whether it has byte pieces.

    The mark of a word's start is a piece too; it stands among the first ones as an empty text.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"], any(map(model.is_byte, ids))


def piece_count(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """The number of word pieces of a text column; null and blank texts have none.

    ``vocabulary`` is the path of a sentencepiece model, by default ``piece_bpe_32k.model``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.  The driver reads it
    and sends the automaton, whose size depends on the vocabulary alone, to the executors.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = spark.sparkContext.broadcast(PieceCounter(*read_vocabulary(path)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter.value.text(x) for x in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; columns other than ``doc_id`` and ``text`` are not read."""
    return docs.select("doc_id", piece_count(docs.sparkSession, F.col("text"), vocabulary).alias("n_tokens"))
