"""Training text from conversations, in windows that fit a token budget."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.llm.pieces import PieceCounter, read_vocabulary

WINDOW_TOKENS = 2048
HISTORY_TURNS = 2
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    r"""Put a backslash into anything that looks like a turn mark: ``</turn>`` becomes ``<\/turn>``."""
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted window."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def write_turn(role: str, text: str) -> tuple[str, str]:
    """The opening mark of a turn and its text, escaped; ``</turn>`` closes it."""
    return f"<turn {quote(role, safe=' ')}>\n", escape(text)


def format_window(repeated: list[Turn], new: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a window, and where in it the assistant's new texts stand."""
    parts, spans, at = [], [], 0
    for i, turn in enumerate(repeated + new):
        head, text = write_turn(turn.role, turn.text)
        if turn.role == "assistant" and i >= len(repeated):
            spans.append((at + len(head), at + len(head) + len(text)))
        parts.append(f"{head}{text}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def windows(turns: Iterable[Turn], budget: int = WINDOW_TOKENS, history: int = HISTORY_TURNS) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Cut a conversation into windows of repeated and new turns, holding one window at a time.

    A window opens with the system turn and up to ``history`` earlier turns that leave half
    the budget free, and room for the next turn.  Running sums of tokens then tell how many new
    turns fit.  Turns are never cut: only one that is too long together with the system turn
    exceeds the budget, and has no other turn beside it.
    """
    system: list[Turn] = []
    recent: deque[Turn] = deque(maxlen=history)
    opening: list[Turn] = []
    new: list[Turn] = []
    total = 0
    for n, turn in enumerate(turns):
        if new and total + turn.tokens > budget:
            yield opening, new
            recent.extend(x for x in new if x not in system)
            opening, total = list(system), sum(x.tokens for x in system)
            back = []
            for old in reversed(recent):
                if total + old.tokens > min(budget // 2, budget - turn.tokens):
                    break
                back.append(old)
                total += old.tokens
            opening, new = opening + back[::-1], []
        if n == 0 and turn.role == "system":
            system = [turn]
        new.append(turn)
        total += turn.tokens
    if new:
        yield opening, new


def format_conversations(conversations: DataFrame, budget: int = WINDOW_TOKENS, history: int = HISTORY_TURNS,
                         vocabulary: str | None = None) -> DataFrame:
    """Format every conversation as windows of marked turns with a loss mask.

    Rows are ordered by ``turn``, then by role and text; null roles and texts are empty.  Texts
    cannot forge a turn mark, see ``escape``.  The mask ``loss`` has the places of assistant
    texts that are new in a window, so each is learnt once however often it is repeated as
    history.  A task reads its conversations as a stream and holds one window, so a very long
    conversation needs no more memory.  Rows with a null ``conv_id`` form one conversation.

    Returns ``conv_id``, ``window`` from 0, ``text``, ``loss`` (starts and ends in code points),
    ``repeated`` (turns at the start that earlier windows have) and ``n_tokens``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = conversations.sparkSession.sparkContext.broadcast(PieceCounter(*read_vocabulary(path)))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for conv_id, own in groupby(rows, key=lambda row: row.conv_id):
            # Marks and escapes count too.
            turns = (Turn(row.role, row.text, counter.value.text("".join(write_turn(row.role, row.text)) + "</turn>")) for row in own)
            for i, (repeated, new) in enumerate(windows(turns, budget, history)):
                text, spans = format_window(repeated, new)
                yield pd.DataFrame({"conv_id": [conv_id], "window": [i], "text": [text],
                                    "loss": [[{"start": a, "end": b} for a, b in spans]], "repeated": [len(repeated)],
                                    "n_tokens": [sum(t.tokens for t in repeated + new)]})

    ordered = (conversations
               .select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), "turn",
                       F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    out = ordered.mapInPandas(_in_batches(convert), "conv_id string, window long, text string, "
                              "loss array<struct<start: long, end: long>>, repeated long, n_tokens long")
    return out.withColumn("conv_id", F.expr("try_cast(conv_id as long)"))


def _in_batches(convert, rows: int = 500):
    """Join small frames, since each one that a task returns costs a transfer."""
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in convert(batches):
            held.append(frame)
            if len(held) == rows:
                yield pd.concat(held)
                held = []
        if held:
            yield pd.concat(held)
    return joined
