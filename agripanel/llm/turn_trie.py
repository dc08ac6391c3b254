"""A tree of the beginnings that conversations share, built from whole sequences of turns."""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def prefixes(sequences: pd.Series, words: pd.Series) -> pd.Series:
    """The beginnings of each sequence of turn digests, from no turn to all turns.

    ``node`` is the digest of the turns so far, ``above`` that of one turn less, and ``left``
    counts the words from the beginning's last turn to the sequence's end.
    """
    out = []
    for turns, counts in zip(sequences, words, strict=True):
        running, node, above = hashlib.md5(), b"", None
        left = list(accumulate(reversed(counts)))[::-1]
        own = [{"node": node, "above": above, "left": left[0] if left else 0}]
        for turn, rest in zip(turns, left, strict=True):
            running.update(turn)
            node, above = running.digest(), node
            own.append({"node": node, "above": above, "left": rest})
        out.append(own)
    return pd.Series(out)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` with the digests (``turns``) and word counts (``words``) of its turns in order.

    Texts become digests before the shuffle, so a conversation weighs some thirty bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63)))
    rows = turns.select("conv_id", F.struct(place.alias("turn"), digest.alias("digest"),
                                            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("row"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").withColumn("row", F.lit(None)))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", F.col("rows.digest").alias("turns"), F.col("rows.words").alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations`` may list further
    ``conv_id``; those without a row in ``turns`` are conversations without turns.

    1. Identical conversations become one sequence, weighted by their number.
    2. Each sequence names its beginnings.  The smallest conversation that has a beginning stands
       for it, and so for a run of beginnings that ends with its own last turn.
    3. Sequences that no other one continues are leaves; an anti-join with all proper beginnings
       finds them.
    4. Sums over the sequences give each node its totals.  A whole subtree's sums need no walk
       through it, since every sequence knows its words to the end and which nodes it stands for.

    Returns two tables.  Nodes: ``node`` (a digest; empty for the root without turns), ``conv_id``
    (its smallest conversation), ``depth`` (turns so far), ``parent_conv_id`` (null for the root),
    ``n_convs`` that start so, ``n_children``, ``n_leaves`` below it or itself, and ``saved_tokens``:
    the words of its subtree's last turns that need not be read again, once for each further
    conversation.  Ends: ``conv_id`` with the ``node`` of its last turn.

    Turns are ordered by ``turn``, null first, and by a digest where they tie; repeated rows are turns
    of their own.  Null roles and texts are empty.  Rows with a null ``conv_id`` take no part.  Without
    conversations there are no nodes.
    """
    beginnings = F.pandas_udf(prefixes, "array<struct<node: binary, above: binary, left: long>>").asNondeterministic()
    own = cut_lineage(turn_sequences(turns, conversations))
    distinct = (own.groupBy("turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first("words").alias("words"))
                .select("turns", "n", "first", F.size("turns").alias("length"), beginnings("turns", "words").alias("path")))
    distinct = cut_lineage(distinct)
    end = F.element_at("path", -1)["node"]

    steps = distinct.select("first", "length", F.posexplode("path").alias("depth", "at"))
    shared = cut_lineage(steps.groupBy("at.node", "depth").agg(
        F.min("first").alias("conv_id"), F.first("at.above").alias("above"), F.max(F.col("depth") < F.col("length")).alias("goes_on")))
    # The first node that a sequence stands for, and the conversation that stands for the node above.
    top = shared.groupBy("conv_id").agg(F.min(F.struct("depth", "above")).alias("top"))
    over = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("over"))
    top = (top.select("conv_id", "top.depth", "top.above").join(over, "above", "left")
           .select(F.col("conv_id").alias("first"), F.col("depth").alias("from"), "over"))
    sequences = distinct.withColumn("end", end)
    leaves = sequences.join(shared.where("goes_on").select(F.col("node").alias("end")), "end", "left_anti").select("first", F.lit(1).alias("leaf"))
    sequences = cut_lineage(sequences.select("first", "n", "length", "path").join(top, "first", "left").join(leaves, "first", "left"))

    # Words of the nodes that the sequence stands for, from this depth on.
    stands = F.when(F.col("from") <= F.col("length"), F.element_at("path", F.greatest("from", "depth") + 1)["left"])
    rows = sequences.select("*", F.posexplode("path").alias("depth", "at")).select(
        "at.node", "depth", "first", "n", "leaf",
        F.when(F.col("from") == F.col("depth"), F.col("over")).when(F.col("from") < F.col("depth"), F.col("first")).alias("over"),
        ((F.col("depth") < F.col("length")) & (F.col("from") <= F.col("depth") + 1)).cast("long").alias("child"),
        (F.col("n") * F.col("at.left") - F.coalesce(stands, F.lit(0))).alias("saved"))
    nodes = rows.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.max("over").alias("parent_conv_id"),
        F.sum("n").alias("n_convs"), F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    whole = F.unhex(F.md5(F.unhex(F.array_join(F.transform("turns", F.hex), ""))))
    return nodes, own.select("conv_id", F.when(F.size("turns") == 0, F.unhex(F.lit(""))).otherwise(whole).alias("node"))
