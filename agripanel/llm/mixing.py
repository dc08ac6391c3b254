"""Mixing sources to target weights, with token budgets handed down a tree of sources."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agripanel.llm.pieces import piece_count
from agripanel.llm.running import running_total, shuffled_order
from agripanel.session import cut_lineage

MAX_EPOCHS = 4.0
# Children without a given weight are weighted by their tokens to this power, which lifts small ones.
TEMPER = 0.7


def share(budget: float, weights: list[float], limits: list[float]) -> list[float]:
    """Split a budget by weight; what a full child cannot take goes to its siblings."""
    got, open_ = [0.0] * len(weights), [i for i, w in enumerate(weights) if w > 0 and limits[i] > 0]
    while open_ and budget > 0:
        whole = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] / whole >= limits[i]]
        for i in full or open_:
            got[i] = limits[i] if full else budget * weights[i] / whole
        if not full:
            break
        budget -= sum(limits[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return got


def leaf_budgets(tokens: Mapping[tuple, int], budget: float, weights: Mapping[tuple, float] | None = None,
                 max_epochs: float = MAX_EPOCHS) -> dict[tuple, float]:
    """Token budget of every leaf of a source tree.

    ``tokens`` maps each leaf's path from the top to the tokens it has, and ``weights`` maps
    paths of any length to target weights among siblings.  No leaf is read more than
    ``max_epochs`` times.  A shortage goes to siblings first: a parent passes on only what
    all its children together cannot use.
    """
    weights = weights or {}
    held: dict[tuple, int] = defaultdict(int)
    children: dict[tuple, list[tuple]] = defaultdict(list)
    for path, n in sorted(tokens.items()):
        for depth in range(len(path) + 1):
            if depth and path[:depth] not in held:
                children[path[:depth - 1]].append(path[:depth])
            held[path[:depth]] += n
    out, todo = {}, [((), min(budget, held[()] * max_epochs))]
    while todo:
        path, amount = todo.pop()
        if path not in children:
            out[path] = amount
            continue
        below = children[path]
        wanted = [weights.get(p, held[p] ** TEMPER if held[p] else 0.0) for p in below]
        todo += zip(below, share(amount, wanted, [held[p] * max_epochs for p in below]), strict=True)
    return out


def mix_sources(docs: DataFrame, levels: list[Column], budget: int | None = None,
                weights: Mapping[tuple, float] | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 0,
                vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Choose how often each document is read so that sources meet target weights.

    ``levels`` are the columns of the source tree, top first; a null value is a source of
    its own.  ``budget`` is in word-piece tokens, by default as many as ``docs`` has.  A leaf's
    budget buys whole epochs, and a last one up to the longest prefix, in an order seeded by
    epoch, that fits.  That prefix ends at a key of the order, so documents are chosen where
    they are read and their texts are never shuffled.  Rows repeated under one ``doc_id``
    stand next to each other in the order and are chosen together.  The tree's leaves, not
    the documents, pass through the driver.

    Returns the chosen rows of ``docs``, with their own columns and repeated per epoch, and a
    narrow table of the same choice: ``doc_id``, ``epoch``, ``path`` and ``n_tokens``.
    """
    path = F.array(*[F.coalesce(x.cast("string"), F.lit("")) for x in levels])
    identity = F.coalesce(F.col("doc_id"), F.lit(-1))
    counted = cut_lineage(docs.select("doc_id", path.alias("path"),
                                      piece_count(docs.sparkSession, F.col("text"), vocabulary).alias("n_tokens")))
    tokens = {tuple(r["path"]): r["n"] for r in counted.groupBy("path").agg(F.sum("n_tokens").alias("n")).collect()}
    granted = leaf_budgets(tokens, sum(tokens.values()) if budget is None else budget, weights, max_epochs)
    plan = [(list(p), int(granted[p] // n) if n else 1, int(granted[p] % n) if n else 0) for p, n in tokens.items()]
    leaves = docs.sparkSession.createDataFrame(plan, "path array<string>, epochs int, rest long")

    order = shuffled_order(seed, F.col("epochs"), identity)
    ordered = counted.join(leaves, "path").withColumn("order", order)
    last = (running_total(ordered, ["path"], "order", "n_tokens", "total").where("total <= rest")
            .groupBy("path").agg(F.max("order").alias("last")))
    leaves = cut_lineage(leaves.join(last, "path", "left").select("path", "epochs", "last"))

    def chosen(rows: DataFrame, keep: list[Column]) -> DataFrame:
        fits = F.coalesce(order <= F.col("last"), F.lit(False)).cast("int")
        # The tree's leaves have passed through the driver above, so they fit every executor.
        return (rows.join(F.broadcast(leaves), "path").withColumn("times", F.col("epochs") + fits).where("times > 0")
                .select(*keep, F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))

    whole = docs.select(F.struct("*").alias("row"), "doc_id", path.alias("path"))
    return (chosen(whole, [F.col("row")]).select("row.*"),
            chosen(counted, [F.col("doc_id"), F.col("path"), F.col("n_tokens")]))
