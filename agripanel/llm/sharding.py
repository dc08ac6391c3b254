"""Shards in Hilbert-curve order, so that files cover small ranges of several columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.llm.running import running_total, shuffled_order
from agripanel.session import cut_lineage

LEVEL_BITS = 4


def hilbert_position(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """The place on a Hilbert curve of a cell given by whole-number levels below ``2 ** bits``.

    Going down from the highest bit, the levels' bits name a part of the current cube.  The
    cube's entry corner and direction, which follow from the parts passed so far, turn that
    part into a place on the curve.
    """
    n = len(levels)
    size = 1 << n
    turn = lambda x, by: ((x << by % n) | (x >> (n - by % n))) & (size - 1)
    gray = [i ^ (i >> 1) for i in range(size)]
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, size)]
    ones = lambda i: (~i & (i + 1)).bit_length() - 1
    along = [0] + [ones(i if i % 2 else i - 1) % n for i in range(1, size)]
    # For each direction, entry corner and part: place on the curve, next corner, next direction.
    steps = []
    for way in range(n):
        for corner in range(size):
            for part in range(size):
                place = gray.index(turn(part ^ corner, n - (way + 1) % n))
                steps.append((place, corner ^ turn(entry[place], way + 1), (way + along[place] + 1) % n))
    table = F.array(*[F.lit(a | b << n | c << 2 * n) for a, b, c in steps])

    def descend(state: Column, bit: Column) -> Column:
        parts = [F.call_function("shiftright", x.cast("int"), bit).bitwiseAND(1) * (1 << i) for i, x in enumerate(levels)]
        step = F.get(table, (state["at"] * size + sum(parts[1:], parts[0])).cast("int"))
        return F.struct((state["place"] * size + step.bitwiseAND(size - 1)).cast("long").alias("place"),
                        F.shiftright(step, n).cast("int").alias("at"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).alias("at"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, descend, lambda s: s["place"])


def hilbert_shards(docs: DataFrame, dimensions: list[Column], shards: int = 16) -> DataFrame:
    """Deal all documents to shards whose row counts differ by one at most.

    Each dimension's values are ranked and cut into 16 levels; numbers should come as coarse
    steps, since all combinations of values are counted.  The counts, added up along the
    curve, give each combination its first place, and a running count gives each row its own.
    Runs of that order are the shards.  No step gathers a combination in one task.

    Returns for every row ``doc_id``, ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``,
    ``shard`` from 0, ``slot`` (its place in the shard, from 0) and ``curve``, by which a
    writer should sort.  Null texts count as empty, and a null dimension is a value of its own.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *[F.coalesce(d.cast("string"), F.lit("")).alias(n) for d, n in zip(dimensions, names, strict=True)]))
    cells = rows.groupBy(*names).agg(F.count("*").alias("n"))
    ranked = cells.select("*", *[F.dense_rank().over(Window.orderBy(n)).alias(f"{n}_rank") for n in names])
    most = Window.partitionBy(F.lit(0))
    level = lambda n: F.floor((F.col(f"{n}_rank") - 1) * (1 << LEVEL_BITS) / F.max(f"{n}_rank").over(most))
    placed = (ranked.select(*names, "n", *[level(n).alias(f"{n}_level") for n in names])
              .select(*names, "n", hilbert_position([F.col(f"{n}_level") for n in names]).alias("curve")))
    before = Window.orderBy("curve", *names).rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(placed.select(*names, "curve", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                                       F.sum("n").over(most).alias("all")))

    order = shuffled_order(0, F.coalesce("doc_id", F.lit(-1)), F.col("text_crc32"))
    numbered = running_total(rows.withColumn("order", order).withColumn("one", F.lit(1).cast("long")),
                             names, "order", "one", "nth", ties_together=False)
    whole = (numbered.join(starts, names).withColumn("place", F.col("first") + F.col("nth") - 1)
             .withColumn("shard", F.expr(f"place * {shards} div all").cast("int")))
    return whole.select("doc_id", "size", "text_crc32", "shard",
                        (F.col("place") - F.expr(f"(shard * all + {shards - 1}) div {shards}")).alias("slot"), "curve")
