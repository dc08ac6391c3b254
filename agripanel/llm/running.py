"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is cut into this many runs by the leading bits of its order key.
RUN_BITS = 10


def shuffled_order(seed: int, *columns: Column) -> Column:
    """A repeatable random order: the same rows and seed give the same order at any partitioning."""
    return F.xxhash64(F.lit(seed), *columns)


def running_total(rows: DataFrame, by: list[str], order: str, value: str, total: str,
                  ties_together: bool = True) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to each row of its group, in ``order``.

    ``order`` holds evenly spread 64-bit numbers, as ``shuffled_order`` makes them.  Each
    group is cut into 1024 runs by their leading bits.  The runs' own sums, added up in
    order, give each run its start, so a group that holds most rows is summed by many
    tasks.  Rows with equal order keys get the same total, which includes all of them, unless
    ``ties_together`` is off.
    ``rows`` is read twice: cut its lineage first where it is costly.  The columns ``by``
    must not be null.
    """
    run = F.shiftright(F.col(order), 64 - RUN_BITS)
    rows = rows.withColumn("_run", run)
    sums = rows.groupBy(*by, "_run").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*by, "_run", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*by, "_run").orderBy(order)
    if not ties_together:
        inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(starts, [*by, "_run"])
            .withColumn(total, F.col("_start") + F.sum(value).over(inside))
            .drop("_run", "_start"))
