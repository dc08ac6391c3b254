"""Backward as-of lookup: attach the latest schedule entry effective on or before each row.

Spark has no as-of join in the DataFrame API.  We union the schedule entries
into the rows being looked up, order by time (schedule entries first on ties)
and carry each value forward with ``last(..., ignorenulls)``.  Keyed schedules
partition the window by key, so each key's series is handled in its own task;
an unkeyed schedule (a national series) is one small partition by nature.
A per-entry marker keeps a null value in the effective entry null instead of
reaching back to an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_backward(rows: DataFrame, schedule: DataFrame, time_col: str, values: list[str],
                  by: list[str] | None = None) -> DataFrame:
    """Each row of ``rows`` gets ``values`` of the latest ``schedule`` entry with time <= its time.

    Rows before the first entry get nulls.  ``schedule`` must have one entry per
    key and time.
    """
    by = by or []
    left = rows.select("*", F.lit(1).alias("_side"))
    right = schedule.select(*by, time_col, *values, F.lit(0).alias("_side"))
    for c in rows.columns:
        if c not in by and c != time_col and c not in values:
            right = right.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    for v in values:
        if v not in rows.columns:
            left = left.withColumn(v, F.lit(None).cast(schedule.schema[v].dataType))
    u = left.unionByName(right.select(*left.columns))
    order = [F.col(time_col), F.col("_side")]
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    marker = F.when(F.col("_side") == 0, F.struct(*[F.col(v).alias(v) for v in values]))
    u = u.withColumn("_entry", F.last(marker, ignorenulls=True).over(w))
    out = u.where(F.col("_side") == 1)
    return out.select(*[c for c in rows.columns if c not in values],
                      *[F.col("_entry")[v].alias(v) for v in values])
