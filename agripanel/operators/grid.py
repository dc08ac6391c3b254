"""Key x month grids and densification.

A panel needs one row per key and month of the span.  Rather than joining a
key table to a month table (which would re-shuffle both sides), each key's
observed cells are gathered into a month->values map inside one per-key
aggregation and the grid is generated with ``explode(sequence(...))``.  A key's
map holds at most one entry per month of the span, so it is bounded, and the
whole step runs inside the key's partition: rows hash-partitioned by key stay
where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.functions.periods import SPAN_END, SPAN_START, month_sequence


def densify(cells: DataFrame, keys: list[str], value_cols: list[str], month_col: str = "month",
            start: dt.date = SPAN_START, end: dt.date = SPAN_END, observed_col: str | None = None,
            key_frame: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per key and month of [start, end]; cells outside the span are dropped.

    ``cells`` must have at most one row per key and month.  Keys come from
    ``key_frame`` when given (it may list keys without cells), else from ``cells``.
    Missing cells get null values; ``observed_col`` flags months that had a cell.
    ``carry`` columns are constant per key and are copied to every month.
    """
    carry = carry or []
    packed = cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        F.col(month_col), F.struct(*[F.col(c) for c in value_cols])))).alias("_cells"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carry])
    if key_frame is not None:
        packed = key_frame.select(*keys).distinct().join(packed, keys, "left")
    grid = packed.select(*keys, *carry, F.explode(month_sequence(start, end)).alias(month_col), "_cells")
    cell = F.try_element_at(F.col("_cells"), F.col(month_col))
    out = [*keys, *carry, month_col] + [cell[c].alias(c) for c in value_cols]
    if observed_col:
        out.append(F.coalesce(F.array_contains(F.map_keys("_cells"), F.col(month_col)), F.lit(False))
                   .alias(observed_col))
    return grid.select(*out)


def month_spine(spark, start: dt.date = SPAN_START, end: dt.date = SPAN_END, name: str = "month") -> DataFrame:
    """One row per month of [start, end]; its size is fixed by the span."""
    return spark.range(1).select(F.explode(month_sequence(start, end)).alias(name))
