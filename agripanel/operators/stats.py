"""Exact group medians and median-based imputation.

An exact median needs every value of its group.  We first count each distinct
value per group (a partial aggregation, so repeats collapse before the shuffle),
then take the weighted 50th percentile.  A group's buffer therefore grows with
its number of *distinct* values, not its rows: prices are quoted to the paisa
within a bounded range, so a month's buffer stays bounded however many markets
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) of each column per group.

    Returns ``by`` plus one column per name in ``cols``; a group whose values are all
    null gets null.
    """
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_kv")).select(*by, "_kv.name", "_kv.value").where(F.col("value").isNotNull())
    counted = long.groupBy(*by, "name", "value").agg(F.count(F.lit(1)).alias("_w"))
    med = counted.groupBy(*by, "name").agg(F.percentile("value", F.lit(0.5), F.col("_w")).alias("median"))
    return med.groupBy(*by).pivot("name", cols).agg(F.first("median"))


def fill_with_group_median(df: DataFrame, by: list[str], cols: list[str],
                           small_groups: bool = True) -> DataFrame:
    """Fill nulls of each column with the exact median of its group (e.g. the month).

    A group with no values leaves the null.  ``small_groups`` broadcasts the median
    table: use it when the number of groups is bounded (months of a fixed span).
    """
    med = exact_medians(df, by, cols)
    med = med.select(*by, *[F.col(c).alias(f"_med_{c}") for c in cols])
    med = F.broadcast(med) if small_groups else med
    out = df.join(med, by, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}")))
    return out.drop(*[f"_med_{c}" for c in cols])


def fill_with_column_median(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Fill nulls with the median of the whole column (per ``by`` group, e.g. commodity)."""
    if not by:
        df = df.withColumn("_all", F.lit(1))
    keys = by or ["_all"]
    med = exact_medians(df, keys, cols)
    med = med.select(*keys, *[F.col(c).alias(f"_cmed_{c}") for c in cols])
    out = df.join(F.broadcast(med), keys, "left")
    if not by:
        out = out.drop("_all")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_cmed_{c}")))
    return out.drop(*[f"_cmed_{c}" for c in cols])
