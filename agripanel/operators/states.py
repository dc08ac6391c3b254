"""Canonical state names from raw scraped spellings.

A raw state is cleaned (Unicode white space trimmed, inner runs collapsed), then
mapped: an exact alias wins; else a canonical state equal to it ignoring case;
else the cleaned text itself.  The alias table is a fixed, hand-kept list, so it
is broadcast; the rows being mapped never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.text import clean_label


def alias_lookups(aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(exact alias -> state, lower-case canonical -> canonical spelling)."""
    exact = aliases.select(F.col("alias").alias("_alias"), F.col("state").alias("_alias_state"))
    canon = (aliases.select(F.col("state").alias("_canon"))
             .distinct()
             .groupBy(F.lower("_canon").alias("_canon_lower"))
             .agg(F.min("_canon").alias("_canon")))
    return exact, canon


def canonicalize(df: DataFrame, raw_col: str, aliases: DataFrame, out_col: str = "state",
                 cleaned_col: str | None = None) -> DataFrame:
    """Add ``out_col`` with the canonical state of ``raw_col`` (null stays null)."""
    exact, canon = alias_lookups(aliases)
    tmp = "_cleaned_state"
    out = df.withColumn(tmp, clean_label(raw_col))
    out = (out.join(F.broadcast(exact), F.col(tmp) == F.col("_alias"), "left")
              .join(F.broadcast(canon), F.lower(F.col(tmp)) == F.col("_canon_lower"), "left"))
    out = out.withColumn(out_col, F.coalesce("_alias_state", "_canon", tmp))
    if cleaned_col:
        out = out.withColumnRenamed(tmp, cleaned_col)
    else:
        out = out.drop(tmp)
    return out.drop("_alias", "_alias_state", "_canon", "_canon_lower")


def canonical_states(state_columns: list[DataFrame], aliases: DataFrame) -> DataFrame:
    """Every distinct non-null raw state over the given single-column frames.

    Returns raw_state, cleaned, canonical, is_footer and n_rows (rows carrying it,
    repeats included).  Counting is a partial aggregation, so each source ships at
    most one row per distinct spelling and partition.
    """
    parts = [d.select(F.col(d.columns[0]).alias("raw_state")) for d in state_columns]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    counted = allrows.where(F.col("raw_state").isNotNull()).groupBy("raw_state").agg(
        F.count(F.lit(1)).alias("n_rows"))
    mapped = canonicalize(counted, "raw_state", aliases, out_col="canonical", cleaned_col="cleaned")
    return mapped.select(
        "raw_state", "cleaned", "canonical",
        (F.lower("cleaned") == "average").alias("is_footer"),
        "n_rows",
    )


def with_key_mode(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the most frequent non-null ``value`` of each key (ties: the smallest).

    Computed with windows over the key, so rows already partitioned by (a prefix
    of) the key are neither re-scanned nor re-shuffled.
    """
    n = F.count(F.col(value)).over(Window.partitionBy(*keys, value))
    ranked = df.withColumn("_mode_n", n)
    order = F.when(F.col(value).isNotNull(), F.struct((-F.col("_mode_n")).alias("n"), F.col(value).alias("v")))
    return ranked.withColumn(out, F.min_by(F.col(value), order).over(Window.partitionBy(*keys))).drop("_mode_n")


def mode_per_key(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per key (ties: the smallest)."""
    out = out or value
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))).alias(out))
