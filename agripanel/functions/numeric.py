"""Numeric helpers: rounding, guarded ratios and percent changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals, the NumPy way (scale, rint, unscale)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_decimal_half_even(c: Column | str, places: int = 2) -> Column:
    """Round an exact decimal half to even, then return a double."""
    return F.bround(_col(c), places).cast("double")


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """100 x (cur - prev) / prev, null when prev is null or zero."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev != 0, F.lit(100.0) * (cur - prev) / prev)


def pct_change_positive(cur: Column | str, prev: Column | str) -> Column:
    """100 x (cur - prev) / prev only when prev > 0, else null."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev > 0, F.lit(100.0) * (cur - prev) / prev)


def null_if_nan(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
