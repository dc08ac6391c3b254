"""Market arrivals: complete market-month series with recomputed growth and shares.

Rows are hash-partitioned by market once; cell means, densification and the
state vote stay inside that partitioning.  A month's total over all markets is
a partial aggregation that ships one row per month and partition, and comes
back as a 60-row broadcast table, so no market row is ever re-shuffled for it.
Tonnages are parsed as exact decimals and the derived percentages are rounded
half to even on those decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.functions.numeric import round_decimal_half_even
from agripanel.functions.periods import SPAN_END, SPAN_START, in_span, month_from_file
from agripanel.functions.text import parse_decimal, trim_unicode
from agripanel.operators.grid import densify
from agripanel.operators.states import canonicalize, with_key_mode
from agripanel.session import cut_lineage
from agripanel.plans.sql_text import CANON_CTE, SPAN_CTE, canonical, canonical_joins, clean_label
from agripanel.plans.sql_text import file_month as _sql_file_month
from agripanel.plans.sql_text import num as _sql_num
from agripanel.plans.sql_text import div_round2_even, trim_ws

ARRIVAL_COLUMNS = ["arrivals", "prev_arrivals"]


def kept_arrivals(raw: DataFrame, aliases: DataFrame, start: dt.date = SPAN_START,
                  end: dt.date = SPAN_END) -> DataFrame:
    """Distinct arrival rows with a market and a period in the span, partitioned by market."""
    a = raw.select(
        "arrival_id", "scraped_at",
        trim_unicode("market").alias("market"),
        F.col("state").alias("raw_state"),
        month_from_file("source_file").alias("month"),
        *[parse_decimal(c).alias(c) for c in ARRIVAL_COLUMNS],
    )
    a = a.where(F.col("market").isNotNull() & in_span("month", start, end))
    a = canonicalize(a, "raw_state", aliases, out_col="state")
    return a.repartition("market").dropDuplicates(["market", "month", "arrival_id"])


def clean_arrivals(raw: DataFrame, aliases: DataFrame, states: list[str] | None = None,
                   start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Arrivals per market and month, gaps as 0, with year-on-year growth and share of the month.

    Growth divides by the previous year's arrivals, or by 1 when those are 0; the
    share is of the month's total over all kept markets (0 when that is 0).  Both
    are rounded to 2 places, half to even.  ``states`` keeps markets of those
    canonical states only, before totals are taken.
    """
    kept = kept_arrivals(raw, aliases, start, end)
    if states is not None:
        kept = kept.where(F.col("state").isin(states))
    voted = with_key_mode(kept, ["market"], "state", "_modal_state")
    cells = voted.groupBy("market", "month").agg(*[F.avg(c).alias(c) for c in ARRIVAL_COLUMNS],
                                                 F.first("_modal_state", ignorenulls=True).alias("_modal_state"))
    grid = densify(cells, ["market"], ARRIVAL_COLUMNS, start=start, end=end, carry=["_modal_state"])
    grid = grid.withColumnRenamed("_modal_state", "state")
    # The grid feeds both the month totals and the shares; write it once.
    grid = cut_lineage(grid)
    # Cell means keep 6 decimals, leaving the percentage divisions 15 or more digits of scale.
    grid = grid.select("market", "state", "month",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,6)").alias(c) for c in ARRIVAL_COLUMNS])
    totals = grid.groupBy("month").agg(F.sum("arrivals").alias("_total"))
    out = grid.join(F.broadcast(totals), ["month"], "left")
    denom = F.when(F.col("prev_arrivals") == 0, F.lit(1)).otherwise(F.col("prev_arrivals"))
    growth = F.lit(100) * (F.col("arrivals") - F.col("prev_arrivals")) / denom
    share = F.when(F.col("_total") == 0, F.lit(0)).otherwise(F.lit(100) * F.col("arrivals") / F.col("_total"))
    return out.select(
        "market", "state", "month",
        F.col("arrivals").cast("double").alias("arrivals"),
        F.col("prev_arrivals").cast("double").alias("prev_arrivals"),
        round_decimal_half_even(growth, 2).alias("arrivals_yoy"),
        round_decimal_half_even(share, 2).alias("arrivals_share"),
    )


def arrival_state_shares(clean: DataFrame) -> DataFrame:
    """Each state's arrivals, market count and share of the national total, per month."""
    by_state = clean.groupBy("state", "month").agg(
        F.sum(F.col("arrivals").cast("decimal(18,6)")).alias("arrivals"),
        F.count_distinct("market").alias("n_markets"))
    totals = by_state.groupBy("month").agg(F.sum("arrivals").alias("_total"))
    out = by_state.join(F.broadcast(totals), ["month"], "left")
    share = F.when(F.col("_total") == 0, F.lit(0)).otherwise(F.lit(100) * F.col("arrivals") / F.col("_total"))
    return out.select("state", "month", F.col("arrivals").cast("double").alias("arrivals"), "n_markets",
                      round_decimal_half_even(share, 2).alias("share"))


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
_ARRIVALS_BASE_SQL = f"""WITH {CANON_CTE},
{SPAN_CTE},
a0 AS (SELECT * FROM arrival_quotes QUALIFY row_number() OVER (PARTITION BY arrival_id) = 1),
a1 AS (SELECT arrival_id, {trim_ws('market')} AS market, {clean_label('state')} AS cleaned_state,
         {_sql_file_month('source_file')} AS month,
         {_sql_num('arrivals', 'DECIMAL(28,6)')} AS arrivals, {_sql_num('prev_arrivals', 'DECIMAL(28,6)')} AS prev_arrivals
       FROM a0),
kept AS (SELECT a1.*, {canonical('a1.cleaned_state')} AS state FROM a1 {canonical_joins('a1.cleaned_state')}
         WHERE market IS NOT NULL AND month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'),
cells AS (SELECT market, month, CAST(round(avg(arrivals), 6) AS DECIMAL(28,6)) AS arrivals,
            CAST(round(avg(prev_arrivals), 6) AS DECIMAL(28,6)) AS prev_arrivals FROM kept GROUP BY ALL),
st AS (SELECT market, state FROM (SELECT market, state, count(*) AS n FROM kept WHERE state IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY market ORDER BY n DESC, state) = 1),
grid AS (SELECT mk.market, st.state, span.month, coalesce(cells.arrivals, 0) AS arrivals,
           coalesce(cells.prev_arrivals, 0) AS prev_arrivals
         FROM (SELECT DISTINCT market FROM kept) mk CROSS JOIN span
         LEFT JOIN cells USING (market, month) LEFT JOIN st USING (market)),
tot AS (SELECT month, sum(arrivals) AS total FROM grid GROUP BY ALL),
clean AS (SELECT market, state, month, arrivals, prev_arrivals,
  {div_round2_even('100 * (arrivals - prev_arrivals)', 'CASE WHEN prev_arrivals = 0 THEN 1 ELSE prev_arrivals END')}
    AS arrivals_yoy,
  CASE WHEN total = 0 THEN 0 ELSE {div_round2_even('100 * arrivals', 'total')} END AS arrivals_share
FROM grid JOIN tot USING (month))"""

CLEAN_ARRIVALS_SQL = _ARRIVALS_BASE_SQL + "\nSELECT * FROM clean"

ARRIVAL_STATE_SHARES_SQL = _ARRIVALS_BASE_SQL + f""",
bs AS (SELECT state, month, sum(arrivals) AS arrivals, count(DISTINCT market) AS n_markets FROM clean GROUP BY ALL),
t2 AS (SELECT month, sum(arrivals) AS total FROM bs GROUP BY ALL)
SELECT state, month, arrivals, n_markets,
  CASE WHEN total = 0 THEN 0 ELSE {div_round2_even('100 * arrivals', 'total')} END AS share
FROM bs JOIN t2 USING (month)"""
