"""Scraped wholesale price rows: audit, period parsing and cleaning into complete series.

Layout: raw quotes are hash-partitioned by market once.  Markets are unique
across the data set and carry at most one row per crop and month (plus rare
revisions), so every per-market aggregation, window and densification after
that runs without another shuffle and no partition can grow beyond one market's
series.  The only cross-market work is the per-month median, a partial
aggregation shipped as one small row per month and value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.functions.numeric import pct_change, pct_change_positive
from agripanel.functions.periods import (SPAN_END, SPAN_START, in_span, month_from_file, month_from_name_year,
                                         month_from_parts, month_number, year_from_text)
from agripanel.functions.text import (is_footer, number_class, number_from_text, number_text, parse_number,
                                      trim_unicode)
from agripanel.operators.grid import densify
from agripanel.operators.states import canonicalize, with_key_mode
from agripanel.operators.stats import exact_medians, fill_with_group_median
from agripanel.session import cut_lineage
from agripanel.plans.sql_text import PRELUDE as _PRELUDE
from agripanel.plans.sql_text import file_month as _sql_file_month
from agripanel.plans.sql_text import num as _sql_num
from agripanel.plans.sql_text import number_class as _sql_class

PRICE_COLUMNS = ["price", "prev_month_price", "prev_year_price"]
CHANGE_COLUMNS = ["change_mom", "change_yoy"]
NUMBER_COLUMNS = PRICE_COLUMNS + CHANGE_COLUMNS
TARGET_COMMODITY = "soybean"
PEER_COMMODITIES = ["groundnut", "mustard"]


def prepare_quotes(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed quote rows: trimmed market, canonical state, footer flag, report month, parsed numbers.

    Parsing runs in two projections: texts are trimmed once, then every derived
    field reads the trimmed column instead of re-trimming the raw cell.
    """
    staged = quotes.select(
        "quote_id", "commodity", "source_file", "scraped_at",
        trim_unicode("market").alias("market"),
        F.col("state").alias("raw_state"),
        is_footer("state").alias("is_footer"),
        month_number("month_name").alias("_month_no"),
        year_from_text("year").alias("_year_no"),
        *[number_text(c).alias(f"_t_{c}") for c in NUMBER_COLUMNS],
    )
    q = staged.select(
        "quote_id", "commodity", "source_file", "scraped_at", "market", "raw_state", "is_footer",
        month_from_parts(F.col("_month_no"), F.col("_year_no")).alias("month"),
        *[number_from_text(F.col(f"_t_{c}")).alias(c) for c in NUMBER_COLUMNS],
    )
    return canonicalize(q, "raw_state", aliases, out_col="state")


def kept_quotes(quotes: DataFrame, aliases: DataFrame, commodities: list[str] | None = None,
                start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Quote rows that can enter a price series, one per quote id, partitioned by market.

    Drops footer rows, rows without a market and rows whose report month is
    unreadable or outside the span.  Re-saved copies of a quote share its id and
    collapse to one row.
    """
    q = quotes
    if commodities is not None:
        q = q.where(F.col("commodity").isin(commodities))
    q = prepare_quotes(q, aliases)
    q = q.where(~F.col("is_footer") & F.col("market").isNotNull() & in_span("month", start, end))
    return q.repartition("market").dropDuplicates(["market", "commodity", "month", "quote_id"])


def cell_means(kept: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """Mean of the non-null values of each number column per market-month cell."""
    return kept.groupBy(*keys, "month").agg(
        *[F.avg(c).alias(c) for c in NUMBER_COLUMNS],
        F.count(F.lit(1)).alias("n_quotes"),
        *[F.first(c, ignorenulls=True).alias(c) for c in extra],
    )


def _clean_series(kept: DataFrame, keys: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Grid of cell means per key and month, with each key's most frequent canonical state.

    The state vote, the cell means and the grid all run on the market partitioning
    of ``kept``: one scan and one shuffle.
    """
    voted = with_key_mode(kept, keys, "state", "_modal_state")
    cells = cell_means(voted, keys, extra=["_modal_state"])
    grid = densify(cells, keys, NUMBER_COLUMNS, start=start, end=end, carry=["_modal_state"])
    # The grid feeds both the cross-market medians and the fill; saving it once
    # keeps the raw quotes from being scanned and shuffled again for each.
    return cut_lineage(grid.withColumnRenamed("_modal_state", "state"))


def clean_target_prices(quotes: DataFrame, aliases: DataFrame, start: dt.date = SPAN_START,
                        end: dt.date = SPAN_END, commodity: str = TARGET_COMMODITY) -> DataFrame:
    """Complete, imputed soybean price series: every market x every month of the span.

    Per cell the prices are the mean of the distinct quotes; a missing price takes
    that month's exact median over all markets (an empty month stays null).  A
    reported change is kept (mean if several), else recomputed from the filled
    prices as a percentage.
    """
    kept = kept_quotes(quotes, aliases, [commodity], start, end)
    series = _clean_series(kept, ["market"], start, end)
    series = fill_with_group_median(series, ["month"], PRICE_COLUMNS)
    series = series.select(
        "market", "state", "month", *PRICE_COLUMNS,
        F.coalesce("change_mom", pct_change("price", "prev_month_price")).alias("change_mom"),
        F.coalesce("change_yoy", pct_change("price", "prev_year_price")).alias("change_yoy"),
    )
    return series


def clean_peer_prices(quotes: DataFrame, aliases: DataFrame, states: list[str] | None = None,
                      commodities: list[str] | None = None, start: dt.date = SPAN_START,
                      end: dt.date = SPAN_END) -> DataFrame:
    """Complete competing-crop price series, one per commodity, with a column-wide median fallback.

    ``states`` keeps only markets of those canonical states (before the grid).  A
    month with no value in any market takes the median of the commodity's whole
    column.  Changes are always recomputed, and only from a positive base.
    """
    commodities = commodities or PEER_COMMODITIES
    kept = kept_quotes(quotes, aliases, commodities, start, end)
    if states is not None:
        kept = kept.where(F.col("state").isin(states))
    keys = ["commodity", "market"]
    grid = _clean_series(kept, keys, start, end)
    column_medians = exact_medians(grid, ["commodity"], PRICE_COLUMNS)
    filled = fill_with_group_median(grid, ["commodity", "month"], PRICE_COLUMNS)
    cm = column_medians.select("commodity", *[F.col(c).alias(f"_all_{c}") for c in PRICE_COLUMNS])
    filled = filled.join(F.broadcast(cm), ["commodity"], "left")
    for c in PRICE_COLUMNS:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_all_{c}")))
    return filled.select(
        "commodity", "market", "state", "month", *PRICE_COLUMNS,
        pct_change_positive("price", "prev_month_price").alias("change_mom"),
        pct_change_positive("price", "prev_year_price").alias("change_yoy"),
    )


def collapse_duplicate_keys(quotes: DataFrame, aliases: DataFrame, start: dt.date = SPAN_START,
                            end: dt.date = SPAN_END, commodity: str = TARGET_COMMODITY) -> DataFrame:
    """One row per observed market-month: the mean of each number column over its distinct quotes."""
    kept = kept_quotes(quotes, aliases, [commodity], start, end)
    return cell_means(kept, ["market"]).select(
        "market", "month", *NUMBER_COLUMNS, F.col("n_quotes").alias("n_rows"))


def regularize_monthly(observed: DataFrame, key: str = "market", value: str = "price") -> DataFrame:
    """Every month between each key's own first and last observed month, inserted months null.

    The sequence is generated per key inside its partition; keys never extend to
    each other's spans.
    """
    packed = observed.groupBy(key).agg(
        F.min("month").alias("_first"), F.max("month").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month", value))).alias("_vals"))
    grid = packed.select(key, F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"),
                         "_vals")
    return grid.select(
        key, "month",
        F.array_contains(F.map_keys("_vals"), F.col("month")).alias("observed"),
        F.try_element_at("_vals", F.col("month")).alias(value),
    )


def quote_periods(quotes: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Report month of each distinct quote from its printed name and year, checked against the file name."""
    q = quotes.select("quote_id", "month_name", "year", "source_file").dropDuplicates(["quote_id"])
    month = month_from_name_year("month_name", "year")
    file_month = month_from_file("source_file")
    return q.select(
        "quote_id",
        month.alias("month"),
        file_month.alias("file_month"),
        in_span(month, start, end).alias("in_span"),
        F.coalesce(month == file_month, F.lit(False)).alias("agrees"),
    )


def price_text_audit(quotes: DataFrame) -> DataFrame:
    """How each number column's texts parse, per commodity: null, blank, placeholder, number or bad."""
    q = quotes.select("quote_id", "commodity", "state", *NUMBER_COLUMNS).dropDuplicates(["quote_id"])
    q = q.where(~is_footer("state"))
    long = q.select("commodity", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), number_class(c).alias("cls"),
                 (parse_number(c) == 0).alias("is_zero")) for c in NUMBER_COLUMNS])).alias("v"))
    long = long.select("commodity", "v.column_name", "v.cls", "v.is_zero")
    return long.groupBy("commodity", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("cls") == k).alias(f"n_{k}") for k in ["null", "blank", "placeholder", "number", "bad"]],
        F.count_if(F.coalesce(F.col("is_zero"), F.lit(False))).alias("n_zero"),
    )


def duplicate_quotes(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Market-months of a crop with two or more distinct quotes, such as late revisions."""
    q = quotes.select(
        "quote_id", "commodity", "scraped_at", trim_unicode("market").alias("market"),
        month_from_name_year("month_name", "year").alias("month"),
        is_footer("state").alias("is_footer"), parse_number("price").alias("price"))
    q = q.where(~F.col("is_footer") & F.col("market").isNotNull() & F.col("month").isNotNull())
    q = q.repartition("market").dropDuplicates(["market", "commodity", "month", "quote_id"])
    g = q.groupBy("commodity", "market", "month").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
        F.count_distinct("price").alias("n_prices"),
    )
    return g.where(F.col("n_quotes") >= 2)


def price_gaps(quotes: DataFrame, aliases: DataFrame, start: dt.date = SPAN_START,
               end: dt.date = SPAN_END) -> DataFrame:
    """Market-months of the span with no usable price for a crop the market trades, with the reason."""
    kept = kept_quotes(quotes, aliases, None, start, end)
    keys = ["commodity", "market"]
    cells = kept.groupBy(*keys, "month").agg(F.count("price").alias("n_priced"))
    grid = densify(cells, keys, ["n_priced"], start=start, end=end, observed_col="observed")
    return grid.where(F.coalesce(F.col("n_priced"), F.lit(0)) == 0).select(
        *keys, "month",
        F.when(F.col("observed"), F.lit("unparsed")).otherwise(F.lit("absent")).alias("reason"))


def state_price_index(clean: DataFrame) -> DataFrame:
    """Per state and month: markets with a price, and their mean and exact median price."""
    base = clean.groupBy("state", "month").agg(
        F.count("price").alias("n_markets"), F.avg("price").alias("mean_price"))
    med = exact_medians(clean.where(F.col("price").isNotNull()), ["state", "month"], ["price"]) \
        .withColumnRenamed("price", "median_price")
    return base.join(med, ["state", "month"], "left").select(
        "state", "month", "n_markets", "mean_price", "median_price")


def price_coverage(quotes: DataFrame, aliases: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END,
                   commodity: str = TARGET_COMMODITY) -> DataFrame:
    """Per state and month: how many of the state's markets have an observed (not imputed) price.

    Built on the same market-by-month grid as :func:`clean_target_prices`, before
    any filling, so ``share_observed`` tells how much of each state's series in
    the panel rests on scraped prices rather than the cross-market median fill.
    Markets are counted under their most frequent canonical state.
    """
    grid = _clean_series(kept_quotes(quotes, aliases, [commodity], start, end), ["market"], start, end)
    return grid.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.count("price").alias("n_observed"),
    ).select("state", "month", "n_markets", "n_observed",
             (F.col("n_observed") / F.col("n_markets")).alias("share_observed"))


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.

_SERIES_SQL = """
cells AS (SELECT {keys}, month, avg(price) AS price, avg(prev_month_price) AS pm,
            avg(prev_year_price) AS py, avg(change_mom) AS cm, avg(change_yoy) AS cy
          FROM k GROUP BY ALL),
st AS (SELECT {keys}, state FROM (SELECT {keys}, state, count(*) AS n FROM k WHERE state IS NOT NULL GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, state) = 1),
grid AS (SELECT mk.*, span.month, cells.price, cells.pm, cells.py, cells.cm, cells.cy
         FROM (SELECT DISTINCT {keys} FROM k) mk CROSS JOIN span
         LEFT JOIN cells USING ({keys}, month))"""

CLEAN_TARGET_PRICES_SQL = _PRELUDE + """,
k AS (SELECT * FROM kept WHERE commodity = 'soybean'),""" + _SERIES_SQL.format(keys="market") + """,
med AS (SELECT month, median(price) AS mp, median(pm) AS mpm, median(py) AS mpy FROM grid GROUP BY month),
f AS (SELECT g.market, st.state, g.month, coalesce(g.price, med.mp) AS price,
        coalesce(g.pm, med.mpm) AS prev_month_price, coalesce(g.py, med.mpy) AS prev_year_price, g.cm, g.cy
      FROM grid g JOIN med USING (month) LEFT JOIN st USING (market))
SELECT market, state, month, price, prev_month_price, prev_year_price,
  coalesce(cm, CASE WHEN prev_month_price <> 0 THEN 100 * (price - prev_month_price) / prev_month_price END) AS change_mom,
  coalesce(cy, CASE WHEN prev_year_price <> 0 THEN 100 * (price - prev_year_price) / prev_year_price END) AS change_yoy
FROM f"""

CLEAN_PEER_PRICES_SQL = _PRELUDE + """,
k AS (SELECT * FROM kept WHERE commodity IN ('groundnut', 'mustard')),""" + _SERIES_SQL.format(
    keys="commodity, market") + """,
med AS (SELECT commodity, month, median(price) AS mp, median(pm) AS mpm, median(py) AS mpy
        FROM grid GROUP BY ALL),
allmed AS (SELECT commodity, median(price) AS ap, median(pm) AS apm, median(py) AS apy FROM grid GROUP BY ALL),
f AS (SELECT g.commodity, g.market, st.state, g.month,
        coalesce(g.price, med.mp, allmed.ap) AS price,
        coalesce(g.pm, med.mpm, allmed.apm) AS prev_month_price,
        coalesce(g.py, med.mpy, allmed.apy) AS prev_year_price
      FROM grid g JOIN med USING (commodity, month) JOIN allmed USING (commodity)
      LEFT JOIN st USING (commodity, market))
SELECT commodity, market, state, month, price, prev_month_price, prev_year_price,
  CASE WHEN prev_month_price > 0 THEN 100 * (price - prev_month_price) / prev_month_price END AS change_mom,
  CASE WHEN prev_year_price > 0 THEN 100 * (price - prev_year_price) / prev_year_price END AS change_yoy
FROM f"""

COLLAPSE_DUPLICATE_KEYS_SQL = _PRELUDE + """
SELECT market, month, avg(price) AS price, avg(prev_month_price) AS prev_month_price,
  avg(prev_year_price) AS prev_year_price, avg(change_mom) AS change_mom, avg(change_yoy) AS change_yoy,
  count(*) AS n_rows
FROM kept WHERE commodity = 'soybean' GROUP BY ALL"""

REGULARIZE_MONTHLY_SQL = _PRELUDE + """,
obs AS (SELECT market, month, avg(price) AS price FROM kept WHERE commodity = 'soybean' GROUP BY ALL),
rng AS (SELECT market, min(month) AS a, max(month) AS b FROM obs GROUP BY ALL),
g AS (SELECT market, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM rng)
SELECT g.market, g.month, obs.market IS NOT NULL AS observed, obs.price
FROM g LEFT JOIN obs USING (market, month)"""

QUOTE_PERIODS_SQL = _PRELUDE + f"""
SELECT quote_id, month, {_sql_file_month('source_file')} AS file_month,
  coalesce(month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01', false) AS in_span,
  coalesce(month = {_sql_file_month('source_file')}, false) AS agrees
FROM quotes"""

PRICE_TEXT_AUDIT_SQL = _PRELUDE + ",\nlong AS (" + "\n  UNION ALL ".join(
    f"SELECT q0.commodity, '{c}' AS column_name, {_sql_class('q0.' + c)} AS cls, "
    f"coalesce({_sql_num('q0.' + c)} = 0, false) AS is_zero FROM q0 JOIN quotes USING (quote_id) "
    f"WHERE NOT quotes.is_footer" for c in NUMBER_COLUMNS) + """)
SELECT commodity, column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE cls = 'null') AS n_null, count(*) FILTER (WHERE cls = 'blank') AS n_blank,
  count(*) FILTER (WHERE cls = 'placeholder') AS n_placeholder,
  count(*) FILTER (WHERE cls = 'number') AS n_number, count(*) FILTER (WHERE cls = 'bad') AS n_bad,
  count(*) FILTER (WHERE is_zero) AS n_zero
FROM long GROUP BY ALL"""

DUPLICATE_QUOTES_SQL = _PRELUDE + """
SELECT commodity, market, month, count(*) AS n_quotes, min(scraped_at) AS first_scraped,
  max(scraped_at) AS last_scraped, count(DISTINCT price) AS n_prices
FROM quotes WHERE NOT is_footer AND market IS NOT NULL AND month IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

PRICE_GAPS_SQL = _PRELUDE + """,
cm AS (SELECT DISTINCT commodity, market FROM kept),
cells AS (SELECT commodity, market, month, count(price) AS n_priced FROM kept GROUP BY ALL)
SELECT cm.commodity, cm.market, span.month,
  CASE WHEN cells.market IS NULL THEN 'absent' ELSE 'unparsed' END AS reason
FROM cm CROSS JOIN span LEFT JOIN cells USING (commodity, market, month)
WHERE coalesce(cells.n_priced, 0) = 0"""

STATE_PRICE_INDEX_SQL = """WITH clean AS (""" + CLEAN_TARGET_PRICES_SQL + """)
SELECT state, month, count(price) AS n_markets, avg(price) AS mean_price, median(price) AS median_price
FROM clean GROUP BY ALL"""

PRICE_COVERAGE_SQL = _PRELUDE + """,
k AS (SELECT * FROM kept WHERE commodity = 'soybean'),""" + _SERIES_SQL.format(keys="market") + """
SELECT st.state, g.month, count(*) AS n_markets, count(g.price) AS n_observed,
  count(g.price) / count(*) AS share_observed
FROM grid g LEFT JOIN st USING (market) GROUP BY ALL"""
