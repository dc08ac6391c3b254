"""Every price that was ever quoted for a market's month: the current one, earlier ones and later witnesses.

A month's price is scraped when its report appears and sometimes again, corrected, months later.  Later
reports also print it as the price of the month or the year before.  All jobs here are aggregations over
the key commodity, market and month, whose rows are few, so one or two shuffles serve each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.periods import SPAN_END, SPAN_START, in_span, month_from_name_year
from agripanel.functions.text import is_footer, parse_number, trim_unicode
from agripanel.plans.sql_text import PRELUDE

CELL = ["commodity", "market", "month"]
WITNESSES = ["own", "next_month", "next_year"]


def read_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows but for page footers, with typed market, month and prices, and ``reason`` if unusable.

    A row is usable if it names a market, its month can be read and its price is a number above 0.
    """
    number = lambda c: F.when(parse_number(c) > 0, parse_number(c))
    rows = quotes.where(~is_footer("state")).select(
        "quote_id", "commodity", "scraped_at", trim_unicode("market").alias("market"),
        month_from_name_year("month_name", "year").alias("month"), number("price").alias("price"),
        number("prev_month_price").alias("prev_month_price"), number("prev_year_price").alias("prev_year_price"))
    reason = (F.when(F.coalesce("market", F.lit("")) == "", "no_market").when(F.col("month").isNull(), "no_month")
              .when(F.col("price").isNull(), "no_price"))
    return rows.withColumn("reason", reason)


def current_price_columns() -> dict:
    """Aggregates over a month's distinct usable quotes: the price scraped last, the first one and their number."""
    row = F.struct("scraped_at", "quote_id", "price")
    return {"last": F.max(row), "first": F.min(row), "n_quotes": F.count("*")}


def flatten_current(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL, "last.price", "last.quote_id", "last.scraped_at", F.col("first.price").alias("first_price"), "n_quotes")


def current_prices(quotes: DataFrame) -> DataFrame:
    """The price in force of every commodity, market and month, from all saved quotes at once."""
    usable = read_quotes(quotes).where("reason is null").dropDuplicates(["quote_id"])
    return flatten_current(usable.groupBy(*CELL).agg(*[c.alias(n) for n, c in current_price_columns().items()]))


def price_history(quotes: DataFrame) -> DataFrame:
    """Every price that a month has had, with the time from which and until which it was in force.

    A quote that repeats the price in force begins no new period.  The last period is open.
    """
    order = Window.partitionBy(*CELL).orderBy("scraped_at", "quote_id")
    usable = read_quotes(quotes).where("reason is null").dropDuplicates(["quote_id"])
    # Of several quotes scraped at the same moment only the last was ever in force.
    moment = usable.groupBy(*CELL, "scraped_at").agg(F.max(F.struct("quote_id", "price")).alias("q")).select(*CELL, "scraped_at", "q.*")
    begun = moment.withColumn("before", F.lag("price").over(order)).where("before is null or before <> price")
    return begun.select(*CELL, F.row_number().over(order).alias("version"), "price", F.col("scraped_at").alias("valid_from"), "quote_id",
                        F.lead("scraped_at").over(order).alias("valid_to")).select(*CELL, "version", "price", "quote_id", "valid_from", "valid_to")


def prices_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The prices of ``price_history`` as they stood at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CELL, "price", "quote_id")


def reconcile_prices(quotes: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Each month's price from its own report or, failing that, from later ones that look back at it.

    Every report row is a witness for three months: its own, the one before and the same month a year
    before.  The row scraped last counts for each.  ``spread`` is the percentage between the least and
    the greatest witness.
    """
    rows = read_quotes(quotes).where("reason is null or reason = 'no_price'")
    # A month has one witness of each kind: the report of its own, the next or next year's month.  So the row
    # scraped last is found among that report's rows, and only the prices that it leaves are dealt by market.
    printed = ("price", "prev_month_price", "prev_year_price")
    reports = rows.groupBy(*CELL).agg(*[
        F.max(F.when(F.col(p).isNotNull(), F.struct("scraped_at", "quote_id", p)))[p].alias(p) for p in printed])
    seen = F.array(*[F.struct(F.add_months("month", -back).alias("month"), F.lit(name).alias("witness"), F.col(price).alias("price"))
                     for name, back, price in zip(WITNESSES, (0, 1, 12), printed, strict=True)])
    each = reports.repartition("commodity", "market").select("commodity", "market", F.inline(seen))
    last = each.where(F.col("price").isNotNull() & in_span("month", start, end)).groupBy(*CELL).agg(*[
        F.max(F.when(F.col("witness") == w, F.struct("price"))).price.alias(w) for w in WITNESSES])  # a struct, so cells are sorted as windows need them, not hashed
    source = F.coalesce(*[F.when(F.col(w).isNotNull(), w) for w in WITNESSES])
    least = F.least(*WITNESSES)
    return last.select("*", F.coalesce(*WITNESSES).alias("price"), source.alias("source"), (100 * (F.greatest(*WITNESSES) - least) / least).alias("spread"))


def fill_accuracy(prices: DataFrame) -> DataFrame:
    """How well three ways of filling a missing price restore known ones, each hidden in turn.

    ``month_median`` takes the other markets' median of the month, ``carry`` the market's latest earlier
    price (or its earliest later one) and ``market_mean`` the mean of its other prices.  Hiding a price
    moves a month's median by one place at most, so three middle prices serve all of a month's markets.
    """
    month, series = Window.partitionBy("commodity", "month"), Window.partitionBy("commodity", "market")
    rows = prices.select(*CELL, "price", F.row_number().over(month.orderBy("price")).alias("place"), F.count("*").over(month).alias("n"))
    low, high = F.floor(F.col("n") / 2), F.floor((F.col("n") + 1) / 2)
    middle = rows.groupBy("commodity", "month").agg(*[F.max(F.when(F.col("place") == low + i, F.col("price"))).alias(f"v{i}") for i in range(3)])
    value = lambda k: F.element_at(F.array("v0", "v1", "v2"), (k - low + (k >= F.col("place")).cast("int") + 1).cast("int"))
    order = series.orderBy("month")
    others = F.count("*").over(series) - 1
    guesses = {"month_median": F.when(F.col("n") > 1, (value(low) + value(high)) / 2),
               "carry": F.coalesce(F.lag("price").over(order), F.lead("price").over(order)),
               "market_mean": F.when(others > 0, (F.sum("price").over(series) - F.col("price")) / others)}
    filled = rows.join(F.broadcast(middle), ["commodity", "month"]).select(  # a row for each crop and month
        "commodity", "price", F.array(*[F.struct(F.lit(m).alias("method"), g.alias("guess")) for m, g in guesses.items()]).alias("g"))
    each = filled.select("commodity", "price", F.inline("g"))
    error = F.col("guess") - F.col("price")
    return each.groupBy("commodity", "method").agg(
        F.count("guess").alias("n"), F.count_if(F.col("guess").isNull()).alias("n_missing"),
        F.round(F.sqrt(F.avg(error * error)), 4).alias("rmse"), F.round(100 * F.avg(F.abs(error) / F.col("price")), 4).alias("mape"))


def seasonal_profile(reconciled: DataFrame) -> DataFrame:
    """How far above or below its yearly level each market's price usually is, by calendar month.

    The level is the mean of the thirteen months around a month, whose outermost two count half.  A
    market's twelve indexes average 100, and are null unless every calendar month has a ratio.
    """
    around = Window.partitionBy("commodity", "market").orderBy("month").rowsBetween(-6, 6)
    near = F.collect_list(F.struct("month", "price")).over(around)
    rows = reconciled.select(*CELL, "price", near.alias("near"))
    whole = ((F.size("near") == 13) & (F.col("near")[0]["month"] == F.add_months("month", -6)) & (F.col("near")[12]["month"] == F.add_months("month", 6)))
    inner = F.aggregate(F.slice("near", 2, 11), F.lit(0.0), lambda total, x: total + x["price"])
    level = (inner + (F.col("near")[0]["price"] + F.col("near")[12]["price"]) / 2) / 12
    ratio = F.when(whole, F.col("price") / level)
    by_month = rows.select("commodity", "market", F.month("month").alias("month_num"), ratio.alias("ratio"))
    packed = by_month.groupBy("commodity", "market").agg(*[
        F.struct(F.count(F.when(F.col("month_num") == m, F.col("ratio"))).alias("n"), F.median(F.when(F.col("month_num") == m, F.col("ratio"))).alias("mid")).alias(f"m{m}")
        for m in range(1, 13)])
    mean = sum((F.col(f"m{m}.mid") for m in range(2, 13)), F.col("m1.mid")) / 12
    months = F.array(*[F.struct(F.lit(m).alias("month_num"), F.col(f"m{m}.n").alias("n_years"), (100 * F.col(f"m{m}.mid") / mean).alias("seasonal_index"))
                       for m in range(1, 13)])
    return packed.select("commodity", "market", F.inline(months))


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
_USABLE_SQL = PRELUDE + """,
usable AS (SELECT * FROM quotes WHERE NOT is_footer AND market IS NOT NULL AND market <> '' AND month IS NOT NULL),
priced AS (SELECT * FROM usable WHERE price > 0)"""

CURRENT_PRICES_SQL = _USABLE_SQL + """
SELECT commodity, market, month, arg_max(price, (scraped_at, quote_id)) AS price, arg_max(quote_id, (scraped_at, quote_id)) AS quote_id,
  max(scraped_at) AS scraped_at, arg_min(price, (scraped_at, quote_id)) AS first_price, count(*) AS n_quotes
FROM priced GROUP BY ALL"""

PRICE_HISTORY_SQL = _USABLE_SQL + """,
m AS (SELECT * FROM priced QUALIFY row_number() OVER (PARTITION BY commodity, market, month, scraped_at ORDER BY quote_id DESC) = 1),
b AS (SELECT *, lag(price) OVER (PARTITION BY commodity, market, month ORDER BY scraped_at) AS before FROM m)
SELECT commodity, market, month, CAST(row_number() OVER w AS INT) AS version, price, quote_id, scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to
FROM b WHERE before IS NULL OR before <> price WINDOW w AS (PARTITION BY commodity, market, month ORDER BY scraped_at)"""

RECONCILE_PRICES_SQL = _USABLE_SQL + """,
w AS (SELECT commodity, market, month, 1 AS k, price, scraped_at, quote_id FROM usable
      UNION ALL SELECT commodity, market, CAST(month - INTERVAL 1 MONTH AS DATE), 2, prev_month_price, scraped_at, quote_id FROM usable
      UNION ALL SELECT commodity, market, CAST(month - INTERVAL 12 MONTH AS DATE), 3, prev_year_price, scraped_at, quote_id FROM usable),
l AS (SELECT * FROM w WHERE price > 0 AND month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'
      QUALIFY row_number() OVER (PARTITION BY commodity, market, month, k ORDER BY scraped_at DESC, quote_id DESC) = 1)
SELECT commodity, market, month, max(price) FILTER (WHERE k = 1) AS own, max(price) FILTER (WHERE k = 2) AS next_month,
  max(price) FILTER (WHERE k = 3) AS next_year, arg_min(price, k) AS price,
  ['own', 'next_month', 'next_year'][min(k)] AS source, 100 * (max(price) - min(price)) / min(price) AS spread
FROM l GROUP BY ALL"""

SEASONAL_PROFILE_SQL = f"""WITH r AS ({RECONCILE_PRICES_SQL}),
x AS (SELECT a.commodity, a.market, a.month, a.price, count(*) AS n,
        sum(b.price * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS level
      FROM r a JOIN r b ON a.commodity = b.commodity AND a.market = b.market AND abs(date_diff('month', a.month, b.month)) <= 6 GROUP BY ALL),
q AS (SELECT commodity, market, month(month) AS m, median(price / level) AS mid, count(*) AS n FROM x WHERE n = 13 GROUP BY ALL),
t AS (SELECT commodity, market, avg(mid) AS mean, count(*) AS k FROM q GROUP BY ALL)
SELECT g.commodity, g.market, CAST(i AS INT) AS month_num, coalesce(q.n, 0) AS n_years, CASE WHEN t.k = 12 THEN 100 * q.mid / t.mean END AS seasonal_index
FROM (SELECT DISTINCT commodity, market FROM r) g CROSS JOIN range(1, 13) u(i)
LEFT JOIN q ON q.commodity = g.commodity AND q.market = g.market AND q.m = i LEFT JOIN t ON t.commodity = g.commodity AND t.market = g.market"""

FILL_ACCURACY_SQL = f"""WITH p AS ({CURRENT_PRICES_SQL}),
g AS (SELECT a.commodity, 'month_median' AS method, a.price, median(b.price) AS guess
      FROM p a LEFT JOIN p b ON a.commodity = b.commodity AND a.month = b.month AND a.market <> b.market GROUP BY a.commodity, a.market, a.month, a.price
  UNION ALL SELECT commodity, 'carry', price, coalesce(lag(price) OVER w, lead(price) OVER w) FROM p WINDOW w AS (PARTITION BY commodity, market ORDER BY month)
  UNION ALL SELECT a.commodity, 'market_mean', a.price, avg(b.price)
      FROM p a LEFT JOIN p b ON a.commodity = b.commodity AND a.market = b.market AND a.month <> b.month GROUP BY a.commodity, a.market, a.month, a.price)
SELECT commodity, method, count(guess) AS n, count(*) - count(guess) AS n_missing, round(sqrt(avg((guess - price) ** 2)), 4) AS rmse,
  round(100 * avg(abs(guess - price) / price), 4) AS mape FROM g GROUP BY ALL"""
