"""National monthly series and annual crop statistics.

Imports, support prices and crop figures come from small, fixed settings sheets;
their monthly series have one row per month of a fixed span.  They are joined
to the panel by month or by state and year, as broadcast tables whose size is
bounded by the span, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.periods import SPAN_END, SPAN_START, month_sequence, safe_month
from agripanel.operators.asof import asof_backward
from agripanel.operators.states import canonicalize
from agripanel.plans.prices import CLEAN_TARGET_PRICES_SQL
from agripanel.plans.sql_text import CANON_CTE, canonical, canonical_joins, clean_label

# Monthly trade and support series run past the price span, to the last import month.
NATIONAL_END = dt.date(2025, 7, 1)
CROP_COLUMNS = ["area", "production", "crop_yield"]


def oil_year_periods(first_year: int = 2019, last_year: int = 2024, last_end: dt.date | None = NATIONAL_END):
    """Oil years 'Y-(Y+1)' running November Y to October Y+1; the last one may end early."""
    out = []
    for y in range(first_year, last_year + 1):
        end = dt.date(y + 1, 10, 1)
        if y == last_year and last_end is not None:
            end = last_end
        out.append((f"{y}-{y + 1}", dt.date(y, 11, 1), end))
    return out


def build_imports(sheet: DataFrame, periods=None, start: dt.date = SPAN_START,
                  end: dt.date = NATIONAL_END) -> DataFrame:
    """Monthly imports: each oil year's total spread evenly over its months, rounded half to even.

    Rows without a whole-number total ('n.a.') are left out first.  A period takes the total of
    its last row that is left, or else that of the sheet's last row.
    """
    periods = periods or oil_year_periods()
    s = sheet.where(F.col("label").isNotNull() & F.col("total").isNotNull())
    s = s.where(F.col("label").rlike("^[0-9]{4}-[0-9]{4}"))
    txt = F.regexp_replace(F.trim("total"), ",", "")
    s = s.select("row_no", F.substring("label", 1, 9).alias("period"),
                 F.when(txt.rlike("^[+-]?[0-9]+$"), txt.try_cast("bigint")).alias("total"))
    s = s.where(F.col("total").isNotNull())
    per_period = s.groupBy("period").agg(F.max_by("total", "row_no").alias("total"))
    # The sheet is a fixed workbook page; its last usable total is one scalar.
    last_total = s.agg(F.max_by("total", "row_no")).first()[0]
    spark = sheet.sparkSession
    pf = spark.createDataFrame(periods, "period string, p_start date, p_end date")
    p = pf.join(per_period, ["period"], "left")
    p = p.select("period", "p_start", "p_end",
                 F.coalesce(F.col("total"), F.lit(last_total).cast("bigint")).alias("total"))
    months = p.select("total", F.explode(F.sequence("p_start", "p_end", F.expr("interval 1 month"))).alias("month"),
                      (F.months_between("p_end", "p_start") + 1).cast("int").alias("n"))
    per_month = F.bround(F.col("total").cast("decimal(38,0)") / F.col("n"), 0).cast("bigint")
    out = months.select("month", per_month.alias("imports"))
    return out.where(F.col("month").between(F.lit(start), F.lit(end)))


def season_start(season: str, offset_months: int) -> F.Column:
    first_year = F.substring(F.col(season), 1, 4).try_cast("int")
    return F.when(first_year.isNotNull(), F.add_months(F.make_date(first_year, F.lit(1), F.lit(1)), offset_months))


def build_support_prices(schedule_ordered: DataFrame, offset_months: int = 12, start: dt.date = SPAN_START,
                         end: dt.date = NATIONAL_END) -> DataFrame:
    """Monthly support prices from the seasonal schedule by a backward as-of lookup.

    ``schedule_ordered`` carries the file position (``file_path``, ``file_row``); a repeated
    season keeps its last row.  Season 'YYYY-YY' applies from January YYYY plus
    ``offset_months``.
    """
    sched = schedule_ordered.groupBy("season").agg(
        F.max_by(F.struct("soybean", "rapeseed"), F.struct("file_path", "file_row")).alias("v"))
    sched = sched.select("season", season_start("season", offset_months).alias("month"),
                         F.col("v.soybean").alias("soybean"), F.col("v.rapeseed").alias("rapeseed"))
    sched = sched.where(F.col("month").isNotNull())
    # Two seasons taking effect the same month: keep the later season label.
    sched = sched.groupBy("month").agg(F.max_by(F.struct("soybean", "rapeseed"), "season").alias("v")) \
        .select("month", "v.soybean", "v.rapeseed")
    spark = schedule_ordered.sparkSession
    spine = spark.range(1).select(F.explode(month_sequence(start, end)).alias("month"))
    return asof_backward(spine, sched, "month", ["soybean", "rapeseed"])


def build_crop_stats(raw: DataFrame, aliases: DataFrame, states: list[str] | None = None,
                     years: tuple[int, int] = (2020, 2024)) -> DataFrame:
    """Complete annual crop figures: every listed state and year, gaps and nulls as 0.

    Values are means of the non-null figures of matching rows, taken as given.
    """
    c = canonicalize(raw, "state", aliases, out_col="cstate").where(F.col("cstate").isNotNull())
    c = c.select(F.col("cstate").alias("state"), "year", *CROP_COLUMNS)
    if states is not None:
        c = c.where(F.col("state").isin(states))
        keys = raw.sparkSession.createDataFrame([(s,) for s in states], "state string")
    else:
        keys = c.select("state").distinct()
    agg = c.groupBy("state", "year").agg(*[F.avg(x).alias(x) for x in CROP_COLUMNS])
    grid = keys.select("state", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year"))
    g = grid.join(agg, ["state", "year"], "left")
    return g.select("state", F.col("year").cast("int").alias("year"),
                    *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in CROP_COLUMNS])


def repair_crop_units(annual: DataFrame, columns=("area", "production"), factor: float = 100.0, least_share: float = 0.1) -> DataFrame:
    """Multiply values by ``factor`` that were recorded in a unit as much too large.

    A value above 0 is off if it is below a tenth of the median of the state's values above 0 in its
    other years.  Each column is judged apart, on the values as recorded.
    """
    state = Window.partitionBy("state")

    def repaired(name: str) -> Column:
        seen = F.collect_list(F.struct("year", name)).over(state)
        others = F.array_sort(F.transform(F.filter(seen, lambda x: (x["year"] != F.col("year")) & (x[name] > 0)), lambda x: x[name]))
        n = F.size(others)
        middle = (F.get(others, F.floor((n - 1) / 2).cast("int")) + F.get(others, F.floor(n / 2).cast("int"))) / 2
        return F.when((F.col(name) > 0) & (F.col(name) < least_share * middle), F.col(name) * factor).otherwise(F.col(name))

    rows = annual.select("*", *[repaired(c).alias(f"_{c}") for c in columns])
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(f"_{c}").eqNullSafe(F.col(c))
    rows = rows.withColumn("corrected", changed).withColumns({c: F.col(f"_{c}") for c in columns})
    return rows.select(*annual.columns, "corrected")


def crop_stats_monthly(annual: DataFrame) -> DataFrame:
    """Each state's annual figures repeated over the twelve months of the year, undivided."""
    return annual.select("state", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"), "year", *CROP_COLUMNS) \
        .select("state", safe_month(F.col("year"), F.col("m")).alias("month"), *CROP_COLUMNS)


def below_support_share(clean: DataFrame, support: DataFrame, start: dt.date = SPAN_START,
                        end: dt.date = SPAN_END) -> DataFrame:
    """Per month: markets with a price, how many are below the support price in force, and the share."""
    sp = support.select("month", F.col("soybean").alias("support_price")).where(
        F.col("month").between(F.lit(start), F.lit(end)))
    j = clean.join(F.broadcast(sp), ["month"], "left")
    g = j.groupBy("month").agg(
        F.first("support_price", ignorenulls=True).alias("support_price"),
        F.count("price").alias("n_markets"),
        F.count_if(F.col("price") < F.col("support_price")).alias("_below"))
    g = sp.join(g.drop("support_price"), ["month"], "left")
    n = F.coalesce(F.col("n_markets"), F.lit(0))
    ok = (n > 0) & F.col("support_price").isNotNull()
    return g.select("month", F.col("support_price").cast("int").alias("support_price"), n.alias("n_markets"),
                    F.when(ok, F.col("_below")).alias("n_below"),
                    F.when(ok, F.lit(100.0) * F.col("_below") / n).alias("share"))


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
BUILD_IMPORTS_SQL = """WITH rows AS (
  SELECT row_no, substr(label, 1, 9) AS period,
    CASE WHEN regexp_full_match(replace(trim(total), ',', ''), '[+-]?[0-9]+')
         THEN TRY_CAST(replace(trim(total), ',', '') AS BIGINT) END AS total
  FROM import_sheet WHERE regexp_matches(label, '^[0-9]{4}-[0-9]{4}')),
s AS (SELECT * FROM rows WHERE total IS NOT NULL),
pp AS (SELECT period, total FROM s QUALIFY row_number() OVER (PARTITION BY period ORDER BY row_no DESC) = 1),
fb AS (SELECT arg_max(total, row_no) AS last_total FROM s),
periods AS (SELECT y || '-' || (y + 1) AS period, make_date(y, 11, 1) AS a,
              CASE WHEN y = 2024 THEN DATE '2025-07-01' ELSE make_date(y + 1, 10, 1) END AS b
            FROM range(2019, 2025) t(y)),
p AS (SELECT periods.*, coalesce(pp.total, fb.last_total) AS total,
        CAST(date_diff('month', a, b) + 1 AS INT) AS n
      FROM periods LEFT JOIN pp USING (period) CROSS JOIN fb),
m AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month, total, n FROM p)
SELECT month, CAST(round_even(CAST(total AS DECIMAL(38, 6)) / n, 0) AS BIGINT) AS imports FROM m
WHERE month BETWEEN DATE '2020-01-01' AND DATE '2025-07-01'"""

BUILD_SUPPORT_PRICES_SQL = """WITH s AS (SELECT *, row_number() OVER () AS rn FROM support_schedule),
last_row AS (SELECT season, arg_max(soybean, rn) AS soybean, arg_max(rapeseed, rn) AS rapeseed,
               max(rn) AS rn FROM s GROUP BY ALL),
eff AS (SELECT make_date(CAST(substr(season, 1, 4) AS INT) + 1, 1, 1) AS start, soybean, rapeseed FROM last_row
        WHERE TRY_CAST(substr(season, 1, 4) AS INT) IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month
           FROM generate_series(DATE '2020-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) t(m))
SELECT months.month, e.soybean, e.rapeseed FROM months
LEFT JOIN LATERAL (SELECT * FROM eff WHERE eff.start <= months.month ORDER BY start DESC LIMIT 1) e ON true"""

BUILD_CROP_STATS_SQL = f"""WITH {CANON_CTE},
c0 AS (SELECT {clean_label('state')} AS cleaned, year, area, production, crop_yield FROM crop_stats),
c AS (SELECT {canonical('c0.cleaned')} AS state, year, area, production, crop_yield FROM c0
      {canonical_joins('c0.cleaned')} WHERE c0.cleaned IS NOT NULL),
agg AS (SELECT state, year, avg(area) AS area, avg(production) AS production, avg(crop_yield) AS crop_yield
        FROM c GROUP BY ALL),
grid AS (SELECT s.state, y.year FROM (SELECT DISTINCT state FROM c) s CROSS JOIN range(2020, 2025) y(year))
SELECT grid.state, CAST(grid.year AS INT) AS year, coalesce(area, 0) AS area, coalesce(production, 0) AS production,
  coalesce(crop_yield, 0) AS crop_yield
FROM grid LEFT JOIN agg USING (state, year)"""

CROP_STATS_MONTHLY_SQL = "WITH annual AS (" + BUILD_CROP_STATS_SQL + """)
SELECT state, make_date(year, m, 1) AS month, area, production, crop_yield FROM annual, range(1, 13) t(m)"""


REPAIR_CROP_UNITS_SQL = "WITH annual AS (" + BUILD_CROP_STATS_SQL + """),
m AS (SELECT a.state, a.year, median(b.area) FILTER (WHERE b.area > 0) AS area, median(b.production) FILTER (WHERE b.production > 0) AS production
      FROM annual a JOIN annual b ON a.state = b.state AND a.year <> b.year GROUP BY ALL),
o AS (SELECT a.*, coalesce(a.area > 0 AND a.area < m.area / 10, false) AS oa,
        coalesce(a.production > 0 AND a.production < m.production / 10, false) AS op FROM annual a LEFT JOIN m USING (state, year))
SELECT state, year, CASE WHEN oa THEN 100 * area ELSE area END AS area, CASE WHEN op THEN 100 * production ELSE production END AS production,
  crop_yield, oa OR op AS corrected FROM o"""

BELOW_SUPPORT_SHARE_SQL = """WITH clean AS ({clean}),
sp AS ({support})
SELECT sp.month, CAST(sp.soybean AS INT) AS support_price, count(c.price) AS n_markets,
  CASE WHEN count(c.price) > 0 AND sp.soybean IS NOT NULL THEN count(*) FILTER (WHERE c.price < sp.soybean) END
    AS n_below,
  CASE WHEN count(c.price) > 0 AND sp.soybean IS NOT NULL
       THEN 100.0 * count(*) FILTER (WHERE c.price < sp.soybean) / count(c.price) END AS share
FROM sp LEFT JOIN clean c USING (month)
WHERE sp.month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01'
GROUP BY sp.month, sp.soybean""".format(clean=CLEAN_TARGET_PRICES_SQL, support=BUILD_SUPPORT_PRICES_SQL)
