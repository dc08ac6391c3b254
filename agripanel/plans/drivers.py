"""How far drivers run ahead of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.plans.panel import BUILD_PANEL_SQL

DRIVERS = ["peer_a_price", "peer_b_price", "arrivals", "rain_actual", "imports", "exports"]
LONGEST_LEAD, LEAST_MONTHS = 12, 24


def lead_times(panel: DataFrame, drivers: list[str] = DRIVERS, longest: int = LONGEST_LEAD, least_months: int = LEAST_MONTHS) -> DataFrame:
    """For each market and driver the lead in months at which changes of driver and price go together best.

    ``panel`` has a row for every market and month.  The price change of each month meets the driver's
    changes up to ``longest`` months earlier, all from one pass over a market's series.  A lead counts
    with at least ``least_months`` pairs in which both sides vary.  The greatest correlation in absolute
    value wins, and the smaller lead among equals; all is null if no lead counts.
    """
    series = Window.partitionBy("market").orderBy("month")
    change = lambda c: (F.col(c) - F.lag(c).over(series)).alias(c)
    changes = panel.select("market", "month", *[change(c) for c in ["price", *drivers]])
    recent = F.collect_list(F.struct(*[F.coalesce(c, F.lit(float("nan"))).alias(c) for c in drivers])).over(series.rowsBetween(-longest, 0))
    rows = changes.select("market", "price", F.reverse(recent).alias("recent"))
    rows = rows.select("market", "price", F.posexplode("recent").alias("lead", "x"))

    def together(driver: str):
        change = F.nanvl(F.col(f"x.{driver}"), F.lit(None))
        both = F.col("price").isNotNull() & change.isNotNull()
        x, y = F.when(both, F.col("price")), F.when(both, change)
        return F.struct(F.lit(driver).alias("driver"), F.count(x).alias("n"), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"),
                        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("vary")).alias(driver)

    # All drivers are summed up side by side, so a month is copied once for each lead and not for each driver too.
    found = rows.groupBy("market", "lead").agg(*map(together, drivers)).select("market", "lead", F.inline(F.array(*drivers)))
    counts = (F.col("n") >= least_months) & F.col("vary")
    best = F.max(F.when(counts, F.struct(F.round(F.abs("r"), 12).alias("size"), (-F.col("lead")).alias("early"), "r", "n")))
    return found.groupBy("market", "driver").agg(best.alias("b")).select(
        "market", "driver", (-F.col("b.early")).alias("lead"), F.col("b.r").alias("correlation"), F.col("b.n").alias("n_months"))


# Reference SQL (DuckDB), used by the tests.
LEAD_TIMES_SQL = f"""WITH p AS ({BUILD_PANEL_SQL}),
c AS (SELECT market, month, price - lag(price) OVER w AS dp, {", ".join(f"{d} - lag({d}) OVER w AS {d}" for d in DRIVERS)}
      FROM p WINDOW w AS (PARTITION BY market ORDER BY month)),
l AS (UNPIVOT (SELECT * EXCLUDE (dp) FROM c) ON {", ".join(DRIVERS)} INTO NAME driver VALUE x),
r AS (SELECT c.market, driver, k, count(*) AS n, corr(dp, x) AS r FROM c CROSS JOIN range(0, 13) t(k)
      JOIN l ON l.market = c.market AND l.month = CAST(c.month - to_months(CAST(k AS INT)) AS DATE) WHERE dp IS NOT NULL
      GROUP BY ALL HAVING count(*) >= 24 AND min(dp) < max(dp) AND min(x) < max(x)),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY market, driver ORDER BY round(abs(r), 12) DESC, k) = 1)
SELECT g.market, g.driver, CAST(b.k AS INT) AS lead, b.r AS correlation, b.n AS n_months
FROM (SELECT DISTINCT market, unnest({DRIVERS}) AS driver FROM p) g LEFT JOIN b USING (market, driver)"""
