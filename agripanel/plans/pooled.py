"""One forecasting model for all markets together."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.plans.features import KEY, MONTH

CUTOFF = dt.date(2024, 1, 1)
HORIZON = 12
DRIVERS = ["peer_a_price", "peer_b_price", "arrivals", "rain_actual", "imports", "exports"]
SEASON = [f"season_{m}" for m in range(1, 13)]
RIDGE = 0.01


def origin_rows(panel: DataFrame, horizon: int = HORIZON, drivers: list[str] = DRIVERS) -> DataFrame:
    """What was known at the end of each of a market's months, once for every distance to forecast.

    ``panel`` has a row for every market and month.  ``growth``, the logarithm of the price at that distance
    over the last known one, is null where it is not known.  The inputs are the step between two
    calendar months, the step that the market took a year earlier, how far its price is from its mean of
    the year, and the yearly growth of each driver.  One that is missing says nothing: it counts as 0.
    """
    order = Window.partitionBy(KEY).orderBy(MONTH)
    log = lambda c: F.when(F.col(c) > 0, F.ln(F.col(c).cast("double")))
    rows = panel.select(KEY, MONTH, log("price").alias("p"), *[(log(d) - F.lag(log(d), 12).over(order)).alias(d) for d in drivers])
    gap = lambda c: F.coalesce(c, F.lit(float("nan")))
    known = F.last(F.when(F.col("p").isNotNull(), F.struct(F.col(MONTH).alias("since"), "p")), ignorenulls=True).over(order)
    rows = rows.select("*", known.alias("known"), F.avg("p").over(order.rowsBetween(-11, 0)).alias("level"),
                       F.collect_list(gap(F.col("p"))).over(order.rowsBetween(-12, 0)).alias("past"),
                       F.collect_list(gap(F.col("p"))).over(order.rowsBetween(1, horizon)).alias("ahead"))
    each = rows.where("known is not null").withColumn("distance", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.add_months(MONTH, F.col("distance"))
    number = lambda c: F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))
    years = F.months_between(target, "known.since") / 12
    season = [((F.month(target) == m).cast("double") - (F.month("known.since") == m).cast("double")).alias(c) for m, c in enumerate(SEASON, 1)]
    last_year = F.when(F.size("past") == 13, F.get("past", F.least("distance", F.lit(12))) - F.get("past", F.lit(0)))
    return each.select(
        KEY, F.col(MONTH).alias("origin"), target.alias(MONTH), F.nanvl(F.get("ahead", F.col("distance") - 1), F.lit(None)).alias("ahead"), "known.p",
        *season, number(last_year).alias("last_year"), (number(F.col("known.p") - F.col("level")) * F.sqrt(years)).alias("above_level"),
        *[(number(F.col(d)) * years).alias(d) for d in drivers]).withColumn("growth", F.col("ahead") - F.col("p")).drop("ahead", "p")


def pooled_forecast(panel: DataFrame, cutoff: dt.date = CUTOFF, horizon: int = HORIZON, drivers: list[str] = DRIVERS) -> DataFrame:
    """Forecast the months from ``cutoff`` on by one ridge regression over all markets' earlier months.

    The model learns how prices grow over 1 to ``horizon`` months, so that markets of any price level teach
    each other.  It needs nothing of a market but one price; no market or month drops out for want of a driver.
    ``last_price``, the market's latest price before ``cutoff``, is there to compare with.
    """
    before = panel.where(F.col(MONTH) < F.lit(cutoff))
    inputs = [*SEASON, "last_year", "above_level", *drivers]
    rows = VectorAssembler(inputCols=inputs, outputCol="x").transform(origin_rows(before, horizon, drivers)).select(KEY, "origin", MONTH, "growth", "x")
    train = rows.where("growth is not null")
    scored = rows.where(F.col("origin") == F.add_months(F.lit(cutoff), -1)).drop("growth")
    if train.isEmpty():
        scored = scored.withColumn("foretold", F.lit(0.0))
    else:
        # Without an intercept: a short history's general rise or fall is no promise that it goes on.
        model = LinearRegression(featuresCol="x", labelCol="growth", predictionCol="foretold", regParam=RIDGE, fitIntercept=False, solver="normal")
        scored = model.fit(train).transform(scored)
    last = before.groupBy(KEY).agg(F.max_by("price", F.when(F.col("price").isNotNull(), F.col(MONTH))).alias("last_price"))
    wanted = panel.where((F.col(MONTH) >= F.lit(cutoff)) & (F.col(MONTH) < F.add_months(F.lit(cutoff), horizon)))
    joined = wanted.select(KEY, MONTH, F.col("price").alias("actual")).join(last, KEY, "left").join(scored.select(KEY, MONTH, "foretold"), [KEY, MONTH], "left")
    return joined.select(KEY, MONTH, "actual", "last_price", (F.col("last_price") * F.exp(F.coalesce("foretold", F.lit(0.0)))).alias("forecast"))
