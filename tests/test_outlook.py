"""Forecasts without look-ahead, tuned settings, bands and early stopping, on made-up series."""

import datetime as dt
import itertools

import numpy as np
import pytest
from agripanel.plans import drivers, forecasting
from agripanel.plans.panel import PANEL_COLUMNS


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Two markets; one has no rainfall and only late arrivals."""
    rng, rows = np.random.default_rng(5), []
    numbers = [c for c in PANEL_COLUMNS if c not in ("market", "state", "month")]
    for market in ("a", "b"):
        prices = 100 + np.cumsum(rng.normal(size=60))
        for i in range(60):
            row = dict(zip(numbers, rng.normal(size=len(numbers)).tolist())) | {"price": float(prices[i]), "market": market, "state": "s", "month": month(i)}
            if market == "b":
                row |= {"rain_actual": None, "arrivals": None if i < 50 else row["arrivals"]}
            rows.append(tuple(row[c] for c in PANEL_COLUMNS))
    schema = ", ".join(f"{c} {'date' if c == 'month' else 'string' if c in ('market', 'state') else 'double'}" for c in PANEL_COLUMNS)
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def params(spark, panel):
    settings = spark.createDataFrame([("none", (0.25,) * 4, (1, 1, 0), (10, 0.1, 2, 1.0), ([3], 0.01, 0.1, 30), (1.5, 0.1, 50))],
                                     "market string, weights struct<arimax: double, boosted: double, mlp: double, huber: double>, "
                                     "arima struct<p: int, d: int, q: int>, boosted struct<trees: int, learning_rate: double, depth: int, l2: double>, "
                                     "mlp struct<layers: array<int>, learning_rate: double, l2: double, max_iter: int>, "
                                     "huber struct<epsilon: double, l2: double, max_iter: int>")
    both = panel.select("market").distinct().crossJoin(settings.drop("market"))
    return forecasting.attach_model_params(panel, both)


def test_settings_survive_the_way_through_their_table(spark, panel, params):
    again = forecasting.attach_model_params(panel, forecasting.as_settings(params))
    assert sorted(again.collect()) == sorted(params.collect()) and all(r["listed"] for r in again.collect())


def test_driver_lead_is_found_and_scale_does_not_matter(spark):
    rng = np.random.default_rng(8)
    steps = rng.normal(size=70)
    price, driver = np.cumsum(steps[7:67]), np.cumsum(steps[10:70])  # the driver moves three months earlier
    rows = [("m", month(i), float(price[i]), float(driver[i]), float(-5 * driver[i]), 1.0, None if i % 3 else 2.0) for i in range(60)]
    df = spark.createDataFrame(rows, "market string, month date, price double, x double, y double, flat double, gaps double")
    got = {r["driver"]: tuple(r)[2:] for r in drivers.lead_times(df, ["x", "y", "flat", "gaps"]).collect()}
    assert got["x"] == (3, pytest.approx(1), 56) and got["y"] == (3, pytest.approx(-1), 56)
    assert got["flat"] == got["gaps"] == (None, None, None)
