"""The forecasting jobs from tables to result, and walk-forward folds against their definition."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from agripanel.plans import features, jobs, panel


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("horizon", [1, 3])
def test_expanded_rows_are_the_folds(spark, horizon):
    rows = [(market, dt.date(2020 + i // 12, i % 12 + 1, 1)) for market, n in [("a", 9), ("b", 5), ("c", 4)] for i in range(n)]
    df = spark.createDataFrame(rows, "market string, month date")
    want = features.expanding_folds(df, 4, horizon).select("market", "month", "fold", F.replace("role", F.lit("test"), F.lit("score")))
    got = features.expand_folds(df, 4, horizon).select("market", "month", "fold", "role")
    assert got.count() > 0 and sorted(got.collect()) == sorted(want.collect())


def test_backtest_has_a_fold_for_each_month_after_the_first_four_years(spark, folder):
    rows = jobs.backtest(spark, folder).collect()
    assert {r["market"] for r in rows} == {r["market"] for r in jobs.time_split(spark, folder).where("eligible").collect()}
    assert all(r["n_folds"] == 12 and r["rmse"] >= r["mae"] >= 0 for r in rows)


def test_holdout_metrics_cover_every_model_and_scenario(spark, folder):
    plain = {(r["market"], r["model"]): r for r in jobs.compare_models(spark, folder).collect()}
    assert {model for _, model in plain} == {"arimax", "boosted", "mlp", "huber", "ensemble"}
    varied = jobs.scenario_analysis(spark, folder).collect()
    assert {r["scenario"] for r in varied} == {"baseline", "rain_up", "rain_down", "exports_up"}
    for r in varied:
        if r["scenario"] == "baseline" and r["model"] == "boosted":
            assert r["rmse"] == pytest.approx(plain[r["market"], "boosted"]["rmse"])


def test_forecast_ahead_follows_the_last_known_year(spark, folder):
    rows = jobs.forecast_ahead(spark, folder).collect()
    assert {r["month"] for r in rows} == {dt.date(2025, m, 1) for m in range(1, 13)}
    held = {(r["market"], r["month"]): r["prediction"] for r in jobs.forecast_ahead(spark, folder, refit=False).collect()}
    assert any(r["prediction"] != held[r["market"], r["month"]] for r in rows)


def test_panel_checks_find_each_fault(spark):
    rows = [("a", dt.date(2020, 1, 1), 1.0), ("a", dt.date(2020, 1, 1), None), ("b", dt.date(2020, 2, 1), 2.0)]
    df = spark.createDataFrame(rows, "market string, month date, price double")
    got = {r["check_name"]: (r["passed"], r["n_bad"]) for r in panel.panel_checks(df, n_months=2).collect()}
    assert got == {"required_columns": (False, len(panel.PANEL_COLUMNS) - 3), "unique_key": (False, 2),
                   "complete_grid": (False, 2), "target_present": (False, 1)}
