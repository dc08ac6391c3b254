"""Hand-worked cases for the edge semantics of the operators, on small rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from agripanel.functions.numeric import round_half_even
from agripanel.operators import collinearity
from agripanel.operators.stats import fill_with_column_median, fill_with_group_median
from agripanel.plans import features, forecasting, national


def d(y, m):
    return dt.date(y, m, 1)


def test_month_median_fill(spark):
    df = spark.createDataFrame([(d(2020, 1), v) for v in [1.0, 2.0, None, 3.0, 10.0]], "month date, price double")
    out = sorted(r["price"] for r in fill_with_group_median(df, ["month"], ["price"]).collect())
    assert out == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_column_median_fallback_uses_observed_values(spark):
    rows = [(d(2020, 1), 10.0), (d(2020, 1), None), (d(2020, 1), None),
            (d(2020, 2), 20.0), (d(2020, 2), 30.0), (d(2020, 2), 40.0),
            (d(2020, 3), None), (d(2020, 3), None)]
    df = spark.createDataFrame(rows, "month date, price double")
    step = fill_with_group_median(df, ["month"], ["price"])
    full = fill_with_column_median(step.withColumn("c", F.lit("x")), ["price"], ["c"])
    # The column median is taken over the filled input (10, 10, 10, 20, 30, 40): the third month gets 15
    # here, but the job takes it before filling (10, 20, 30, 40), which gives 25.
    before = fill_with_column_median(df.withColumn("c", F.lit("x")), ["price"], ["c"])
    got = {r["month"]: r["price"] for r in before.where(F.col("month") == d(2020, 3)).collect()}
    assert got[d(2020, 3)] == 25.0
    assert full.where(F.col("price").isNull()).count() == 0


def test_rounding_half_even_numpy_style(spark):
    df = spark.createDataFrame([(1.015,), (2.665,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [1.01, 2.66, 2.68]


def test_price_changes_example(spark):
    vals = [10.0, None, 20.0, 0.0, 5.0]
    df = spark.createDataFrame([("m", d(2020, i + 1), v) for i, v in enumerate(vals)],
                               "market string, month date, price double")
    got = [r["change_mom"] for r in features.price_changes(df).orderBy("month").collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == 100.0 and got[3] == -100.0 and got[4] is None


def test_fill_forward_backward_example(spark):
    vals = [None, 2.0, None, 5.0, None]
    df = spark.createDataFrame([("m", d(2020, i + 1), v) for i, v in enumerate(vals)],
                               "market string, month date, x double")
    got = [r["x"] for r in features.fill_forward_backward(df, ["x"]).orderBy("month").collect()]
    assert got == [2.0, 2.0, 2.0, 5.0, 5.0]


@pytest.mark.parametrize("n,horizon,expected", [(60, 1, 12), (60, 3, 10), (48, 1, 0)])
def test_expanding_fold_counts(spark, n, horizon, expected):
    rows = [("m", dt.date(2020 + i // 12, i % 12 + 1, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "market string, month date")
    folds = features.expanding_folds(df, 48, horizon)
    assert folds.select("fold").distinct().count() == expected
    if expected:
        first = folds.where(F.col("fold") == 48)
        assert first.where(F.col("role") == "train").count() == 48
        assert first.where(F.col("role") == "test").count() == horizon


def test_vif_known_answer(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 2.0)], "a double, b double")
    got = {r["feature"]: r["vif"] for r in collinearity.vif_scores(df, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx(28.0) and got["b"] == pytest.approx(28.0)
    cen = {r["feature"]: r["vif"] for r in collinearity.vif_scores(df, ["a", "b"], centered=True).collect()}
    assert cen["a"] == pytest.approx(4.0)


def test_vif_singular_columns_are_infinite_and_pruned_first(spark):
    rng = np.random.default_rng(0)
    a, c = rng.normal(size=50), rng.normal(size=50)
    rows = [(float(x), float(2 * x), float(z)) for x, z in zip(a, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["feature"]: r["vif"] for r in collinearity.vif_scores(df, ["a", "b", "c"]).collect()}
    assert got["a"] is None and got["b"] is None and got["c"] == pytest.approx(1.0, abs=0.3)
    pr = {r["feature"]: r for r in collinearity.vif_prune(df, ["a", "b", "c"]).collect()}
    assert pr["a"]["dropped"] and pr["a"]["drop_step"] == 1 and not pr["b"]["dropped"]


def test_standardize_uses_training_rows(spark):
    df = spark.createDataFrame([("m", d(2020, 1), 1.0), ("m", d(2020, 2), 3.0), ("m", d(2024, 1), 5.0)],
                               "market string, month date, f double")
    got = [r["value_scaled"] for r in features.standardize(df, ["f"], d(2023, 1)).orderBy("month").collect()]
    assert got == [-1.0, 1.0, 3.0]


def test_forecast_metrics_example(spark):
    df = spark.createDataFrame([("m", 100.0, 110.0), ("m", 200.0, 190.0), ("m", 300.0, 330.0)],
                               "market string, actual double, prediction double")
    r = forecasting.forecast_metrics(df).first()
    assert r["rmse"] == pytest.approx(19.1485, abs=1e-4)
    assert r["mae"] == pytest.approx(16.6667, abs=1e-4)
    assert r["mape"] == pytest.approx(8.3333, abs=1e-4)
    assert r["r2"] == pytest.approx(0.945, abs=1e-4)


def test_blend_defaults_and_missing_member(spark):
    wide = spark.createDataFrame([("m", 100.0, 200.0, 300.0, 400.0), ("n", 100.0, 200.0, None, 400.0)],
                                 "market string, arimax double, boosted double, mlp double, huber double")
    w = spark.createDataFrame([("m", 0.6, 0.3, 0.0, 0.1), ("n", 0.6, 0.3, 0.0, 0.1)],
                              "market string, w_arimax double, w_boosted double, w_mlp double, w_huber double")
    got = {r["market"]: r["ensemble"] for r in forecasting.blend(wide, w).collect()}
    assert got["m"] == pytest.approx(160.0) and got["n"] is None


def test_scenarios_act_on_scaled_values(spark):
    df = spark.createDataFrame([("m", d(2024, 1), "rain_actual", -1.0)],
                               "market string, month date, feature string, value_scaled double")
    up = forecasting.apply_scenarios_long(df, forecasting.scenario_table(spark, ["rain_up"]))
    assert up.first()["value"] == pytest.approx(-1.5)
    over = forecasting.apply_scenarios_long(df, forecasting.scenario_table(spark, ["rain_up"], {"rain_actual": 10}))
    assert over.first()["value"] == pytest.approx(-1.1)


def test_imports_spread_and_fallback(spark):
    # A made-up import sheet: three oil years and a year with no usable total.
    sheet = spark.createDataFrame(
        [(0, "2019-2020", "1,000"), (1, "2020-2021", "30"), (2, "2021-2022", "42"), (3, "2022-2023", "n.a."),
         (4, "2023-2024", "900")],
        "row_no int, label string, total string").withColumns({"crude": F.lit(None), "refined": F.lit(None)})
    periods = [("2019-2020", d(2019, 11), d(2020, 10)), ("2020-2021", d(2020, 11), d(2021, 10)),
               ("2021-2022", d(2021, 11), d(2022, 10)), ("2022-2023", d(2022, 11), d(2023, 10)),
               ("2023-2024", d(2023, 11), d(2024, 7))]
    out = {r["month"]: r["imports"] for r in national.build_imports(sheet, periods, d(2019, 11), d(2024, 7)).collect()}
    assert out[d(2020, 1)] == 83 and out[d(2021, 1)] == 2 and out[d(2022, 1)] == 4
    # 2022-2023 has no usable total and takes the sheet's last one, 900, over its 12 months.
    assert out[d(2023, 1)] == 75 and out[d(2024, 1)] == 100


def test_support_price_asof(spark):
    sched = spark.createDataFrame([("2019-20", 3710, 1, None), ("2020-21", 3880, 2, None), ("2020-21", 3880, 3, None)],
                                  "season string, soybean int, file_row int, rapeseed int").withColumn("file_path", F.lit("a"))
    out = {r["month"]: r["soybean"] for r in national.build_support_prices(sched, 12, d(2019, 6), d(2021, 6)).collect()}
    assert out[d(2019, 12)] is None and out[d(2020, 1)] == 3710 and out[d(2021, 1)] == 3880
    oct_ = {r["month"]: r["soybean"] for r in national.build_support_prices(sched, 9, d(2020, 9), d(2020, 10)).collect()}
    assert oct_[d(2020, 10)] == 3880


def test_rainfall_means_round_exact_ties_half_to_even(spark):
    from agripanel.plans import reports
    # Made-up rainfall report: a header row, then two sub-divisions of one state, May to August 2020.
    manifest = spark.createDataFrame([("rain_2020_05.html", "rainfall", 5, 2020)],
                                     "file string, kind string, start_month int, year int")
    may = [["64.05", "10.00", "0"], ["64.10", "10.01", "0"]]
    rest = ["1", "1", "0"] * 3
    rows = spark.createDataFrame(
        [("rain_2020_05.html", 1, ["Zone", "Sub-division"] + ["x"] * 12, 1),
         ("rain_2020_05.html", 2, ["North", "Upper Plain"] + may[0] + rest, 2),
         ("rain_2020_05.html", 3, ["North", "Lower Plain"] + may[1] + rest, 3)],
        "report_file string, row_no int, cells array<string>, row_id int")
    bridge = spark.createDataFrame([("Valley", "Upper Plain"), ("Valley", "Lower Plain")],
                                   "state string, sub_division string")
    got = reports.build_rainfall(rows, manifest, bridge).where(F.col("month") == d(2020, 5)).first()
    # Means 64.075 and 10.005 are exact ties: half to even gives 64.08 and 10.00; the departure is taken
    # from the unrounded means, 100 * (64.075 - 10.005) / 10.005 = 540.4297...
    assert (got["rain_actual"], got["rain_normal"], got["rain_departure"]) == (64.08, 10.0, 540.43)


def test_equal_collinearity_drops_the_smallest_name():
    from agripanel.operators.collinearity import prune_order
    rows = np.random.default_rng(0).normal(size=(50, 1))
    both = np.hstack([rows, rows * 2])
    order = prune_order(both.T @ both, ["rain_actual_lag1", "rain_actual"])
    assert [name for name, dropped, _, _ in order if dropped] == ["rain_actual"]


def test_changed_input_reaches_the_panel_and_rewrites_replace(spark, data_root, tmp_path):
    import shutil
    from agripanel.plans import jobs
    from agripanel.sources.tables import TABLES
    for name in TABLES:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    first = jobs.build_panel(spark, str(tmp_path)).agg(F.max("support_price")).first()[0]
    assert jobs.build_panel(spark, str(tmp_path)).agg(F.max("support_price")).first()[0] == first
    schedule = spark.read.parquet(f"{data_root}/sf0.001/support_schedule.parquet").withColumn("soybean", F.col("soybean") + 10000)
    schedule.toPandas().astype({"soybean": "Int32"}).to_parquet(tmp_path / "support_schedule.parquet")
    assert jobs.build_panel(spark, str(tmp_path)).agg(F.max("support_price")).first()[0] == first + 10000
    once = sorted(jobs.write_panel_by_state(spark, str(tmp_path)).collect())
    assert sorted(jobs.write_panel_by_state(spark, str(tmp_path)).collect()) == once
