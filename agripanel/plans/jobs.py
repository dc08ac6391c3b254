"""Folder-level jobs: each reads the saved tables of one folder and returns its result.

Each function takes a session and the folder holding the ``<table>.parquet``
datasets, so a scheduler or notebook can run any job by name.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.functions.periods import SPAN_END
from agripanel.operators import collinearity, forest
from agripanel.operators.grid import densify
from agripanel.operators.states import canonical_states as _canonical_states
from agripanel.plans import arrivals, drivers, features, forecasting, links, national, outlook, panel, pooled, prices, quotes, reports
from agripanel.session import cut_lineage, run_folder, save_table, save_tables, work_dir
from agripanel.sources import pages
from agripanel.sources.tables import Tables, folder_version, table_path
from agripanel.streaming.quotes import follow_quotes


def canonical_states(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _canonical_states([t.price_quotes.select("state"), t.arrival_quotes.select("state"),
                              t.crop_stats.select("state")], t.state_aliases)


def quote_periods(spark: SparkSession, folder: str) -> DataFrame:
    return prices.quote_periods(Tables(spark, folder).price_quotes)


def price_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_text_audit(Tables(spark, folder).price_quotes)


def duplicate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return prices.duplicate_quotes(t.price_quotes, t.state_aliases)


def clean_target_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned soybean prices, saved and read back."""
    t = Tables(spark, folder)
    return save_table(prices.clean_target_prices(t.price_quotes, t.state_aliases), folder, "soybean")


def clean_peer_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned groundnut and mustard prices, saved as one table per commodity and read back."""
    t = Tables(spark, folder)
    saved = save_tables(spark, folder, _peer_tables(prices.clean_peer_prices(t.price_quotes, t.state_aliases)))
    return saved["groundnut"].unionByName(saved["mustard"])


def _peer_tables(peers: DataFrame) -> dict:
    peers = cut_lineage(peers)
    return {c: lambda c=c: peers.where(F.col("commodity") == c) for c in prices.PEER_COMMODITIES}


def collapse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return prices.collapse_duplicate_keys(t.price_quotes, t.state_aliases)


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return prices.price_gaps(t.price_quotes, t.state_aliases)


def regularize_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return prices.regularize_monthly(prices.collapse_duplicate_keys(t.price_quotes, t.state_aliases))


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each state's markets with an observed soybean price, per month, before imputation."""
    t = Tables(spark, folder)
    return prices.price_coverage(t.price_quotes, t.state_aliases)


def state_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return prices.state_price_index(clean_target_prices(spark, folder))


def clean_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned market arrivals, saved and read back."""
    t = Tables(spark, folder)
    return save_table(arrivals.clean_arrivals(t.arrival_quotes, t.state_aliases), folder, "arrivals")


def arrival_state_shares(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.arrival_state_shares(clean_arrivals(spark, folder))


def rain_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.rain_month_rows(t.report_rows, t.report_manifest)


def rain_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.rain_header_columns(t.report_rows, t.report_manifest)


def build_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return save_table(reports.build_rainfall(t.report_rows, t.report_manifest, t.region_bridge), folder, "rainfall")


def unmapped_subdivisions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.unmapped_subdivisions(t.report_rows, t.report_manifest, t.region_bridge)


def build_exports(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return save_table(reports.build_exports(t.report_rows, t.report_manifest), folder, "exports")


def export_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return save_table(reports.export_file_rejects(t.report_rows, t.report_manifest), folder, "rejected_export_files")


def build_imports(spark: SparkSession, folder: str) -> DataFrame:
    return national.build_imports(Tables(spark, folder).import_sheet)


def build_support_prices(spark: SparkSession, folder: str) -> DataFrame:
    return national.build_support_prices(Tables(spark, folder).ordered("support_schedule"))


def build_crop_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return national.build_crop_stats(t.crop_stats, t.state_aliases)


def crop_stats_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return national.crop_stats_monthly(build_crop_stats(spark, folder))


def below_support_share(spark: SparkSession, folder: str) -> DataFrame:
    return national.below_support_share(clean_target_prices(spark, folder), build_support_prices(spark, folder))


def page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_inventory(Tables(spark, folder).report_pages)


def parse_price_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.parse_price_pages(Tables(spark, folder).report_pages)


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return save_table(pages.page_rejects(Tables(spark, folder).report_pages), folder, "rejected_pages")


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.missing_pages(Tables(spark, folder).report_pages)


def publish_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all sources, save their nine tables in the place of an earlier run's, and report what each holds."""
    t = Tables(spark, folder)
    peers = _peer_tables(prices.clean_peer_prices(t.price_quotes, t.state_aliases))
    saved = save_tables(spark, folder, {
        "soybean": lambda: prices.clean_target_prices(t.price_quotes, t.state_aliases), **peers,
        "arrivals": lambda: arrivals.clean_arrivals(t.arrival_quotes, t.state_aliases),
        "rainfall": lambda: reports.build_rainfall(t.report_rows, t.report_manifest, t.region_bridge),
        "exports": lambda: reports.build_exports(t.report_rows, t.report_manifest),
        "imports": lambda: national.build_imports(t.import_sheet),
        "support_prices": lambda: national.build_support_prices(t.ordered("support_schedule")),
        "crop_stats": lambda: national.build_crop_stats(t.crop_stats, t.state_aliases)})
    found = None
    for name, df in saved.items():
        month = F.make_date("year", F.lit(1), F.lit(1)) if name == "crop_stats" else F.col("month")
        row = df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.count_distinct(month).alias("n_months"),
                     F.min(month).alias("first_month"), F.max(month).alias("last_month"))
        found = row if found is None else found.unionByName(row)
    return found


def current_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Current price of every crop, market and month, from ``price_quotes`` read as a stream.

    Within one application a further call takes in only files that are new since the last one.
    """
    table = spark.read.parquet(table_path(folder, "price_quotes"))
    name = "price_quotes.parquet"
    single = any(f.rstrip("/").endswith(name) for f in table.inputFiles())
    root = f"{work_dir(spark)}/current-quotes-{spark.sparkContext.applicationId}-{crc32(folder.encode()):08x}"
    return follow_quotes(spark, folder if single else table_path(folder, "price_quotes"), table.schema, f"{root}/prices",
                         f"{root}/rejects", f"{root}/progress", name if single else "*")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price that a market's month has had and when it was in force, saved and read back."""
    return save_table(quotes.price_history(Tables(spark, folder).price_quotes), folder, "price_history")


def reconcile_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Market prices with gaps filled from later reports, saved and read back."""
    return save_table(quotes.reconcile_prices(Tables(spark, folder).price_quotes), folder, "reconciled_prices")


def fill_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Error of three ways of filling missing prices, measured on known ones."""
    return quotes.fill_accuracy(cut_lineage(quotes.current_prices(Tables(spark, folder).price_quotes)))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index of every market's price by calendar month, computed once and kept."""
    return cut_lineage(quotes.seasonal_profile(quotes.reconcile_prices(Tables(spark, folder).price_quotes)))


def repair_crop_units(spark: SparkSession, folder: str) -> DataFrame:
    """Annual crop figures with values recorded in too large a unit brought back to scale."""
    return national.repair_crop_units(build_crop_stats(spark, folder))


def market_links(spark: SparkSession, folder: str) -> DataFrame:
    """The markets of its own state that each market's soybean price moves most like."""
    t = Tables(spark, folder)
    states = prices.clean_target_prices(t.price_quotes, t.state_aliases).groupBy("market").agg(F.max("state").alias("state"))
    current = quotes.current_prices(t.price_quotes.where(F.col("commodity") == prices.TARGET_COMMODITY))
    return links.market_links(current, cut_lineage(states))


def driver_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """How many months each driver runs ahead of every market's price."""
    return drivers.lead_times(build_panel(spark, folder))


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full feature table, saved with a list of the markets that it leaves out."""
    table, dropped = features.candidate_table(build_panel(spark, folder))
    saved = save_tables(spark, folder, {"candidate_features": lambda: table, "markets_without_features": lambda: dropped})
    return saved["candidate_features"]


def market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, markets, months, expected rows, completeness and leftover nulls of each cleaned crop table."""
    t = Tables(spark, folder)
    soy = prices.clean_target_prices(t.price_quotes, t.state_aliases)
    peers = prices.clean_peer_prices(t.price_quotes, t.state_aliases)
    arr = arrivals.clean_arrivals(t.arrival_quotes, t.state_aliases)
    named = [("soybean", soy)] + [(c, peers.where(F.col("commodity") == c)) for c in prices.PEER_COMMODITIES] \
        + [("arrivals", arr)]
    parts = []
    for name, df in named:
        measures = [c for c in df.columns if c not in ("market", "month", "state", "commodity")]
        nulls = sum((F.col(c).isNull().cast("long") for c in measures), F.lit(0).cast("long"))
        keyed = df.groupBy("market", "month").agg(F.count(F.lit(1)).alias("_k"), F.sum(nulls).alias("_nulls"))
        parts.append(keyed.agg(
            F.lit(name).alias("name"), F.sum("_k").alias("n_rows"),
            F.count_distinct("market").alias("n_markets"), F.count_distinct("month").alias("n_months"),
            F.max("_k").alias("_maxk"), F.sum("_nulls").alias("null_cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    expected = F.col("n_markets") * F.col("n_months")
    return out.select("name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_markets",
                      "n_months", expected.alias("expected"),
                      ((F.coalesce("n_rows", F.lit(0)) == expected) & (F.coalesce("_maxk", F.lit(1)) <= 1))
                      .alias("complete"),
                      F.coalesce("null_cells", F.lit(0)).cast("bigint").alias("null_cells"))


def market_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every market with any kept price or arrival row x every month, flagging which sources have data."""
    t = Tables(spark, folder)
    q = prices.kept_quotes(t.price_quotes, t.state_aliases).select("market", "month", F.col("commodity").alias("src"))
    a = arrivals.kept_arrivals(t.arrival_quotes, t.state_aliases).select("market", "month",
                                                                          F.lit("arrivals").alias("src"))
    tags = q.unionByName(a).groupBy("market", "month").agg(
        *[F.max((F.col("src") == s).cast("int")).alias(f"has_{s}") for s in
          ["soybean", "groundnut", "mustard", "arrivals"]])
    flags = [f"has_{s}" for s in ["soybean", "groundnut", "mustard", "arrivals"]]
    grid = densify(tags, ["market"], flags)
    return grid.select("market", "month", *[F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in flags])


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.build_panel(spark, folder)


def validate_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panel.validate_panel(spark, folder)


def write_panel_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return panel.write_panel_by_state(spark, folder)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(build_panel(spark, folder)).select("market", "month", *features.CALENDAR_COLUMNS)


def panel_lags(spark: SparkSession, folder: str) -> DataFrame:
    return features.add_lags(build_panel(spark, folder)).select("market", "month", *features.lag_names())


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return features.price_changes(build_panel(spark, folder)).select("market", "month", "change_mom", "change_yoy")


def feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Panel plus calendar, lag and change features with gaps filled, as a written stage table."""
    return panel.stage_table(spark, folder, "features",
                             lambda: features.feature_frame(build_panel(spark, folder)))


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    f = feature_frame(spark, folder)
    return f.select("market", "month", "price", "change_mom", "change_yoy", "arrivals", "rain_actual",
                    "price_lag1", "price_lag12")


def modelling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled, imputed feature rows every model job starts from, as a written stage table."""
    def build():
        f = feature_frame(spark, folder)
        return features.impute_key_mean(f, features.numeric_columns(f))
    return panel.stage_table(spark, folder, "modelling-rows", build)


def impute_market_mean(spark: SparkSession, folder: str) -> DataFrame:
    return features.imputation_report(feature_frame(spark, folder), modelling_rows(spark, folder))


def derived_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return features.derived_ratios(build_panel(spark, folder)).select(
        "market", "month", "import_export_ratio", "rain_x_yield", "arrivals_x_exports", "log_price")


def state_dummies(spark: SparkSession, folder: str) -> DataFrame:
    return features.state_dummies(build_panel(spark, folder))


def vif_scores(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return collinearity.vif_scores(rows, features.feature_names(rows))


def vif_prune(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return collinearity.vif_prune(rows, features.feature_names(rows))


def top_vif_features(spark: SparkSession, folder: str) -> DataFrame:
    return collinearity.top_vif(vif_scores(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return features.standardize(rows, features.feature_names(rows))


def standardize_by_market(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return features.standardize_by_key(rows, ["price"] + features.feature_names(rows))


def minmax_by_market(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return features.minmax_by_key(rows, features.feature_names(rows))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return features.time_split(modelling_rows(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    return features.expanding_folds(modelling_rows(spark, folder))


def future_frame(spark: SparkSession, folder: str) -> DataFrame:
    return features.future_frame(modelling_rows(spark, folder)).select(
        "market", "future_month", "source_month", "price_lag1", "rain_actual")


# Feature selection and model jobs ---------------------------------------------------------

SELECTION_CUTOFF = dt.date(2023, 1, 1)
_MEMO: dict = {}


def _memo(spark: SparkSession, folder: str, name: str, build):
    key = (spark.sparkContext.applicationId, folder, folder_version(spark, folder), name)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def candidate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling rows with the ratio and interaction features, which selection may choose too."""
    return features.derived_ratios(modelling_rows(spark, folder))


def pruned_features(spark: SparkSession, folder: str) -> list[str]:
    """Candidate features left after VIF pruning (threshold 5, at most 15 drops)."""
    def build():
        rows = candidate_rows(spark, folder)
        names = [n for n in features.feature_names(rows) if n != "log_price"]
        g = collinearity.gram_matrix(rows, names)
        return [f for f, dropped, _, _ in collinearity.prune_order(g, names) if not dropped]
    return _memo(spark, folder, "pruned", build)


def _importances(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        rows = candidate_rows(spark, folder)
        train = rows.where(F.col("month") < F.lit(SELECTION_CUTOFF))
        return forest.forest_importance(train, pruned_features(spark, folder), "log_price").cache()
    return _memo(spark, folder, "importances", build)


def selected_features(spark: SparkSession, folder: str) -> list[str]:
    """The forest-selected features every model job uses, in name order."""
    return _memo(spark, folder, "selected", lambda: [
        r["feature"] for r in forest.select_features(_importances(spark, folder)).collect()])


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importance of each VIF-pruned feature in one forest on training rows, log target."""
    return _importances(spark, folder)


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return forest.select_features(_importances(spark, folder))


def forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the forest on the selected scaled features; holdout RMSE and MAPE in log-price space."""
    rows = candidate_rows(spark, folder)
    sel = selected_features(spark, folder)
    scaled = forecasting.scale_wide(rows, sel, SELECTION_CUTOFF)
    train = scaled.where(F.col("month") < F.lit(SELECTION_CUTOFF))
    test = scaled.where(F.col("month") >= F.lit(SELECTION_CUTOFF))
    return forest.forest_holdout(train, test, sel, "log_price")


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full feature job: writes full, pruned, selected and scaled tables; returns the scaled one.

    The scaled table has market, month, price and ``<feature>_scaled`` for every
    selected feature in name order, z-scored with the training rows' statistics.
    """
    rows = candidate_rows(spark, folder)
    pruned = pruned_features(spark, folder)
    sel = selected_features(spark, folder)
    scaled = forecasting.scale_wide(rows, sel, SELECTION_CUTOFF).select(
        "market", "month", "price", *[F.col(c).alias(f"{c}_scaled") for c in sel])
    root = run_folder(spark, "features")
    features.derived_ratios(feature_frame(spark, folder)).write.parquet(f"{root}/full")
    rows.select("market", "month", "price", *pruned).write.parquet(f"{root}/pruned")
    rows.select("market", "month", "price", *sel).write.parquet(f"{root}/selected")
    scaled.write.parquet(f"{root}/scaled")
    return spark.read.parquet(f"{root}/scaled")


def attach_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Blend weights and model settings of every market with a soybean price series."""
    t = Tables(spark, folder)
    markets = prices.kept_quotes(t.price_quotes, t.state_aliases, [prices.TARGET_COMMODITY])
    return forecasting.attach_model_params(markets, t.model_settings)


def _eligible_rows(spark: SparkSession, folder: str, cutoff: dt.date = forecasting.HOLDOUT_CUTOFF) -> DataFrame:
    rows = candidate_rows(spark, folder)
    ok = features.time_split(rows, cutoff).where("eligible").select("market")
    return rows.join(ok, ["market"], "left_semi")


def forecast_arima_010(spark: SparkSession, folder: str) -> DataFrame:
    rows = modelling_rows(spark, folder)
    return forecasting.random_walk_holdout(rows, features.time_split(rows))


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.forecast_metrics(forecast_arima_010(spark, folder))


def blend_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Blend with stand-in members (price lags 1, 12, 3 and 6) on the test months."""
    rows = modelling_rows(spark, folder).where(F.col("month") >= F.lit(forecasting.HOLDOUT_CUTOFF))
    members = rows.select("market", "month", F.col("price_lag1").alias("arimax"),
                          F.col("price_lag12").alias("boosted"), F.col("price_lag3").alias("mlp"),
                          F.col("price_lag6").alias("huber"))
    return forecasting.blend(members, attach_model_params(spark, folder)).select("market", "month", "ensemble")


def _test_scaled(spark: SparkSession, folder: str) -> DataFrame:
    return standardize_features(spark, folder).where(F.col("month") >= F.lit(forecasting.HOLDOUT_CUTOFF))


def apply_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.apply_scenarios_long(_test_scaled(spark, folder), forecasting.scenario_table(spark))


def override_scenario(spark: SparkSession, folder: str, scenario: str = "rain_up",
                      overrides: dict | None = None) -> DataFrame:
    overrides = {"rain_actual": 10, "exports": 0} if overrides is None else overrides
    table = forecasting.scenario_table(spark, [scenario], overrides)
    return forecasting.apply_scenarios_long(_test_scaled(spark, folder), table)


def random_walk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.random_walk_backtest(modelling_rows(spark, folder))


def _holdout_predictions(spark: SparkSession, folder: str, scenarios, options: dict,
                         future: bool = False, cutoff: dt.date = forecasting.HOLDOUT_CUTOFF) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = _eligible_rows(spark, folder)
    sel = selected_features(spark, folder)
    mf = forecasting.model_frame(rows, sel, cutoff)
    fut = None
    if future:
        fut = features.future_frame(mf).withColumnRenamed("future_month", "month").drop("source_month")
    frame = forecasting.holdout_frame(mf, sel, cutoff, scenarios, fut)
    params = forecasting.attach_model_params(rows, Tables(spark, folder).model_settings)
    preds = forecasting.run_models(frame, params, options)
    actuals = rows.where(F.col("month") >= F.lit(forecasting.HOLDOUT_CUTOFF)).select(
        "market", "month", F.col("price").alias("actual"))
    return preds, params, actuals


def _single_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    preds, _, actuals = _holdout_predictions(spark, folder, [("baseline", {})], {"models": [model]})
    p = preds.where(F.col("model") == model).select("market", "month", "prediction")
    j = actuals.join(p, ["market", "month"], "inner")
    return j.select("market", "month", "actual", "prediction", (F.col("prediction") - F.col("actual")).alias("error"))


def forecast_arimax(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(spark, folder, "arimax")


def forecast_boosted(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(spark, folder, "boosted")


def forecast_mlp(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(spark, folder, "mlp")


def forecast_huber(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(spark, folder, "huber")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout metrics per market for each model and the blended ensemble (2024 scored)."""
    preds, params, actuals = _holdout_predictions(spark, folder, [("baseline", {})], {"mlp_tol": 1e-5})
    wide = forecasting.blend(forecasting.widen(preds), params)
    m = forecasting.evaluate_models(wide, actuals)
    return m.select("market", "model", "n", "rmse", "mae", "mape", "r2")


def scenario_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Fit once per market; metrics per model and scenario against the same 2024 actuals."""
    preds, params, actuals = _holdout_predictions(spark, folder, forecasting.scenario_table(spark), {})
    wide = forecasting.blend(forecasting.widen(preds), params)
    m = forecasting.evaluate_models(wide, actuals, by=("market", "scenario"))
    return m.select("market", "model", "scenario", "n", "rmse", "mae", "mape", "r2")


def forecast_ahead(spark: SparkSession, folder: str, scenario: str = "baseline",
                   overrides: dict | None = None, refit: bool = True) -> DataFrame:
    """Twelve-month-ahead ensemble forecast per market under a scenario, with its holdout metrics.

    The forecast is fitted on every known month; without ``refit`` it keeps to the months
    before the holdout.  The metrics always come from a fit on the months before 2024.
    """
    cutoff = dt.date(SPAN_END.year + 1, 1, 1) if refit else forecasting.HOLDOUT_CUTOFF
    table = forecasting.scenario_table(spark, [scenario], overrides)
    preds, params, actuals = _holdout_predictions(spark, folder, table, {}, future=True, cutoff=cutoff)
    wide = forecasting.blend(forecasting.widen(preds), params)
    hold, _, act = _holdout_predictions(spark, folder, [("baseline", {})], {})
    hw = forecasting.blend(forecasting.widen(hold), params)
    hm = forecasting.forecast_metrics(hw.join(act, ["market", "month"]).withColumnRenamed("ensemble", "prediction"))
    return wide.select("market", "scenario", "month", F.col("ensemble").alias("prediction"),
                       *[F.col(m).alias(f"{m}_prediction") for m in forecasting.MODELS]).join(
        hm.select("market", F.col("rmse").alias("holdout_rmse"), F.col("mape").alias("holdout_mape"),
                  F.col("r2").alias("holdout_r2")), ["market"], "left")


def backtest(spark: SparkSession, folder: str, min_train: int = 48, horizon: int = 1) -> DataFrame:
    """Walk-forward backtest: refit at every origin, blend, and pool ensemble metrics per market."""
    rows = candidate_rows(spark, folder)
    sel = selected_features(spark, folder)
    mf = forecasting.model_frame(rows, sel, forecasting.HOLDOUT_CUTOFF)
    frame = mf.withColumn("scenario", F.lit("baseline"))
    params = forecasting.attach_model_params(rows, Tables(spark, folder).model_settings)
    preds = forecasting.run_models(frame, params, {"minmax_x": True, "arima_exog": False}, (min_train, horizon))
    wide = forecasting.blend(forecasting.widen(preds), params)
    actuals = rows.select("market", "month", F.col("price").alias("actual"))
    e = wide.join(actuals, ["market", "month"]).withColumnRenamed("ensemble", "prediction")
    m = forecasting.forecast_metrics(e)
    n = rows.groupBy("market").agg((F.count(F.lit(1)) - horizon - min_train + 1).alias("n_folds")).where("n_folds > 0")
    return n.join(m, ["market"], "inner").select("market", "n_folds", "rmse", "mae", "mape", "r2")


def _panel_params(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.attach_model_params(build_panel(spark, folder), Tables(spark, folder).model_settings)


def causal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """One-month-ahead forecasts of 2024 by models that know only earlier months, as a written table."""
    return panel.stage_table(spark, folder, "causal-backtest", lambda: outlook.causal_backtest(
        build_panel(spark, folder), _panel_params(spark, folder))).select("market", "month", "actual", *forecasting.MODELS, "ensemble")


def tune_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Blend weights learnt from the causal backtest, saved as model settings (``tuned_blend_weights``) too."""
    params = _panel_params(spark, folder)
    tuned = cut_lineage(outlook.tune_blend_weights(causal_backtest(spark, folder), params))
    weights = [f"w_{m}" for m in forecasting.MODELS]
    save_table(forecasting.as_settings(params.drop(*weights).join(tuned.select("market", *weights), "market")), folder, "tuned_blend_weights")
    return tuned


def tune_arima_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward error of ARIMA orders per market; the chosen ones are saved as model settings (``tuned_arima_orders``)."""
    t = Tables(spark, folder)
    series = prices.clean_target_prices(t.price_quotes, t.state_aliases)
    judged = cut_lineage(outlook.tune_arima_orders(series))
    chosen = forecasting.attach_model_params(judged, t.model_settings).drop("p", "d", "q").join(
        judged.where("chosen").select("market", "p", "d", "q"), "market")
    save_table(forecasting.as_settings(chosen), folder, "tuned_arima_orders")
    return judged


def forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of 2024, as a rehearsal, and of 2025, with a band that held in the rehearsal; saved and read back."""
    rows = candidate_rows(spark, folder)
    params = forecasting.attach_model_params(rows, Tables(spark, folder).model_settings)
    forecasts = cut_lineage(outlook.forecast_from_origins(rows, selected_features(spark, folder), params))
    banded = outlook.with_band(forecasts).select("market", "month", "origin", "actual", "forecast", "low", "high")
    return save_table(banded, folder, "forecast_next_year")


def state_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of 2024 and 2025 per state with a band, from forecasts of all its markets; saved and read back.

    After gap filling only a column without any value in a market is still null there.  It becomes constant
    and so has no part in that market's models.
    """
    rows = features.derived_ratios(feature_frame(spark, folder))
    forecasts = cut_lineage(outlook.forecast_from_origins(rows, selected_features(spark, folder), _panel_params(spark, folder)))
    return save_table(outlook.state_outlook(forecasts, build_panel(spark, folder), clean_arrivals(spark, folder)), folder, "state_outlook")


def pooled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of 2024 for every market by one model of them all, saved and read back."""
    return save_table(pooled.pooled_forecast(build_panel(spark, folder)), folder, "pooled_forecast")


def mlp_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """How long each market's network learns before held-back months gain no more, and its error on 2024."""
    rows = _eligible_rows(spark, folder)
    params = forecasting.attach_model_params(rows, Tables(spark, folder).model_settings)
    return outlook.early_stopped_networks(rows, selected_features(spark, folder), params)


# Reference SQL (DuckDB) for the jobs defined in this module, used by the tests.

def _reference_sql() -> dict[str, str]:
    from agripanel.plans.arrivals import CLEAN_ARRIVALS_SQL, _ARRIVALS_BASE_SQL
    from agripanel.plans.prices import CLEAN_PEER_PRICES_SQL, CLEAN_TARGET_PRICES_SQL
    from agripanel.plans.sql_text import CANON_CTE, PRELUDE, SPAN_CTE, canonical, canonical_joins, clean_label

    def profile(name, src, measures):
        nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in measures)
        return f"""SELECT '{name}' AS name, sum(k) AS n_rows, count(DISTINCT market) AS n_markets,
  count(DISTINCT month) AS n_months, count(DISTINCT market) * count(DISTINCT month) AS expected,
  sum(k) = count(DISTINCT market) * count(DISTINCT month) AND max(k) <= 1 AS complete, sum(nl) AS null_cells
FROM (SELECT market, month, count(*) AS k, sum({nulls}) AS nl FROM {src} GROUP BY ALL)"""

    price_measures = ["price", "prev_month_price", "prev_year_price", "change_mom", "change_yoy"]
    return {
        "canonical_states": f"""WITH {CANON_CTE},
raw AS (SELECT state AS raw_state FROM price_quotes UNION ALL SELECT state FROM arrival_quotes
        UNION ALL SELECT state FROM crop_stats),
c AS (SELECT raw_state, count(*) AS n_rows, {clean_label('raw_state')} AS cleaned
      FROM raw WHERE raw_state IS NOT NULL GROUP BY raw_state)
SELECT raw_state, cleaned, {canonical('c.cleaned')} AS canonical, lower(cleaned) = 'average' AS is_footer, n_rows
FROM c {canonical_joins('c.cleaned')}""",
        "market_profile": f"""WITH soy AS ({CLEAN_TARGET_PRICES_SQL}),
peer AS ({CLEAN_PEER_PRICES_SQL}),
arr AS ({CLEAN_ARRIVALS_SQL}),
gn AS (SELECT * FROM peer WHERE commodity = 'groundnut'),
ms AS (SELECT * FROM peer WHERE commodity = 'mustard')
{profile('soybean', 'soy', price_measures)}
UNION ALL {profile('groundnut', 'gn', price_measures)}
UNION ALL {profile('mustard', 'ms', price_measures)}
UNION ALL {profile('arrivals', 'arr', ['arrivals', 'prev_arrivals', 'arrivals_yoy', 'arrivals_share'])}""",
        "market_month_grid": f"""WITH pk AS ({PRELUDE}
SELECT market, month, commodity AS src FROM kept),
ak AS ({_ARRIVALS_BASE_SQL}
SELECT market, month, 'arrivals' AS src FROM kept),
{SPAN_CTE},
tags AS (SELECT * FROM pk UNION ALL SELECT * FROM ak),
f AS (SELECT market, month, bool_or(src = 'soybean') AS s, bool_or(src = 'groundnut') AS g,
        bool_or(src = 'mustard') AS m, bool_or(src = 'arrivals') AS a FROM tags GROUP BY ALL)
SELECT mk.market, span.month, coalesce(f.s, false) AS has_soybean, coalesce(f.g, false) AS has_groundnut,
  coalesce(f.m, false) AS has_mustard, coalesce(f.a, false) AS has_arrivals
FROM (SELECT DISTINCT market FROM tags) mk CROSS JOIN span LEFT JOIN f USING (market, month)""",
    }


REFERENCE_SQL = _reference_sql()
CANONICAL_STATES_SQL = REFERENCE_SQL["canonical_states"]
MARKET_PROFILE_SQL = REFERENCE_SQL["market_profile"]
MARKET_MONTH_GRID_SQL = REFERENCE_SQL["market_month_grid"]
