"""Forecasting jobs: model settings, holdout and walk-forward evaluation, scenarios, forecasts.

Each job is one Spark plan.  Spark tags rows as training or scoring rows,
expands folds and scenarios, joins each market's settings, and shuffles every
(market, fold) series to a task that fits the four models on it
(:mod:`agripanel.operators.models`).  Blending, alignment with actuals and the
metrics are native aggregations over the long prediction table.  Series are
spread with an explicit repartition by (market, fold), so adaptive execution
cannot merge many CPU-heavy groups into a few tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.operators.models import MODELS, PREDICTION_SCHEMA, fit_partition
from agripanel.plans.features import expand_folds

KEY, MONTH = "market", "month"
HOLDOUT_CUTOFF = dt.date(2024, 1, 1)

# Settings for markets the settings table does not list.
DEFAULT_SETTINGS = {
    "w_arimax": 0.6, "w_boosted": 0.3, "w_mlp": 0.0, "w_huber": 0.1,
    "p": 2, "d": 1, "q": 2,
    "trees": 150, "boosted_learning_rate": 0.05, "depth": 3, "boosted_l2": 2.0,
    "mlp_layers": [5, 5], "mlp_learning_rate": 0.0002, "mlp_l2": 0.15, "mlp_max_iter": 1000,
    "huber_epsilon": 2.0, "huber_l2": 0.00005, "huber_max_iter": 500,
}
SETTING_FIELDS = {
    "w_arimax": "weights.arimax", "w_boosted": "weights.boosted", "w_mlp": "weights.mlp", "w_huber": "weights.huber",
    "p": "arima.p", "d": "arima.d", "q": "arima.q",
    "trees": "boosted.trees", "boosted_learning_rate": "boosted.learning_rate", "depth": "boosted.depth",
    "boosted_l2": "boosted.l2",
    "mlp_layers": "mlp.layers", "mlp_learning_rate": "mlp.learning_rate", "mlp_l2": "mlp.l2",
    "mlp_max_iter": "mlp.max_iter",
    "huber_epsilon": "huber.epsilon", "huber_l2": "huber.l2", "huber_max_iter": "huber.max_iter",
}
SETTING_TYPES = {"p": "int", "d": "int", "q": "int", "trees": "int", "depth": "int", "mlp_max_iter": "int",
                 "huber_max_iter": "int", "mlp_layers": "array<int>"}

# What-if presets: feature multipliers applied to the scaled scoring rows.
SCENARIOS = {
    "baseline": {},
    "rain_up": {"rain_actual": 1.5, "rain_actual_lag1": 1.5},
    "rain_down": {"rain_actual": 0.8, "rain_actual_lag1": 0.8},
    "exports_up": {"exports": 1.2},
}
ARIMA_REGRESSORS = ["rain_actual", "rain_actual_lag1"]
# Tasks among which a market's walk-forward folds are dealt.
FOLD_PARTS = 4


def attach_model_params(markets: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per market with its blend weights and model settings; unlisted markets get defaults.

    A listed market keeps its own values, nulls included (a null Huber iteration
    count stays null).
    """
    s = settings.select(F.col("market").alias("_m"), F.lit(True).alias("listed"),
                        *[F.col(path).alias(name) for name, path in SETTING_FIELDS.items()])
    j = markets.select(KEY).distinct().join(s, F.col(KEY) == F.col("_m"), "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    cols = []
    for name in SETTING_FIELDS:
        default = DEFAULT_SETTINGS[name]
        lit = F.array(*[F.lit(v) for v in default]) if isinstance(default, list) else F.lit(default)
        typ = SETTING_TYPES.get(name, "double")
        cols.append(F.when(listed, F.col(name).cast(typ)).otherwise(lit.cast(typ)).alias(name))
    return j.select(KEY, listed.alias("listed"), *cols)


def as_settings(params: DataFrame) -> DataFrame:
    """The rows of ``attach_model_params`` in the form of the settings table that it reads."""
    groups: dict[str, list] = {}
    for name, path in SETTING_FIELDS.items():
        group, field = path.split(".")
        groups.setdefault(group, []).append(F.col(name).alias(field))
    return params.select(KEY, *[F.struct(*fields).alias(group) for group, fields in groups.items()])


def forecast_metrics(df: DataFrame, by=(KEY,), actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, MAPE (percent, over non-zero actuals) and R^2 per group, from rows with both values.

    R^2 = 1 - SSE / SST with SST around the group's mean actual (null when SST is 0);
    a group with no usable row gets null metrics.
    """
    ok = F.col(actual).isNotNull() & F.col(prediction).isNotNull()
    a = F.when(ok, F.col(actual))
    e = F.when(ok, F.col(prediction) - F.col(actual))
    g = df.groupBy(*by).agg(
        F.count(e).alias("n"),
        F.sum(e * e).alias("_sse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(a != 0, F.abs(e / a))).alias("_ape"),
        F.var_pop(a).alias("_var"), F.avg(e * e).alias("_mse"))
    sst = F.col("_var") * F.col("n")
    return g.select(*by, "n", F.sqrt("_mse").alias("rmse"), "mae", (F.lit(100.0) * F.col("_ape")).alias("mape"),
                    F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"))


def blend(wide: DataFrame, weights: DataFrame, members=MODELS, out: str = "ensemble") -> DataFrame:
    """Weighted sum of the member forecasts with each market's fixed weights; null if any member is null."""
    j = wide.join(weights.select(KEY, *[f"w_{m}" for m in members]), [KEY], "left")
    total = None
    for m in members:
        term = F.col(f"w_{m}") * F.col(m)
        total = term if total is None else total + term
    any_null = F.lit(False)
    for m in members:
        any_null = any_null | F.col(m).isNull()
    return j.withColumn(out, F.when(~any_null, total)).drop(*[f"w_{m}" for m in members])


def scenario_table(spark, names=None, overrides: dict | None = None) -> list[tuple[str, dict]]:
    """Preset scenarios (optionally only ``names``) with percent overrides applied.

    A non-zero percent p sets that feature's multiplier to 1 + p / 100, replacing
    the preset's; a zero leaves the preset alone.
    """
    names = names or list(SCENARIOS)
    out = []
    for n in names:
        mult = dict(SCENARIOS[n])
        for f, pct in (overrides or {}).items():
            if pct:
                mult[f] = 1.0 + pct / 100.0
        out.append((n, mult))
    return out


def _scenario_array(scenarios: list[tuple[str, dict]]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("scenario"),
                              (F.create_map(*[x for k, v in m.items() for x in (F.lit(k), F.lit(float(v)))])
                               if m else F.create_map().cast("map<string,double>")).alias("mult"))
                     for n, m in scenarios])


def apply_scenarios_long(scaled: DataFrame, scenarios: list[tuple[str, dict]]) -> DataFrame:
    """One copy of each long (market, month, feature) row per scenario, named features multiplied."""
    e = scaled.select("*", F.explode(_scenario_array(scenarios)).alias("_s"))
    factor = F.coalesce(F.try_element_at(F.col("_s.mult"), F.col("feature")), F.lit(1.0))
    return e.select(F.col("_s.scenario").alias("scenario"), KEY, MONTH, "feature",
                    (F.col("value_scaled") * factor).alias("value"))


def scale_wide(rows: DataFrame, cols: list[str], cutoff: dt.date) -> DataFrame:
    """Z-score columns in place with the training rows' global mean and population deviation."""
    train = F.col(MONTH) < F.lit(cutoff)
    stats = rows.agg(*[F.avg(F.when(train, F.col(c))).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.when(train, F.col(c))).alias(f"s_{c}") for c in cols]).first()
    exprs = {}
    for c in cols:
        m = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
        s = stats[f"s_{c}"] or 1.0
        exprs[c] = (F.coalesce(F.col(c), F.lit(0.0)) - F.lit(m)) / F.lit(s)
    return rows.withColumns(exprs)


def random_walk_holdout(rows: DataFrame, eligible: DataFrame, cutoff: dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """ARIMA(0,1,0) holdout forecast: every test month of a market predicts its last training price."""
    r = rows.join(eligible.where("eligible").select(KEY), [KEY], "left_semi")
    last = r.where(F.col(MONTH) < F.lit(cutoff)).groupBy(KEY).agg(F.max_by("price", MONTH).alias("prediction"))
    test = r.where(F.col(MONTH) >= F.lit(cutoff)).select(KEY, MONTH, F.col("price").alias("actual"))
    out = test.join(last, [KEY], "left")
    return out.select(KEY, MONTH, "actual", "prediction", (F.col("prediction") - F.col("actual")).alias("error"))


def random_walk_backtest(rows: DataFrame, min_train: int = 48, horizon: int = 1) -> DataFrame:
    """Walk-forward random walk: each fold's test months predict the fold's last training price.

    A market's prices are gathered as one array of at most one value per month of
    the span, so each fold's origin price is an array lookup inside the market's
    partition.
    """
    w = Window.partitionBy(KEY).orderBy(MONTH)
    r = rows.select(KEY, MONTH, "price", F.row_number().over(w).alias("_r"))
    prices_ = r.groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("_r", "price"))).alias("_p"),
                                 F.count(F.lit(1)).alias("_n"))
    j = r.join(prices_, [KEY])
    lo = F.greatest(F.col("_r") - horizon, F.lit(min_train))
    hi = F.least(F.col("_r") - 1, F.col("_n") - horizon)
    t = j.where(lo <= hi).select(KEY, MONTH, F.col("price").alias("actual"), "_p",
                                 F.explode(F.sequence(lo, hi)).alias("fold"))
    t = t.withColumn("prediction", F.element_at("_p", F.col("fold").cast("int"))["price"])
    m = forecast_metrics(t, (KEY,))
    folds = t.groupBy(KEY).agg(F.count_distinct("fold").alias("n_folds"))
    return folds.join(m, [KEY]).select(KEY, "n_folds", "rmse", "mae", "mape", "r2")


def model_frame(rows: DataFrame, features: list[str], cutoff: dt.date) -> DataFrame:
    """Rows with the scaled feature vector ``x`` and the scaled ARIMA regressors ``exog``."""
    cols = sorted(set(features) | set(c for c in ARIMA_REGRESSORS if c in rows.columns))
    s = scale_wide(rows, cols, cutoff)
    exog = [c for c in ARIMA_REGRESSORS if c in rows.columns]
    return s.select(KEY, MONTH, "price", *cols,
                    F.array(*[F.col(c) for c in features]).alias("x"),
                    F.array(*[F.col(c) for c in exog]).alias("exog"))


def _with_scenarios(score: DataFrame, features: list[str], scenarios) -> DataFrame:
    """Scoring rows once per scenario, scaled features multiplied by the scenario's factors."""
    e = score.select("*", F.explode(_scenario_array(scenarios)).alias("_s"))
    def f(c):
        return F.col(c) * F.coalesce(F.try_element_at(F.col("_s.mult"), F.lit(c)), F.lit(1.0))
    exog = [c for c in ARIMA_REGRESSORS if c in score.columns]
    return e.withColumns({
        "scenario": F.col("_s.scenario"),
        "x": F.array(*[f(c) for c in features]),
        "exog": F.array(*[f(c) for c in exog]),
    }).drop("_s")


def run_models(frame: DataFrame, params: DataFrame, options: dict,
               walk_forward: tuple[int, int] | None = None) -> DataFrame:
    """Fit every (market, fold) series and score its rows; long predictions per model.

    ``frame`` has market, fold, role ('train' or 'score'), scenario, month, price,
    x and exog.  With ``walk_forward`` (least training rows, horizon) it has neither fold nor
    role: each series is sent to a few tasks, which cut their share of its folds.

    Series are hash-partitioned on (market, fold) and sorted within each
    partition, so a task reads whole series one after another; it fits them in
    groups of at most ``series_per_fit`` (the networks as one batched fit per
    group), which bounds a task's memory whatever its partition holds.
    """
    spark = frame.sparkSession
    placed = [] if walk_forward else ["fold", "role"]
    j = frame.select(KEY, *placed, "scenario", MONTH, "price", "x", "exog").join(params, [KEY], "inner")
    # Four partitions per task slot: fits cost unequal CPU time, and smaller tasks even out the tail.
    n = max(spark.sparkContext.defaultParallelism * 4, 8)
    if walk_forward:
        # A market's folds are dealt to several tasks, since few markets may have most of the work.
        dealt = j.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(FOLD_PARTS - 1)))).repartition(n, KEY, "_part")
        j = expand_folds(dealt, *walk_forward, key=[KEY, "_part"]).where(F.col("fold") % FOLD_PARTS == F.col("_part")).drop("_part")
    else:
        j = j.repartition(n, KEY, "fold")
    j = j.sortWithinPartitions(KEY, "fold")
    opts = dict(options)
    per_fit = int(opts.pop("series_per_fit", 256))
    return j.mapInPandas(lambda it: fit_partition(it, opts, per_fit), PREDICTION_SCHEMA)


def holdout_frame(mf: DataFrame, features: list[str], cutoff: dt.date, scenarios, future: DataFrame | None = None):
    train = mf.where(F.col(MONTH) < F.lit(cutoff)).select(
        "*", F.lit(0).alias("fold"), F.lit("train").alias("role"), F.lit("baseline").alias("scenario"))
    score_src = future if future is not None else mf.where(F.col(MONTH) >= F.lit(cutoff))
    score = _with_scenarios(score_src, features, scenarios).select(
        "*", F.lit(0).alias("fold"), F.lit("score").alias("role"))
    cols = [KEY, "fold", "role", "scenario", MONTH, "price", "x", "exog"]
    return train.select(*cols).unionByName(score.select(*cols))


def widen(preds: DataFrame) -> DataFrame:
    """One row per market, fold, scenario and month with a column per model."""
    return preds.groupBy(KEY, "fold", "scenario", MONTH).pivot("model", MODELS).agg(F.first("prediction"))


def evaluate_models(wide: DataFrame, actuals: DataFrame, by=(KEY,)) -> DataFrame:
    """Long metrics per model and for the ensemble, against the actual prices."""
    j = wide.join(actuals, [KEY, MONTH], "inner")
    long = j.select(*[c for c in j.columns if c not in MODELS + ["ensemble"]],
                    F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction"))
                                        for m in MODELS + ["ensemble"]])).alias("_mp"))
    long = long.select("*", F.col("_mp.model").alias("model"), F.col("_mp.prediction").alias("prediction")) \
        .drop("_mp")
    return forecast_metrics(long, (*by, "model"))


# Reference SQL (DuckDB) for the exact forecasting jobs, used by the tests.

def _reference_sql() -> dict[str, str]:
    from agripanel.plans.features import MODELLING_ROWS_SQL, REFERENCE_SQL
    from agripanel.plans.prices import CLEAN_TARGET_PRICES_SQL

    base = MODELLING_ROWS_SQL
    metrics = """SELECT {by}, count(e) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  100 * avg(CASE WHEN a <> 0 THEN abs(e / a) END) AS mape,
  CASE WHEN var_pop(a) * count(e) > 0 THEN 1 - sum(e * e) / (var_pop(a) * count(e)) END AS r2
FROM (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN prediction - actual END AS e,
        CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual END AS a FROM {src}) GROUP BY ALL"""
    rw = base + """,
elig AS (SELECT market FROM kept GROUP BY market
         HAVING count(*) FILTER (WHERE month < DATE '2024-01-01') >= 10
            AND count(*) FILTER (WHERE month >= DATE '2024-01-01') >= 1),
last AS (SELECT market, arg_max(price, month) AS prediction FROM kept WHERE month < DATE '2024-01-01' GROUP BY ALL),
rw AS (SELECT k.market, k.month, k.price AS actual, l.prediction, l.prediction - k.price AS error
       FROM kept k JOIN elig USING (market) LEFT JOIN last l USING (market) WHERE k.month >= DATE '2024-01-01')"""
    defaults = DEFAULT_SETTINGS
    params = f"""WITH clean AS ({CLEAN_TARGET_PRICES_SQL})
SELECT c.market, s.market IS NOT NULL AS listed,
  CASE WHEN s.market IS NOT NULL THEN s.weights.arimax ELSE {defaults['w_arimax']} END AS w_arimax,
  CASE WHEN s.market IS NOT NULL THEN s.weights.boosted ELSE {defaults['w_boosted']} END AS w_boosted,
  CASE WHEN s.market IS NOT NULL THEN s.weights.mlp ELSE {defaults['w_mlp']} END AS w_mlp,
  CASE WHEN s.market IS NOT NULL THEN s.weights.huber ELSE {defaults['w_huber']} END AS w_huber,
  CASE WHEN s.market IS NOT NULL THEN s.arima.p ELSE {defaults['p']} END AS p,
  CASE WHEN s.market IS NOT NULL THEN s.arima.d ELSE {defaults['d']} END AS d,
  CASE WHEN s.market IS NOT NULL THEN s.arima.q ELSE {defaults['q']} END AS q,
  CASE WHEN s.market IS NOT NULL THEN s.boosted.trees ELSE {defaults['trees']} END AS trees,
  CASE WHEN s.market IS NOT NULL THEN s.boosted.learning_rate ELSE {defaults['boosted_learning_rate']} END
    AS boosted_learning_rate,
  CASE WHEN s.market IS NOT NULL THEN s.boosted.depth ELSE {defaults['depth']} END AS depth,
  CASE WHEN s.market IS NOT NULL THEN s.boosted.l2 ELSE {defaults['boosted_l2']} END AS boosted_l2,
  CASE WHEN s.market IS NOT NULL THEN s.mlp.layers ELSE [5, 5] END AS mlp_layers,
  CASE WHEN s.market IS NOT NULL THEN s.mlp.learning_rate ELSE {defaults['mlp_learning_rate']} END
    AS mlp_learning_rate,
  CASE WHEN s.market IS NOT NULL THEN s.mlp.l2 ELSE {defaults['mlp_l2']} END AS mlp_l2,
  CASE WHEN s.market IS NOT NULL THEN s.mlp.max_iter ELSE {defaults['mlp_max_iter']} END AS mlp_max_iter,
  CASE WHEN s.market IS NOT NULL THEN s.huber.epsilon ELSE {defaults['huber_epsilon']} END AS huber_epsilon,
  CASE WHEN s.market IS NOT NULL THEN s.huber.l2 ELSE {defaults['huber_l2']} END AS huber_l2,
  CASE WHEN s.market IS NOT NULL THEN s.huber.max_iter ELSE {defaults['huber_max_iter']} END AS huber_max_iter
FROM (SELECT DISTINCT market FROM clean) c LEFT JOIN model_settings s ON s.market = c.market"""
    std = REFERENCE_SQL["standardize_features"]
    scen = """(VALUES ('baseline', NULL, 1.0), ('rain_up', 'rain_actual', 1.5), ('rain_up', 'rain_actual_lag1', 1.5),
  ('rain_down', 'rain_actual', 0.8), ('rain_down', 'rain_actual_lag1', 0.8), ('exports_up', 'exports', 1.2))
  t(scenario, feature, factor)"""
    return {
        "forecast_arima_010": rw + "\nSELECT * FROM rw",
        "forecast_metrics": rw + "\n" + metrics.format(by="market", src="rw"),
        "random_walk_backtest": base + """,
num AS (SELECT market, month, price, row_number() OVER (PARTITION BY market ORDER BY month) AS r,
          count(*) OVER (PARTITION BY market) AS n FROM kept),
t AS (SELECT a.market, a.r - 1 AS fold, a.price AS actual, b.price AS prediction
      FROM num a JOIN num b ON a.market = b.market AND b.r = a.r - 1 WHERE a.r - 1 >= 48 AND a.r - 1 <= a.n - 1),
m AS (""" + metrics.format(by="market", src="t") + """)
SELECT m.market, (SELECT count(DISTINCT fold) FROM t WHERE t.market = m.market) AS n_folds, rmse, mae, mape, r2
FROM m""",
        "attach_model_params": params,
        "blend_forecasts": base + f""",
p AS ({params.replace('WITH clean AS', 'WITH clean2 AS').replace('FROM clean)', 'FROM clean2)')})
SELECT k.market, k.month, CASE WHEN price_lag1 IS NULL OR price_lag12 IS NULL OR price_lag3 IS NULL
    OR price_lag6 IS NULL THEN NULL ELSE w_arimax * price_lag1 + w_boosted * price_lag12 + w_mlp * price_lag3
    + w_huber * price_lag6 END AS ensemble
FROM kept k LEFT JOIN p USING (market) WHERE k.month >= DATE '2024-01-01'""",
        "apply_scenarios": f"""WITH s AS ({std}),
sc AS (SELECT * FROM {scen}),
names AS (SELECT DISTINCT scenario FROM sc)
SELECT names.scenario, s.market, s.month, s.feature, s.value_scaled * coalesce(sc.factor, 1.0) AS value
FROM s CROSS JOIN names LEFT JOIN sc ON sc.scenario = names.scenario AND sc.feature = s.feature
WHERE s.month >= DATE '2024-01-01'""",
        "override_scenario": f"""WITH s AS ({std})
SELECT 'rain_up' AS scenario, market, month, feature,
  value_scaled * CASE feature WHEN 'rain_actual' THEN 1.1 WHEN 'rain_actual_lag1' THEN 1.5 ELSE 1.0 END AS value
FROM s WHERE month >= DATE '2024-01-01'""",
    }


REFERENCE_SQL = _reference_sql()
FORECAST_ARIMA_010_SQL = REFERENCE_SQL["forecast_arima_010"]
FORECAST_METRICS_SQL = REFERENCE_SQL["forecast_metrics"]
RANDOM_WALK_BACKTEST_SQL = REFERENCE_SQL["random_walk_backtest"]
ATTACH_MODEL_PARAMS_SQL = REFERENCE_SQL["attach_model_params"]
BLEND_FORECASTS_SQL = REFERENCE_SQL["blend_forecasts"]
APPLY_SCENARIOS_SQL = REFERENCE_SQL["apply_scenarios"]
OVERRIDE_SCENARIO_SQL = REFERENCE_SQL["override_scenario"]
