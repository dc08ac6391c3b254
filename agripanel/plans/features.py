"""Time-series features per market: calendar, lags, changes, gap filling, ratios and scaling.

All per-market work uses one window specification partitioned by market and
ordered by month.  A market's series is at most one row per month of the span,
so every window partition is bounded, and the panel's hash partitioning by
market is reused: adding dozens of lag and fill columns costs one sort per
partition and no further shuffle.  Cross-market statistics (global means and
deviations) are partial aggregations that come back as one small row.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

KEY, MONTH = "market", "month"
LAG_COLUMNS = ["price", "crop_yield", "production", "arrivals", "rain_actual"]
LAGS = (1, 3, 6, 12)
CALENDAR_COLUMNS = ["year", "month_num", "month_sin", "month_cos", "peak_season", "harvest_season"]
# Crop calendar: the peak trading months and the harvest months.
PEAK_MONTHS = [7, 8, 9]
HARVEST_MONTHS = [10, 11]
RATIO_EPS = 1e-6
MODEL_CUTOFF = dt.date(2024, 1, 1)
SCALE_CUTOFF = dt.date(2023, 1, 1)


def _w(key: str = KEY) -> Window:
    return Window.partitionBy(key).orderBy(MONTH)


def calendar_features(df: DataFrame) -> DataFrame:
    """Year, month number, cyclic month encoding and 0/1 season flags."""
    m = F.month(MONTH)
    angle = F.lit(2 * math.pi) * m / F.lit(12.0)
    return df.withColumns({
        "year": F.year(MONTH),
        "month_num": m,
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
        "peak_season": m.isin(PEAK_MONTHS).cast("int"),
        "harvest_season": m.isin(HARVEST_MONTHS).cast("int"),
    })


def add_lags(df: DataFrame, cols=None, lags=LAGS, key: str = KEY) -> DataFrame:
    """``<c>_lag<n>``: the key's value n months earlier (null before its first month).

    A row lag is used only when the row n places back is exactly n months back,
    so a series with gaps never borrows a wrong month.
    """
    cols = [c for c in (cols or LAG_COLUMNS) if c in df.columns]
    w = _w(key)
    new = {}
    for c in cols:
        for n in lags:
            new[f"{c}_lag{n}"] = F.when(F.lag(MONTH, n).over(w) == F.add_months(F.col(MONTH), -n),
                                        F.lag(c, n).over(w))
    return df.withColumns(new)


def lag_names(cols=None, lags=LAGS) -> list[str]:
    return [f"{c}_lag{n}" for c in (cols or LAG_COLUMNS) for n in lags]


def price_changes(df: DataFrame, col: str = "price", key: str = KEY) -> DataFrame:
    """Monthly and yearly percent changes of the forward-filled price, replacing the scraped ones.

    Null when the earlier row is missing, its filled value is null, or it is 0.
    """
    w = _w(key)
    filled = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = df.withColumn("_filled", filled)

    def chg(n: int) -> Column:
        prev = F.lag("_filled", n).over(w)
        return F.when(prev != 0, F.lit(100.0) * (F.col("_filled") / prev - F.lit(1.0)))

    return out.withColumns({"change_mom": chg(1), "change_yoy": chg(12)}).drop("_filled")


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def fill_forward_backward(df: DataFrame, cols=None, key: str = KEY) -> DataFrame:
    """Per key in month order: carry the last value forward, then the first value backward.

    The backward fill runs as a forward fill over the reversed order, so both are
    running frames and cost linear time per series.
    """
    cols = cols or numeric_columns(df)
    fwd = Window.partitionBy(key).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(key).orderBy(F.col(MONTH).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.coalesce(F.last(c, True).over(fwd), F.last(c, True).over(bwd)) for c in cols})


def impute_key_mean(df: DataFrame, cols=None, key: str = KEY) -> DataFrame:
    """Fill nulls with the key's own mean of that column, then drop rows still holding a null."""
    cols = cols or numeric_columns(df)
    w = Window.partitionBy(key)
    out = df.withColumns({c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in cols})
    return out.dropna(subset=cols)


def derived_ratios(df: DataFrame) -> DataFrame:
    """Trade ratio, interaction features and the log target."""
    return df.withColumns({
        "import_export_ratio": F.col("imports") / (F.col("exports") + F.lit(RATIO_EPS)),
        "rain_x_yield": F.col("rain_departure") * F.col("crop_yield"),
        "arrivals_x_exports": F.col("arrivals") * F.col("exports"),
        "log_price": F.log1p("price"),
    })


def feature_frame(panel: DataFrame) -> DataFrame:
    """Panel plus calendar features, 20 lags and recomputed price changes, gaps filled."""
    f = price_changes(add_lags(calendar_features(panel)))
    return fill_forward_backward(f, numeric_columns(f))


def candidate_table(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All features that pruning and selection may choose from, and the markets that lack one of them.

    Lags, changes and ratios come from values as observed; only then are each market's gaps filled,
    forward and then backward.  A market without any value in some column is left out whole.
    """
    whole = derived_ratios(price_changes(add_lags(calendar_features(panel)))).drop("log_price")
    names = numeric_columns(whole)
    filled = fill_forward_backward(whole, names)
    ratios = ["import_export_ratio", "rain_x_yield", "arrivals_x_exports"]
    kept = filled.dropna(subset=names).select(*panel.columns, *CALENDAR_COLUMNS, *lag_names(), *ratios)
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in names]))
    dropped = filled.where(F.size(lacking) > 0).groupBy(KEY).agg(F.first(lacking).alias("columns_without_values"))
    return kept, dropped


def modelling_rows(panel: DataFrame) -> DataFrame:
    """Rows that survive gap filling and per-market mean imputation: the modelling table."""
    f = feature_frame(panel)
    return impute_key_mean(f, numeric_columns(f))


def feature_names(rows: DataFrame, target: str = "price") -> list[str]:
    """Candidate features: numeric columns other than the target."""
    return numeric_columns(rows, exclude=(target,))


def imputation_report(filled: DataFrame, kept: DataFrame) -> DataFrame:
    """Per market: rows kept after imputation, and whether the market was dropped entirely."""
    markets = filled.select(KEY).distinct()
    n = kept.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return markets.join(n, [KEY], "left").select(
        KEY, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_rows").isNull().alias("dropped"))


def state_dummies(panel: DataFrame, col: str = "state") -> DataFrame:
    """Long one-hot encoding: one row per panel row and state other than the alphabetically first.

    The states are a short, fixed list of names, read once on the driver.
    """
    states = sorted(r[0] for r in panel.select(col).distinct().collect() if r[0] is not None)
    rest = states[1:]
    arr = F.array(*[F.lit(s) for s in rest]) if rest else F.array().cast("array<string>")
    out = panel.select(KEY, MONTH, col, F.explode(arr).alias("dummy_state"))
    return out.withColumn("is_state", F.coalesce((F.col(col) == F.col("dummy_state")).cast("int"), F.lit(0)))


def to_long(df: DataFrame, features: list[str], keys=(KEY, MONTH), value: str = "value") -> DataFrame:
    """Unpivot feature columns into (keys..., feature, value) rows."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias(value)) for f in features
    ])).alias("_kv")).select(*keys, F.col("_kv.feature").alias("feature"), F.col(f"_kv.{value}").alias(value))


def standardize(rows: DataFrame, features: list[str], cutoff: dt.date = SCALE_CUTOFF) -> DataFrame:
    """Long z-scores from the training rows' global mean and population deviation (0 deviation -> 1).

    One aggregation over the wide rows yields all statistics, a row per feature.
    """
    wide = rows.select(KEY, MONTH, *[_number(f).alias(f) for f in features])
    train = F.col(MONTH) < F.lit(cutoff)
    stats = wide.agg(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.avg(F.when(train, F.col(f))).alias("m"),
                 F.stddev_pop(F.when(train, F.col(f))).alias("s")) for f in features]).alias("_all"))
    stats = stats.select(F.inline("_all")).withColumn("s", F.when(F.col("s") == 0, F.lit(1.0)).otherwise(F.col("s")))
    out = to_long(wide, features).join(F.broadcast(stats), ["feature"], "left")
    return out.select(KEY, MONTH, "feature", ((F.col("value") - F.col("m")) / F.col("s")).alias("value_scaled"))


def _number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _long_with_stats(rows: DataFrame, features: list[str], key: str, value, **stats) -> DataFrame:
    """Long rows with statistics of their key's whole series, taken before unpivoting.

    Only the wide rows are shuffled, once, by key.
    """
    w = Window.partitionBy(key)
    wide = rows.select(key, MONTH, *[
        F.struct(F.lit(f).alias("feature"), value(f).alias("value"), *[fn(value(f)).over(w).alias(n) for n, fn in stats.items()])
        .alias(f) for f in features])
    return wide.select(key, MONTH, F.inline(F.array(*features)))


def standardize_by_key(rows: DataFrame, features: list[str], cutoff: dt.date = MODEL_CUTOFF,
                       key: str = KEY) -> DataFrame:
    """Long z-scores per key from that key's training rows, with the mean and deviation used."""
    train = F.col(MONTH) < F.lit(cutoff)
    out = _long_with_stats(rows, features, key, _number, train_mean=lambda v: F.avg(F.when(train, v)),
                           train_sd=lambda v: F.stddev_pop(F.when(train, v)))
    out = out.withColumn("train_sd", F.when(F.col("train_sd") == 0, F.lit(1.0)).otherwise(F.col("train_sd")))
    return out.select(key, MONTH, "feature",
                      ((F.col("value") - F.col("train_mean")) / F.col("train_sd")).alias("value_scaled"),
                      "train_mean", "train_sd")


def minmax_by_key(rows: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Long min-max scaling of each key's whole series to [0, 1]; a constant series gives 0."""
    out = _long_with_stats(rows, features, key, lambda f: F.col(f).cast("double"), lo=F.min, hi=F.max)
    scaled = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return out.select(key, MONTH, "feature", scaled.alias("value_scaled"))


def time_split(rows: DataFrame, cutoff: dt.date = MODEL_CUTOFF, min_train: int = 10, min_test: int = 1,
               key: str = KEY) -> DataFrame:
    """Per key: training and test row counts around the cutoff, and whether it has enough history."""
    g = rows.groupBy(key).agg(F.count_if(F.col(MONTH) < F.lit(cutoff)).alias("n_train"),
                              F.count_if(F.col(MONTH) >= F.lit(cutoff)).alias("n_test"))
    return g.withColumn("eligible", (F.col("n_train") >= min_train) & (F.col("n_test") >= min_test))


def expanding_folds(rows: DataFrame, min_train: int = 48, horizon: int = 1, key: str = KEY) -> DataFrame:
    """Walk-forward folds: fold i trains on a key's first i rows and tests on the next ``horizon``.

    Each row lists the folds it belongs to with ``sequence`` bounds derived from its
    position, so folds are generated inside the key's partition without joins.
    """
    w = _w(key)
    r = rows.select(key, MONTH, F.row_number().over(w).alias("_r"),
                    F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_n"))
    last = F.col("_n") - horizon
    train_lo = F.greatest(F.col("_r"), F.lit(min_train))
    test_lo = F.greatest(F.col("_r") - horizon, F.lit(min_train))
    test_hi = F.least(F.col("_r") - 1, last)
    train = r.where(train_lo <= last).select(
        key, MONTH, F.explode(F.sequence(train_lo, last)).alias("fold"), F.lit("train").alias("role"))
    test = r.where(test_lo <= test_hi).select(
        key, MONTH, F.explode(F.sequence(test_lo, test_hi)).alias("fold"), F.lit("test").alias("role"))
    return train.unionByName(test).select(key, F.col("fold").cast("int").alias("fold"), MONTH, "role")


def expand_folds(rows: DataFrame, min_train: int = 48, horizon: int = 1, key: str | list[str] = KEY) -> DataFrame:
    """Each row once per walk-forward fold it belongs to, with ``fold`` and ``role`` ('train' or 'score').

    Rows that already lie together by key are copied in place, without a shuffle.
    """
    last = F.count(F.lit(1)).over(Window.partitionBy(key)) - horizon
    r = rows.withColumns({"_r": F.row_number().over(_w(key)), "_last": last}).where(F.col("_last") >= min_train)
    first = F.greatest(F.col("_r") - horizon, F.lit(min_train))
    out = r.select("*", F.explode(F.sequence(first.cast("int"), F.col("_last").cast("int"))).alias("fold"))
    return out.withColumn("role", F.when(F.col("_r") <= F.col("fold"), "train").otherwise("score")).drop("_r", "_last")


def future_frame(rows: DataFrame, horizon: int = 12, keep: int = 12, key: str = KEY) -> DataFrame:
    """Each key's last ``keep`` rows re-dated ``horizon`` months ahead, values unchanged."""
    w = Window.partitionBy(key).orderBy(F.col(MONTH).desc())
    last = rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= keep).drop("_k")
    return last.withColumnRenamed(MONTH, "source_month").withColumn(
        "future_month", F.add_months("source_month", horizon))


# Reference SQL (DuckDB) for the feature jobs, used by the tests.  Each statement
# starts from the panel's reference SQL and restates one feature step.

def _reference_sql() -> dict[str, str]:
    from agripanel.plans.panel import BUILD_PANEL_SQL, PANEL_COLUMNS

    measures = [c for c in PANEL_COLUMNS if c not in ("market", "state", "month")]
    lags = lag_names()
    numeric = measures + CALENDAR_COLUMNS + lags
    lag_sql = ",\n  ".join(
        f"CASE WHEN lag(month, {n}) OVER w = CAST(month - INTERVAL {n} MONTH AS DATE) THEN lag({c}, {n}) OVER w END"
        f" AS {c}_lag{n}" for c in LAG_COLUMNS for n in LAGS)
    fill_sql = ",\n  ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY market ORDER BY month ROWS BETWEEN UNBOUNDED "
        f"PRECEDING AND CURRENT ROW), last_value({c} IGNORE NULLS) OVER (PARTITION BY market ORDER BY month DESC "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}" for c in numeric)
    impute_sql = ",\n  ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY market)) AS {c}" for c in numeric)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in numeric)
    base = f"""WITH panel AS ({BUILD_PANEL_SQL}),
cal AS (SELECT *, CAST(year(month) AS INT) AS year, CAST(month(month) AS INT) AS month_num,
          sin(2 * pi() * month(month) / 12.0) AS month_sin, cos(2 * pi() * month(month) / 12.0) AS month_cos,
          CASE WHEN month(month) IN (7, 8, 9) THEN 1 ELSE 0 END AS peak_season,
          CASE WHEN month(month) IN (10, 11) THEN 1 ELSE 0 END AS harvest_season
        FROM panel),
lagged AS (SELECT *, {lag_sql} FROM cal WINDOW w AS (PARTITION BY market ORDER BY month)),
ff AS (SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY market ORDER BY month
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _filled FROM lagged),
chg AS (SELECT * REPLACE (
          CASE WHEN lag(_filled, 1) OVER w <> 0 THEN 100 * (_filled / lag(_filled, 1) OVER w - 1) END AS change_mom,
          CASE WHEN lag(_filled, 12) OVER w <> 0 THEN 100 * (_filled / lag(_filled, 12) OVER w - 1) END AS change_yoy)
        FROM ff WINDOW w AS (PARTITION BY market ORDER BY month)),
filled AS (SELECT market, state, month, {fill_sql} FROM chg),
imputed AS (SELECT market, state, month, {impute_sql} FROM filled),
kept AS (SELECT * FROM imputed WHERE {not_null})"""
    ratios = {"import_export_ratio": "imports / (exports + 1e-6)", "rain_x_yield": "rain_departure * crop_yield",
              "arrivals_x_exports": "arrivals * exports"}
    ratio_sql = ", ".join(f"{sql} AS {name}" for name, sql in ratios.items())
    ratio_fill_sql = fill_sql + ",\n  " + ",\n  ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY market ORDER BY month ROWS BETWEEN UNBOUNDED "
        f"PRECEDING AND CURRENT ROW), last_value({c} IGNORE NULLS) OVER (PARTITION BY market ORDER BY month DESC "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}" for c in ratios)
    candidates = f"""{base},
r AS (SELECT *, {ratio_sql} FROM chg),
rf AS (SELECT market, state, month, {ratio_fill_sql} FROM r)
SELECT * FROM rf WHERE {not_null} AND {" AND ".join(f"{c} IS NOT NULL" for c in ratios)}"""
    features = [c for c in numeric if c != "price"]
    feats_long = " UNION ALL ".join(
        f"SELECT market, month, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM kept" for f in features)
    return {
        "calendar_features": base + "\nSELECT market, month, " + ", ".join(CALENDAR_COLUMNS) + " FROM cal",
        "panel_lags": base + "\nSELECT market, month, " + ", ".join(lags) + " FROM lagged",
        "price_changes": base + "\nSELECT market, month, change_mom, change_yoy FROM chg",
        "derived_ratios": base + """
SELECT market, month, imports / (exports + 0.000001) AS import_export_ratio, rain_departure * crop_yield AS rain_x_yield,
  arrivals * exports AS arrivals_x_exports, ln(1 + price) AS log_price FROM panel""",
        "state_dummies": base + """,
st AS (SELECT state AS dummy_state FROM (SELECT DISTINCT state FROM panel WHERE state IS NOT NULL)
       QUALIFY row_number() OVER (ORDER BY state) > 1)
SELECT market, month, state, dummy_state, CAST(coalesce(state = dummy_state, false) AS INT) AS is_state
FROM panel CROSS JOIN st""",
        "fill_forward_backward": base + """
SELECT market, month, price, change_mom, change_yoy, arrivals, rain_actual, price_lag1, price_lag12 FROM filled""",
        "impute_market_mean": base + """
SELECT m.market, count(k.market) AS n_rows, count(k.market) = 0 AS dropped
FROM (SELECT DISTINCT market FROM filled) m LEFT JOIN kept k USING (market) GROUP BY ALL""",
        "time_split": base + """
SELECT market, count(*) FILTER (WHERE month < DATE '2024-01-01') AS n_train,
  count(*) FILTER (WHERE month >= DATE '2024-01-01') AS n_test,
  count(*) FILTER (WHERE month < DATE '2024-01-01') >= 10 AND count(*) FILTER (WHERE month >= DATE '2024-01-01') >= 1
    AS eligible
FROM kept GROUP BY ALL""",
        "expanding_folds": base + """,
num AS (SELECT market, month, row_number() OVER (PARTITION BY market ORDER BY month) AS r,
          count(*) OVER (PARTITION BY market) AS n FROM kept),
folds AS (SELECT market, n, unnest(range(48, n)) AS fold FROM (SELECT DISTINCT market, n FROM num) WHERE n > 48)
SELECT f.market, CAST(f.fold AS INT) AS fold, num.month, CASE WHEN num.r <= f.fold THEN 'train' ELSE 'test' END AS role
FROM folds f JOIN num ON num.market = f.market AND num.r <= f.fold + 1""",
        "future_frame": base + """
SELECT market, CAST(month + INTERVAL 12 MONTH AS DATE) AS future_month, month AS source_month, price_lag1, rain_actual
FROM kept QUALIFY row_number() OVER (PARTITION BY market ORDER BY month DESC) <= 12""",
        "standardize_features": base + f""",
long AS ({feats_long}),
st AS (SELECT feature, avg(value) FILTER (WHERE month < DATE '2023-01-01') AS m,
         stddev_pop(value) FILTER (WHERE month < DATE '2023-01-01') AS s FROM long GROUP BY ALL)
SELECT market, month, feature, (value - m) / CASE WHEN s = 0 THEN 1 ELSE s END AS value_scaled
FROM long JOIN st USING (feature)""",
        "minmax_by_market": base + f""",
long AS ({feats_long}),
st AS (SELECT market, feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY ALL)
SELECT market, month, feature, CASE WHEN hi = lo THEN 0 ELSE (value - lo) / (hi - lo) END AS value_scaled
FROM long JOIN st USING (market, feature)""",
        "standardize_by_market": base + f""",
long AS (SELECT market, month, 'price' AS feature, price AS value FROM kept UNION ALL {feats_long}),
st AS (SELECT market, feature, avg(value) FILTER (WHERE month < DATE '2024-01-01') AS m,
         stddev_pop(value) FILTER (WHERE month < DATE '2024-01-01') AS s FROM long GROUP BY ALL)
SELECT market, month, feature, (value - m) / CASE WHEN s = 0 THEN 1 ELSE s END AS value_scaled, m AS train_mean,
  CASE WHEN s = 0 THEN 1 ELSE s END AS train_sd
FROM long JOIN st USING (market, feature)""",
        "candidate_features": candidates,
        "_modelling_rows": base,
    }


REFERENCE_SQL = _reference_sql()
CALENDAR_FEATURES_SQL = REFERENCE_SQL["calendar_features"]
PANEL_LAGS_SQL = REFERENCE_SQL["panel_lags"]
PRICE_CHANGES_SQL = REFERENCE_SQL["price_changes"]
DERIVED_RATIOS_SQL = REFERENCE_SQL["derived_ratios"]
STATE_DUMMIES_SQL = REFERENCE_SQL["state_dummies"]
FILL_FORWARD_BACKWARD_SQL = REFERENCE_SQL["fill_forward_backward"]
IMPUTE_MARKET_MEAN_SQL = REFERENCE_SQL["impute_market_mean"]
TIME_SPLIT_SQL = REFERENCE_SQL["time_split"]
EXPANDING_FOLDS_SQL = REFERENCE_SQL["expanding_folds"]
FUTURE_FRAME_SQL = REFERENCE_SQL["future_frame"]
STANDARDIZE_FEATURES_SQL = REFERENCE_SQL["standardize_features"]
MINMAX_BY_MARKET_SQL = REFERENCE_SQL["minmax_by_market"]
STANDARDIZE_BY_MARKET_SQL = REFERENCE_SQL["standardize_by_market"]
CANDIDATE_FEATURES_SQL = REFERENCE_SQL["candidate_features"]
MODELLING_ROWS_SQL = REFERENCE_SQL["_modelling_rows"]
