"""The market-by-month panel: soybean prices joined with every other cleaned source.

Grain is one row per market and month.  Market-level sources (peer prices,
arrivals) are hash-partitioned by market like the price series, so their joins
are co-partitioned.  State-level sources (rainfall, crop figures) and national
monthly series are bounded by the number of states and months, not by markets,
and are joined as small tables.  The assembled panel is written once to the
shared work folder and read back: downstream feature jobs start from that table,
and a lost executor re-reads it instead of replaying the cleaning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.functions.periods import SPAN_END, SPAN_START
from agripanel.plans import arrivals, national, prices, reports
from agripanel.session import run_folder, work_dir
from agripanel.sources.tables import Tables, folder_version

PANEL_COLUMNS = [
    "market", "state", "month", "price", "prev_month_price", "prev_year_price", "change_mom", "change_yoy",
    "peer_a_price", "peer_b_price", "arrivals", "prev_arrivals", "arrivals_yoy", "arrivals_share",
    "rain_actual", "rain_normal", "rain_departure", "area", "production", "crop_yield",
    "imports", "exports", "support_price",
]
PEER_A, PEER_B = "groundnut", "mustard"


class PanelCheckError(RuntimeError):
    """The built panel failed a structural check."""


def source_builders(t: Tables) -> dict[str, Callable[[], DataFrame]]:
    """How to build each cleaned source table the panel needs, keyed by name."""
    return {
        "soybean": lambda: prices.clean_target_prices(t.price_quotes, t.state_aliases),
        "peers": lambda: prices.clean_peer_prices(t.price_quotes, t.state_aliases),
        "arrivals": lambda: arrivals.clean_arrivals(t.arrival_quotes, t.state_aliases),
        "rainfall": lambda: reports.build_rainfall(t.report_rows, t.report_manifest, t.region_bridge),
        "crop": lambda: national.build_crop_stats(t.crop_stats, t.state_aliases),
        "imports": lambda: national.build_imports(t.import_sheet),
        "exports": lambda: reports.build_exports(t.report_rows, t.report_manifest),
        "support": lambda: national.build_support_prices(t.ordered("support_schedule")),
    }


def clean_sources(t: Tables) -> dict[str, DataFrame]:
    """Every cleaned source table the panel needs, keyed by name."""
    return {name: build() for name, build in source_builders(t).items()}


def assemble_panel(src: dict[str, DataFrame]) -> DataFrame:
    """Join the cleaned sources onto the soybean market x month grid (no checks)."""
    base = src["soybean"]
    peers = src["peers"].groupBy("market", "month").agg(
        F.max(F.when(F.col("commodity") == PEER_A, F.col("price"))).alias("peer_a_price"),
        F.max(F.when(F.col("commodity") == PEER_B, F.col("price"))).alias("peer_b_price"))
    arr = src["arrivals"].select("market", "month", "arrivals", "prev_arrivals", "arrivals_yoy", "arrivals_share")
    rain = src["rainfall"]
    crop = src["crop"].select("state", "year", "area", "production", "crop_yield")
    monthly = (src["imports"].select("month", F.col("imports").cast("double").alias("imports"))
               .join(src["exports"].where(F.col("month").isNotNull()).groupBy("month")
                     .agg(F.avg("soybean").alias("exports")), ["month"], "full")
               .join(src["support"].select("month", F.col("soybean").cast("double").alias("support_price")),
                     ["month"], "full"))
    monthly = monthly.where(F.col("month").between(F.lit(SPAN_START), F.lit(SPAN_END)))
    p = (base.join(peers, ["market", "month"], "left")
             .join(arr, ["market", "month"], "left")
             .join(rain, ["state", "month"], "left")
             .withColumn("year", F.year("month"))
             .join(crop, ["state", "year"], "left")
             .join(F.broadcast(monthly), ["month"], "left"))
    p = p.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["area", "production", "crop_yield"]})
    return p.select(*PANEL_COLUMNS)


def panel_checks(panel: DataFrame, n_months: int | None = None) -> DataFrame:
    """One row per structural check of a panel: check_name, passed, n_bad.

    required_columns: all panel columns present; unique_key: no market and month
    twice (n_bad counts rows in repeated keys); complete_grid: rows equal distinct
    markets x distinct months and every month of the span is present (n_bad counts
    missing market-months); target_present: no null price.
    """
    spark = panel.sparkSession
    missing = [c for c in PANEL_COLUMNS if c not in panel.columns]
    n_span = n_months or len(_span_months())
    unpriced = F.count(F.lit(1)) - F.count("price") if "price" in panel.columns else F.lit(0)
    keyed = panel.groupBy("market", "month").agg(F.count(F.lit(1)).alias("_n"), unpriced.alias("_unpriced"))
    d = keyed.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("dup_rows"),
                  F.count_distinct("market").alias("markets"), F.count_distinct("month").alias("months"),
                  F.count(F.lit(1)).alias("cells"),
                  F.count_distinct(F.when(F.col("month").between(F.lit(SPAN_START), F.lit(SPAN_END)),
                                          F.col("month"))).alias("span_months"),
                  F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                  F.coalesce(F.sum("_unpriced"), F.lit(0)).alias("null_price")).first()
    expected_cells = d["markets"] * max(d["months"], n_span)
    missing_cells = expected_cells - d["cells"]
    complete = (d["rows"] == d["markets"] * d["months"]) and d["span_months"] == n_span and missing_cells == 0
    rows = [
        ("required_columns", not missing, len(missing)),
        ("unique_key", d["dup_rows"] == 0, int(d["dup_rows"])),
        ("complete_grid", bool(complete), int(max(missing_cells, 0))),
        ("target_present", d["null_price"] == 0, int(d["null_price"])),
    ]
    return spark.createDataFrame(rows, "check_name string, passed boolean, n_bad bigint")


def _span_months():
    out, y, m = [], SPAN_START.year, SPAN_START.month
    while (y, m) <= (SPAN_END.year, SPAN_END.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Stage tables that this application has written: (application, folder, its version, stage) -> path.
_WRITTEN: dict[tuple, str] = {}


def _stage_key(spark: SparkSession, folder: str, name: str) -> tuple:
    return spark.sparkContext.applicationId, folder, folder_version(spark, folder), name


def build_panel(spark: SparkSession, folder: str, write_sources: bool = True) -> DataFrame:
    """Build, check and write the panel for the tables in ``folder``; return it read back.

    Each cleaned source and the panel are written under a fresh run folder in the
    shared work folder.  The job fails when a key repeats or the row count is not
    markets x months.  Within one application the panel is read again from its written
    table until a file in ``folder`` changes.
    """
    key = _stage_key(spark, folder, "panel")
    if key in _WRITTEN:
        return spark.read.parquet(_WRITTEN[key])
    t = Tables(spark, folder)
    root = run_folder(spark, "panel")
    if write_sources:
        # The sources are independent: their jobs are submitted from parallel
        # threads so the scheduler can run small ones side by side.
        builders = source_builders(t)

        def write(name: str) -> None:
            builders[name]().write.mode("overwrite").parquet(f"{root}/sources/{name}")

        with ThreadPoolExecutor(max_workers=len(builders)) as pool:
            list(pool.map(write, builders))
        src = {name: spark.read.parquet(f"{root}/sources/{name}") for name in builders}
    else:
        src = clean_sources(t)
    panel = assemble_panel(src)
    panel.write.parquet(f"{root}/panel")
    written = spark.read.parquet(f"{root}/panel")
    checks = {r["check_name"]: r for r in panel_checks(written).collect()}
    for name in ("required_columns", "unique_key", "complete_grid"):
        if not checks[name]["passed"]:
            raise PanelCheckError(f"panel check {name} failed: {checks[name]['n_bad']} bad")
    _WRITTEN[key] = f"{root}/panel"
    return written


def stage_table(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """A derived stage table for ``folder``, written to the work folder once for each state of its files.

    ``build`` returns the DataFrame to write.  Writing cuts the lineage (long
    window chains otherwise make every later plan re-derive them) and lets later
    jobs of the same application read the stage instead of recomputing it.
    """
    key = _stage_key(spark, folder, name)
    if key not in _WRITTEN:
        path = run_folder(spark, name)
        build().write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(_WRITTEN[key])


def validate_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The structural checks of the assembled panel, before the build enforces them."""
    t = Tables(spark, folder)
    return panel_checks(assemble_panel(clean_sources(t)))


def write_panel_by_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the panel as one dataset per state and report what each holds, read back from disk.

    By default it goes to one place for each application and ``folder``, where a rewrite
    replaces the earlier output.  A path given as ``out`` must be new.  Markets spread a
    large state over eight tasks.
    """
    panel = build_panel(spark, folder)
    own = f"{work_dir(spark)}/panel-by-state-{spark.sparkContext.applicationId}-{crc32(folder.encode()):08x}"
    spread = F.pmod(F.xxhash64("market"), F.lit(8))
    (panel.repartition("state", spread).write.mode("errorifexists" if out else "overwrite")
     .partitionBy("state").parquet(out or own))
    out = out or own
    back = spark.read.parquet(out)
    return back.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct("market").alias("n_markets"))


def _reference_panel_sql() -> str:
    from agripanel.plans.arrivals import CLEAN_ARRIVALS_SQL
    from agripanel.plans.national import BUILD_CROP_STATS_SQL, BUILD_IMPORTS_SQL, BUILD_SUPPORT_PRICES_SQL
    from agripanel.plans.prices import CLEAN_PEER_PRICES_SQL, CLEAN_TARGET_PRICES_SQL
    from agripanel.plans.reports import BUILD_EXPORTS_SQL, BUILD_RAINFALL_SQL
    return f"""WITH soy AS ({CLEAN_TARGET_PRICES_SQL}),
peer AS ({CLEAN_PEER_PRICES_SQL}),
arr AS ({CLEAN_ARRIVALS_SQL}),
rain AS ({BUILD_RAINFALL_SQL}),
crop AS ({BUILD_CROP_STATS_SQL}),
imp AS ({BUILD_IMPORTS_SQL}),
expo AS ({BUILD_EXPORTS_SQL}),
sup AS ({BUILD_SUPPORT_PRICES_SQL}),
pp AS (SELECT market, month, max(price) FILTER (WHERE commodity = 'groundnut') AS peer_a_price,
         max(price) FILTER (WHERE commodity = 'mustard') AS peer_b_price FROM peer GROUP BY ALL),
ex AS (SELECT month, avg(soybean) AS exports FROM expo WHERE month IS NOT NULL GROUP BY ALL)
SELECT soy.market, soy.state, soy.month, soy.price, soy.prev_month_price, soy.prev_year_price, soy.change_mom,
  soy.change_yoy, pp.peer_a_price, pp.peer_b_price, arr.arrivals, arr.prev_arrivals, arr.arrivals_yoy,
  arr.arrivals_share, rain.rain_actual, rain.rain_normal, rain.rain_departure,
  coalesce(crop.area, 0) AS area, coalesce(crop.production, 0) AS production,
  coalesce(crop.crop_yield, 0) AS crop_yield, CAST(imp.imports AS DOUBLE) AS imports, ex.exports,
  CAST(sup.soybean AS DOUBLE) AS support_price
FROM soy LEFT JOIN pp USING (market, month) LEFT JOIN arr USING (market, month)
LEFT JOIN rain ON rain.state = soy.state AND rain.month = soy.month
LEFT JOIN crop ON crop.state = soy.state AND crop.year = year(soy.month)
LEFT JOIN imp ON imp.month = soy.month LEFT JOIN ex ON ex.month = soy.month LEFT JOIN sup ON sup.month = soy.month"""


# Reference SQL (DuckDB) of the assembled panel, used by the tests.
BUILD_PANEL_SQL = _reference_panel_sql()

VALIDATE_PANEL_SQL = f"""WITH panel AS ({BUILD_PANEL_SQL}),
k AS (SELECT market, month, count(*) AS n FROM panel GROUP BY ALL),
d AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS dup, count(DISTINCT market) AS mk,
        count(DISTINCT month) AS mo, count(*) AS cells FROM k),
t AS (SELECT count(*) AS nrows, count(*) - count(price) AS nullp FROM panel)
SELECT 'required_columns' AS check_name, true AS passed, CAST(0 AS BIGINT) AS n_bad
UNION ALL SELECT 'unique_key', dup = 0, dup FROM d
UNION ALL SELECT 'complete_grid', nrows = mk * mo AND mo = 60 AND mk * greatest(mo, 60) - cells = 0,
  greatest(mk * greatest(mo, 60) - cells, 0) FROM d, t
UNION ALL SELECT 'target_present', nullp = 0, nullp FROM t"""

WRITE_PANEL_BY_STATE_SQL = f"""WITH panel AS ({BUILD_PANEL_SQL})
SELECT state, count(*) AS n_rows, count(DISTINCT market) AS n_markets FROM panel GROUP BY ALL"""
