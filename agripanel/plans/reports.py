"""Weather and trade report tables: rainfall by sub-division and month, monthly exports.

Report rows arrive as arrays of cell texts.  Unpivoting, label repair and width
checks are array expressions and one running window per report file, all on the
JVM.  The manifest is a fixed, hand-kept list of files, so it is broadcast; the
region bridge grows with sub-divisions, so its join is left to the optimizer,
which broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.numeric import round_decimal_half_even
from agripanel.functions.periods import MONTH_NAMES, safe_month
from agripanel.functions.text import parse_number, trim_unicode
from agripanel.plans.sql_text import div_round2_even, num, trim_ws

RAIN_WIDTH = 14
EXPORT_WIDTH = 7
EXPORT_COLUMNS = ["soybean", "rapeseed", "groundnut", "rice_bran", "castor", "total"]
# Fiscal years run April to March; these months belong to the year before the file's end year.
FISCAL_FIRST_YEAR_MONTHS = MONTH_NAMES[3:]


def listed_files(rows: DataFrame, manifest: DataFrame, kind: str) -> DataFrame:
    """Report rows of files listed in the manifest under ``kind``, with the file's year and first month."""
    m = manifest.where(F.col("kind") == kind).select(
        F.col("file").alias("report_file"), F.col("year").alias("file_year"), "start_month")
    return rows.join(F.broadcast(m), ["report_file"], "inner")


def rain_month_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per rainfall sub-division row and month, with a repaired zone label.

    In row order within a file, a full-width row sets the current zone label; a
    row one cell short has lost its label and gets the current one in front;
    rows of any other width are dropped.  Each (actual, normal, departure) triple
    after the first two cells is the next month from the file's first month,
    stopping after December.
    """
    r = listed_files(rows, manifest, "rainfall").where(F.col("row_no") >= 2)
    r = r.withColumn("cells", F.transform("cells", lambda c: trim_unicode(c)))
    w = Window.partitionBy("report_file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    label = F.when(F.size("cells") == RAIN_WIDTH, F.col("cells")[0])
    r = r.withColumn("_zone", F.last(label, ignorenulls=True).over(w))
    r = r.where(F.size("cells").isin(RAIN_WIDTH, RAIN_WIDTH - 1))
    full = F.when(F.size("cells") == RAIN_WIDTH, F.col("cells")).otherwise(
        F.concat(F.array(F.col("_zone")), F.col("cells")))
    r = r.select("report_file", "row_no", "file_year", "start_month", full.alias("cells"))
    n_months = (RAIN_WIDTH - 2) // 3
    triples = F.transform(F.sequence(F.lit(0), F.lit(n_months - 1)), lambda i: F.struct(
        i.alias("i"), F.col("cells")[i * 3 + 2].alias("a"), F.col("cells")[i * 3 + 3].alias("n"),
        F.col("cells")[i * 3 + 4].alias("d")))
    r = r.select("report_file", "row_no", "file_year", "start_month",
                 F.col("cells")[0].alias("zone"), F.col("cells")[1].alias("sub_division"),
                 F.explode(triples).alias("t"))
    month_no = F.col("start_month") + F.col("t.i")
    r = r.where(month_no <= 12)
    return r.select(
        "report_file", "row_no", "zone", "sub_division",
        safe_month(F.col("file_year"), month_no).alias("month"),
        parse_number("t.a").alias("actual"), parse_number("t.n").alias("normal"),
        parse_number("t.d").alias("reported_departure"),
    )


def rain_header_columns(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Column names of each rainfall report from its two header rows.

    The first header row names each month once; a month cell spans three
    positions from the third on.  Names join the expanded first row and the
    second row with a space (an empty side is left out).  Positions count from 1.  A file
    that lacks either row has no names.
    """
    r = listed_files(rows, manifest, "rainfall").where(F.col("row_no").isin(0, 1))
    r = r.withColumn("cells", F.transform("cells", lambda c: trim_unicode(c)))
    h = r.groupBy("report_file").agg(
        F.max(F.when(F.col("row_no") == 0, F.col("cells"))).alias("h0"),
        F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("h1"))
    spans = F.transform(F.col("h0"), lambda c, i: F.array_repeat(c, F.when(i < 2, 1).otherwise(3)))
    h = h.select("report_file", F.flatten(spans).alias("e0"), "h1")
    n = F.least(F.size("e0"), F.size("h1"))
    h = h.where(F.col("e0").isNotNull() & F.col("h1").isNotNull() & (n > 0)).select("report_file", "e0", "h1", F.explode(F.sequence(F.lit(1), n)).alias("position"))
    a = F.col("e0")[F.col("position") - 1]
    b = F.col("h1")[F.col("position") - 1]
    name = F.concat_ws(" ", F.when(a != "", a), F.when(b != "", b))
    return h.select("report_file", F.col("position").cast("int").alias("position"), name.alias("name"))


def rain_file_months(manifest: DataFrame) -> list:
    """Every month covered by a listed rainfall file (four from its first month, within its year).

    The manifest is a fixed, hand-kept list of report files, so its months are
    read on the driver and become a literal array.
    """
    m = manifest.where(F.col("kind") == "rainfall")
    mm = m.select("year", F.explode(F.sequence("start_month", F.least(F.col("start_month") + 3, F.lit(12))))
                  .alias("m"))
    rows = mm.select(safe_month(F.col("year"), F.col("m")).alias("month")).distinct().collect()
    return sorted(r["month"] for r in rows if r["month"] is not None)


def build_rainfall(rows: DataFrame, manifest: DataFrame, bridge: DataFrame) -> DataFrame:
    """Monthly rainfall per state from its sub-divisions' rows.

    Means of actual and normal over the state's matched rows (a sub-division counts
    once per report row); departure recomputed from the unrounded means; all three
    rounded to 2 places half to even.  A state-month without matched rows gets 0s.
    """
    rm = rain_month_rows(rows, manifest)
    br = bridge.select(trim_unicode("sub_division").alias("_sub"), "state").distinct()
    matched = rm.join(br, trim_unicode(rm["sub_division"]) == br["_sub"], "inner")
    # The report values are decimal texts; averaging them as decimals keeps a mean
    # such as 64.075 exact, so half-to-even rounding sees the true tie.
    agg = matched.groupBy("state", "month").agg(
        F.avg(F.col("actual").cast("decimal(18,6)")).alias("a"),
        F.avg(F.col("normal").cast("decimal(18,6)")).alias("n"),
        F.count(F.lit(1)).alias("rows"))
    months = rain_file_months(manifest)
    grid = matched.select("state").distinct().select(
        "state", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")).alias("month"))
    g = grid.join(agg, ["state", "month"], "left")
    has = F.coalesce(F.col("rows"), F.lit(0)) > 0
    dep = F.when(F.col("a").isNull() | F.col("n").isNull(), F.lit(None)).when(F.col("n") == 0, F.lit(0)) \
        .otherwise(F.lit(100) * (F.col("a") - F.col("n")) / F.col("n"))
    return g.select(
        "state", "month",
        F.when(has, round_decimal_half_even("a")).otherwise(F.lit(0.0)).alias("rain_actual"),
        F.when(has, round_decimal_half_even("n")).otherwise(F.lit(0.0)).alias("rain_normal"),
        F.when(has, round_decimal_half_even(dep)).otherwise(F.lit(0.0)).alias("rain_departure"),
    )


def unmapped_subdivisions(rows: DataFrame, manifest: DataFrame, bridge: DataFrame) -> DataFrame:
    """Sub-divisions in the rainfall reports that no state covers, with their report-row counts."""
    rm = rain_month_rows(rows, manifest)
    br = bridge.select(trim_unicode("sub_division").alias("_sub")).distinct()
    un = rm.join(br, trim_unicode(rm["sub_division"]) == br["_sub"], "left_anti")
    return un.groupBy("sub_division").agg(F.count_distinct("report_file", "row_no").alias("n_rows"))


def _export_headers(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    m = manifest.where(F.col("kind") == "exports").select(F.col("file").alias("report_file"), "year")
    heads = rows.where(F.col("row_no") == 0).select("report_file", F.size("cells").alias("n_cells"))
    return m.join(heads, ["report_file"], "left")


def export_file_rejects(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed export files whose header does not have the expected seven cells, or that have no rows."""
    h = _export_headers(rows, manifest)
    return h.where(F.col("n_cells").isNull() | (F.col("n_cells") != EXPORT_WIDTH)).select(
        F.col("report_file").alias("file"), F.col("n_cells").cast("int").alias("n_cells"))


def build_exports(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Monthly exports of five oilseed meals and their total from fiscal-year reports.

    Files whose header is not seven cells wide are rejected whole.  April to
    December belong to the year before the file's end year; other labels (January
    to March, the 'Total' row) keep it.  Non-month labels keep a null month.
    """
    good = _export_headers(rows, manifest).where(F.col("n_cells") == EXPORT_WIDTH).select("report_file", "year")
    r = rows.where(F.col("row_no") > 0).join(F.broadcast(good), ["report_file"], "inner")
    name = trim_unicode(F.get("cells", F.lit(0)))
    first_year = F.lower(name).isin([m.lower() for m in FISCAL_FIRST_YEAR_MONTHS])
    pairs = []
    for i, n in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(n.lower()), F.lit(i)]
    month_no = F.try_element_at(F.create_map(*pairs), F.lower(name))
    year = F.when(first_year, F.col("year") - 1).otherwise(F.col("year")).cast("int")
    return r.select(
        "report_file", name.alias("month_name"), year.alias("year"),
        safe_month(year, month_no).alias("month"),
        *[parse_number(F.get("cells", F.lit(i + 1))).alias(c) for i, c in enumerate(EXPORT_COLUMNS)],
    )


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
_RAIN_ROWS_SQL = f"""WITH man AS (SELECT file AS report_file, year AS file_year, start_month FROM report_manifest
                                  WHERE kind = 'rainfall'),
r0 AS (SELECT r.report_file, r.row_no, file_year, start_month,
         list_transform(cells, lambda c: {trim_ws('c')}) AS cells
       FROM report_rows r JOIN man USING (report_file) WHERE row_no >= 2),
r1 AS (SELECT *, last_value(CASE WHEN len(cells) = 14 THEN cells[1] END IGNORE NULLS)
         OVER (PARTITION BY report_file ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS zone_now
       FROM r0),
r2 AS (SELECT report_file, row_no, file_year, start_month,
         CASE WHEN len(cells) = 14 THEN cells ELSE list_prepend(zone_now, cells) END AS cells
       FROM r1 WHERE len(cells) IN (13, 14)),
rm AS (SELECT report_file, row_no, cells[1] AS zone, cells[2] AS sub_division,
         make_date(file_year, start_month + i, 1) AS month,
         {num('cells[3 * i + 3]')} AS actual, {num('cells[3 * i + 4]')} AS normal,
         {num('cells[3 * i + 5]')} AS reported_departure
       FROM r2, range(0, 4) t(i) WHERE start_month + i <= 12)"""

RAIN_MONTH_ROWS_SQL = _RAIN_ROWS_SQL + "\nSELECT * FROM rm"

RAIN_HEADER_COLUMNS_SQL = f"""WITH man AS (SELECT file AS report_file FROM report_manifest WHERE kind = 'rainfall'),
h AS (SELECT report_file,
        max(CASE WHEN row_no = 0 THEN list_transform(cells, lambda c: {trim_ws('c')}) END) AS h0,
        max(CASE WHEN row_no = 1 THEN list_transform(cells, lambda c: {trim_ws('c')}) END) AS h1
      FROM report_rows JOIN man USING (report_file) WHERE row_no IN (0, 1) GROUP BY ALL),
e AS (SELECT report_file, h1,
        flatten(list_transform(h0, lambda c, i: list_transform(range(CASE WHEN i <= 2 THEN 1 ELSE 3 END), lambda x: c))) AS e0
      FROM h),
p AS (SELECT report_file, e0, h1, unnest(range(1, least(len(e0), len(h1)) + 1)) AS position FROM e
      WHERE e0 IS NOT NULL AND h1 IS NOT NULL)
SELECT report_file, CAST(position AS INT) AS position,
  concat_ws(' ', nullif(e0[position], ''), nullif(h1[position], '')) AS name
FROM p"""

BUILD_RAINFALL_SQL = _RAIN_ROWS_SQL + f""",
br AS (SELECT DISTINCT {trim_ws('sub_division')} AS sub, state FROM region_bridge),
matched AS (SELECT rm.*, br.state FROM rm JOIN br ON {trim_ws('rm.sub_division')} = br.sub),
agg AS (SELECT state, month, sum(CAST(actual AS DECIMAL(28,6))) AS sa, count(actual) AS ka,
        sum(CAST(normal AS DECIMAL(28,6))) AS sn, count(normal) AS kn, count(*) AS k FROM matched GROUP BY ALL),
months AS (SELECT DISTINCT make_date(year, start_month + i, 1) AS month
           FROM report_manifest, range(0, 4) t(i) WHERE kind = 'rainfall' AND start_month + i <= 12),
grid AS (SELECT s.state, months.month FROM (SELECT DISTINCT state FROM matched) s CROSS JOIN months),
g AS (SELECT grid.*, sa, ka, sn, kn, coalesce(k, 0) AS k FROM grid LEFT JOIN agg USING (state, month))
SELECT state, month,
  CASE WHEN k = 0 THEN 0 WHEN ka > 0 THEN {div_round2_even('sa', 'ka')} END AS rain_actual,
  CASE WHEN k = 0 THEN 0 WHEN kn > 0 THEN {div_round2_even('sn', 'kn')} END AS rain_normal,
  CASE WHEN k = 0 THEN 0 WHEN ka = 0 OR kn = 0 THEN NULL WHEN sn = 0 THEN 0
       ELSE {div_round2_even('100 * (sa * kn - sn * ka)', 'ka * sn')} END AS rain_departure
FROM g"""

UNMAPPED_SUBDIVISIONS_SQL = _RAIN_ROWS_SQL + f"""
SELECT sub_division, count(DISTINCT (report_file, row_no)) AS n_rows FROM rm
WHERE NOT EXISTS (SELECT 1 FROM region_bridge b WHERE {trim_ws('b.sub_division')} = {trim_ws('rm.sub_division')})
GROUP BY ALL"""

_EXPORT_HEAD_SQL = """WITH h AS (SELECT m.file, m.year, len(r.cells) AS n_cells FROM report_manifest m
  LEFT JOIN report_rows r ON r.report_file = m.file AND r.row_no = 0 WHERE m.kind = 'exports')"""

EXPORT_FILE_REJECTS_SQL = _EXPORT_HEAD_SQL + """
SELECT file, CAST(n_cells AS INT) AS n_cells FROM h WHERE n_cells IS NULL OR n_cells <> 7"""

BUILD_EXPORTS_SQL = _EXPORT_HEAD_SQL + f""",
names(name, num) AS (VALUES ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5),
  ('june', 6), ('july', 7), ('august', 8), ('september', 9), ('october', 10), ('november', 11), ('december', 12)),
r AS (SELECT rr.report_file, h.year, {trim_ws('rr.cells[1]')} AS month_name, rr.cells
      FROM report_rows rr JOIN h ON h.file = rr.report_file WHERE h.n_cells = 7 AND rr.row_no > 0),
y AS (SELECT r.*, nm.num, CAST(CASE WHEN nm.num >= 4 THEN year - 1 ELSE year END AS INT) AS fy
      FROM r LEFT JOIN names nm ON nm.name = lower(r.month_name))
SELECT report_file, month_name, fy AS year, CASE WHEN num IS NOT NULL THEN make_date(fy, num, 1) END AS month,
  {num('cells[2]')} AS soybean, {num('cells[3]')} AS rapeseed, {num('cells[4]')} AS groundnut,
  {num('cells[5]')} AS rice_bran, {num('cells[6]')} AS castor, {num('cells[7]')} AS total
FROM y"""

