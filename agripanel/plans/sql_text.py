"""Shared fragments of the reference SQL (DuckDB dialect) that state what the jobs compute.

The reference statements are independent, plain-SQL restatements of a job's
result over the same input tables (registered as views under their names).  The
tests run them in DuckDB and compare with the Spark job.  These helpers render
the recurring cell-parsing expressions so every statement parses text the same
way the Spark functions do.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property, as an RE2 class.
WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A plain decimal number once thousands commas are removed.
DECIMAL_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean_label(x: str) -> str:
    return f"regexp_replace({trim_ws(x)}, '{WS}+', ' ', 'g')"


def num(x: str, typ: str = "DOUBLE") -> str:
    s = f"replace({trim_ws(x)}, ',', '')"
    return f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN TRY_CAST({s} AS {typ}) END)"


def number_class(x: str) -> str:
    t = trim_ws(x)
    s = f"replace({t}, ',', '')"
    return (f"(CASE WHEN {x} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
            f"WHEN lower({t}) IN ('na', '-') THEN 'placeholder' "
            f"WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN 'number' ELSE 'bad' END)")


# Month names and three-letter forms in lower case, with their numbers.
MONTHS_CTE = """months(name, num) AS (VALUES
  ('january', 1), ('february', 2), ('march', 3), ('april', 4), ('may', 5), ('june', 6),
  ('july', 7), ('august', 8), ('september', 9), ('october', 10), ('november', 11), ('december', 12),
  ('jan', 1), ('feb', 2), ('mar', 3), ('apr', 4), ('jun', 6),
  ('jul', 7), ('aug', 8), ('sep', 9), ('oct', 10), ('nov', 11), ('dec', 12))"""

# Exactly capitalised full month names with their numbers.
FULL_MONTHS_CTE = """full_months(name, num) AS (VALUES
  ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('May', 5), ('June', 6),
  ('July', 7), ('August', 8), ('September', 9), ('October', 10), ('November', 11), ('December', 12))"""

SPAN_CTE = """span AS (SELECT CAST(m AS DATE) AS month
  FROM generate_series(DATE '2020-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m))"""

CANON_CTE = """canon AS (SELECT lower(state) AS canon_lower, min(state) AS canon
  FROM (SELECT DISTINCT state FROM state_aliases) GROUP BY 1)"""


def canonical(cleaned: str, alias: str = "a", canon: str = "c") -> str:
    return f"coalesce({alias}.state, {canon}.canon, {cleaned})"


def canonical_joins(cleaned: str, alias: str = "a", canon: str = "c") -> str:
    return (f"LEFT JOIN state_aliases {alias} ON {alias}.alias = {cleaned} "
            f"LEFT JOIN canon {canon} ON {canon}.canon_lower = lower({cleaned})")


def file_month(path: str) -> str:
    pat = r"(?:^|/)([A-Za-z]+)_([0-9]{4})_([0-9]{2})_[^/]*$"
    y = f"TRY_CAST(nullif(regexp_extract({path}, '{pat}', 2), '') AS INT)"
    m = f"TRY_CAST(nullif(regexp_extract({path}, '{pat}', 3), '') AS INT)"
    return f"(CASE WHEN {m} BETWEEN 1 AND 12 THEN make_date({y}, {m}, 1) END)"


def round2_even(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def div_round2_even(num: str, den: str) -> str:
    """``num / den`` rounded to 2 places half to even on the exact value, for decimals of at most 6 places.

    DuckDB divides decimals in floating point, where a tie such as 34.375 can land
    just below the half; the quotient is therefore rounded in 128-bit integers.
    """
    n = f"(CAST(round(({num}) * 1000000) AS HUGEINT) * 100)"
    d = f"CAST(round(({den}) * 1000000) AS HUGEINT)"
    q, r = f"(abs({n}) // abs({d}))", f"(abs({n}) % abs({d}))"
    up = f"CASE WHEN 2 * {r} > abs({d}) OR (2 * {r} = abs({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(sign({n}) * sign({d}) * ({q} + {up}) / 100.0)"


# Quote rows with trimmed market, canonical state, footer flag, report month and
# parsed numbers; one row per quote id.  Needs MONTHS_CTE and CANON_CTE before it.
QUOTES_CTE = f"""q0 AS (SELECT * FROM price_quotes QUALIFY row_number() OVER (PARTITION BY quote_id) = 1),
q1 AS (
  SELECT quote_id, commodity, source_file, scraped_at,
    {trim_ws('market')} AS market,
    {clean_label('state')} AS cleaned_state,
    lower({trim_ws('month_name')}) AS tm,
    {trim_ws('year')} AS ty,
    {num('price')} AS price, {num('prev_month_price')} AS prev_month_price,
    {num('prev_year_price')} AS prev_year_price, {num('change_mom')} AS change_mom,
    {num('change_yoy')} AS change_yoy
  FROM q0),
quotes AS (
  SELECT q1.*,
    CASE WHEN regexp_full_match(ty, '[0-9]{{4}}([.]0)?') AND mo.num IS NOT NULL
         THEN make_date(CAST(substr(ty, 1, 4) AS INT), mo.num, 1) END AS month,
    coalesce(lower(cleaned_state) = 'average', false) AS is_footer,
    {canonical('q1.cleaned_state')} AS state
  FROM q1 LEFT JOIN months mo ON mo.name = q1.tm
  {canonical_joins('q1.cleaned_state')}),
kept AS (
  SELECT * FROM quotes
  WHERE NOT is_footer AND market IS NOT NULL
    AND month BETWEEN DATE '2020-01-01' AND DATE '2024-12-01')"""

PRELUDE = f"WITH {MONTHS_CTE},\n{CANON_CTE},\n{SPAN_CTE},\n{QUOTES_CTE}"
