"""Markets whose prices move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.plans.prices import CLEAN_TARGET_PRICES_SQL
from agripanel.plans.quotes import CURRENT_PRICES_SQL

NEIGHBOURS, LEAST_MONTHS = 5, 24
# Markets of a state are compared in blocks of about this many, so that no task holds a large state whole.
BLOCK = 512
LINK_SCHEMA = "state string, market string, neighbour string, correlation double, n_months long"


def monthly_changes(prices: DataFrame) -> DataFrame:
    """Each market's relative price changes as an array of (``at``, ``change``), ``at`` being a running month number."""
    number = (F.year("month") * 12 + F.month("month")).alias("at")
    order = Window.partitionBy("market").orderBy("at")
    rows = prices.select("market", number, F.col("price").cast("double").alias("price"))
    change = F.when(F.lag("at").over(order) == F.col("at") - 1, F.try_divide("price", F.lag("price").over(order)) - 1)
    return (rows.select("market", "at", change.alias("change")).where("change is not null")
            .groupBy("market").agg(F.collect_list(F.struct("at", "change")).alias("changes")))


def change_matrix(series: pd.Series, months: dict[int, int]) -> np.ndarray:
    """One row per market and one column per month, NaN where a month has no change."""
    table = np.full((len(series), len(months)), np.nan)
    for row, changes in zip(table, series, strict=True):
        for c in changes:
            row[months[c["at"]]] = c["change"]
    return table


def correlations(a: np.ndarray, b: np.ndarray, least_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``a`` with every row of ``b`` over the months that both have, and their number.

    It is NaN for too few months and where one side does not vary over them.
    """
    in_a, in_b = (np.isfinite(t).astype(float) for t in (a, b))
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    n = in_a @ in_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_a, mean_b = a @ in_b.T / n, in_a @ b.T / n
        square_a, square_b = (a * a) @ in_b.T / n, in_a @ (b * b).T / n
        var_a, var_b = square_a - mean_a ** 2, square_b - mean_b ** 2
        r = (a @ b.T / n - mean_a * mean_b) / np.sqrt(var_a * var_b)
        # Equal changes leave no more than a rounding error of their squares.
        varies = (var_a > 1e-12 * square_a) & (var_b > 1e-12 * square_b)
    return np.where((n >= least_months) & varies, np.clip(r, -1, 1).round(6), np.nan), n


def market_links(prices: DataFrame, states: DataFrame, neighbours: int = NEIGHBOURS, least_months: int = LEAST_MONTHS,
                 block: int = BLOCK) -> DataFrame:
    """For each market the markets of its state whose monthly price changes go most closely with its own.

    ``prices`` has ``market``, ``month`` and ``price``; ``states`` one row per market with its ``state``.
    Each pair of blocks of a state's markets is one group: it compares all its pairs by matrix products and
    passes on only the best few of every market.  Equal correlations go by the neighbour's name.
    """
    series = monthly_changes(prices).join(states.where("state is not null").select("market", "state"), "market")
    blocks = series.groupBy("state").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("market"), F.col("blocks")).cast("int")
    dealt = series.join(blocks, "state").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("state", "market", "changes", "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def best(names: np.ndarray, others: np.ndarray, r: np.ndarray, n: np.ndarray) -> Iterator[pd.DataFrame]:
        order = np.argsort(-r, axis=1, kind="stable")[:, :neighbours]  # NaN comes last; names are in order
        row = np.repeat(np.arange(len(names)), order.shape[1])
        column = order.ravel()
        found = pd.DataFrame({"market": names[row], "neighbour": others[column], "correlation": r[row, column], "n_months": n[row, column].astype("int64")})
        yield found[found["correlation"].notna()]

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        state, first, second = key
        rows = rows.sort_values("market")
        months = {at: i for i, at in enumerate(sorted({c["at"] for s in rows["changes"] for c in s}))}
        a, b = rows[rows["own"] == first], rows[rows["own"] == second]
        r, n = correlations(change_matrix(a["changes"], months), change_matrix(b["changes"], months), least_months)
        a, b = a["market"].to_numpy(), b["market"].to_numpy()
        if first == second:
            r = np.where(np.tri(len(a), dtype=bool), r.T, r)  # the same value in both directions
            np.fill_diagonal(r, np.nan)
            found = [*best(a, a, r, n)]
        else:
            found = [*best(a, b, r, n), *best(b, a, r.T, n.T)]
        return pd.concat(found).assign(state=state)[["state", "market", "neighbour", "correlation", "n_months"]]

    found = dealt.groupBy("state", "first", "second").applyInPandas(compare, LINK_SCHEMA)
    place = F.row_number().over(Window.partitionBy("market").orderBy(F.desc("correlation"), "neighbour"))
    return found.withColumn("position", place).where(F.col("position") <= neighbours).select(
        "state", "market", "position", "neighbour", "correlation", "n_months")


# Reference SQL (DuckDB), used by the tests.
MARKET_LINKS_SQL = f"""WITH s AS (SELECT DISTINCT market, state FROM ({CLEAN_TARGET_PRICES_SQL}) WHERE state IS NOT NULL),
p AS (SELECT market, month, price FROM ({CURRENT_PRICES_SQL}) WHERE commodity = 'soybean'),
c AS (SELECT s.state, a.market, a.month, a.price / b.price - 1 AS change FROM p a JOIN s USING (market)
      JOIN p b ON b.market = a.market AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)),
r AS (SELECT a.state, a.market, b.market AS neighbour, round(corr(a.change, b.change), 6) AS correlation, count(*) AS n_months
      FROM c a JOIN c b ON a.state = b.state AND a.month = b.month AND a.market <> b.market GROUP BY ALL
      HAVING count(*) >= {LEAST_MONTHS} AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT state, market, CAST(row_number() OVER w AS INT) AS position, neighbour, correlation, n_months FROM r
WINDOW w AS (PARTITION BY market ORDER BY correlation DESC, neighbour) QUALIFY row_number() OVER w <= {NEIGHBOURS}"""
