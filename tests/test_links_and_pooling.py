"""Markets that move together, one model for all markets and state forecasts, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from agripanel.plans import links, pooled


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def price_rows(seed=3):
    """Made up: 14 markets of two states, one without a state, with gaps, a steady price and a short series."""
    rng, rows = np.random.default_rng(seed), []
    common = rng.normal(size=40)
    for k in range(14):
        prices = 100 * np.exp(np.cumsum(0.02 * (common * (k % 3) + rng.normal(size=40))))
        if k == 4:
            prices[:] = 70
        for i in range(20 if k == 5 else 40):
            if rng.random() > 0.05:
                rows.append((f"m{k:02}", month(i), float(prices[i])))
    states = [(f"m{k:02}", None if k == 13 else "x" if k < 10 else "y") for k in range(14)]
    return rows, states


def plain_links(rows, states):
    """The same by comparing every two markets."""
    price, state = {(m, t): p for m, t, p in rows}, dict(states)
    before = lambda t: dt.date(t.year - (t.month == 1), (t.month - 2) % 12 + 1, 1)
    change = {}
    for (m, t), p in price.items():
        if (m, before(t)) in price:
            change.setdefault(m, {})[t] = p / price[m, before(t)] - 1
    out = []
    for m in change:
        found = []
        for o in change:
            both = sorted(set(change[m]) & set(change[o]))
            a, b = [change[m][t] for t in both], [change[o][t] for t in both]
            if o != m and state[m] and state[m] == state[o] and len(both) >= 24 and np.ptp(a) > 0 and np.ptp(b) > 0:
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 6), o, len(both)))
        out += [(state[m], m, i, o, -r, n) for i, (r, o, n) in enumerate(sorted(found)[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [512, 3])
def test_links_equal_a_comparison_of_every_two_markets(spark, block):
    rows, states = price_rows()
    prices = spark.createDataFrame(rows, "market string, month date, price double").repartition(3)
    known = spark.createDataFrame(states, "market string, state string")
    got = sorted(map(tuple, links.market_links(prices, known, block=block).collect()))
    want = plain_links(rows, states)
    assert [r[:4] + r[5:] for r in got] == [r[:4] + r[5:] for r in want] and {r[1] for r in got}.isdisjoint({"m04", "m05", "m13"})
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], abs=1.5e-6)
    assert links.market_links(prices.limit(0), known).count() == 0


def seasonal_panel(spark, changed=False):
    """Made up: 12 markets that share a yearly pattern; one lacks all drivers, one ends early, one has no price."""
    rng, rows = np.random.default_rng(8), []
    for k in range(12):
        for i in range(60):
            price = 1000 * (k + 1) * float(np.exp(0.2 * np.sin(i * np.pi / 6) + 0.01 * rng.normal()))
            drivers = [None if k == 0 else float(rng.uniform(1, 9)) for _ in pooled.DRIVERS]
            if k == 11 or (k == 10 and 40 <= i < 48):
                price = None
            if changed and i >= 48:
                price, drivers = 5.0, [1e9] * len(drivers)
            rows.append((f"m{k:02}", month(i), price, *drivers))
    return spark.createDataFrame(rows, f"market string, month date, price double, {', '.join(f'{d} double' for d in pooled.DRIVERS)}").repartition(3)


def test_pooled_model_learns_a_shared_yearly_pattern(spark):
    rows = pooled.pooled_forecast(seasonal_panel(spark)).collect()
    assert len(rows) == 12 * 12 and {r["month"] for r in rows} == {month(i) for i in range(48, 60)}
    assert {r["market"] for r in rows if r["forecast"] is None} == {r["market"] for r in rows if r["last_price"] is None} == {"m11"}
    share = lambda c: np.sqrt(np.mean([(r[c] / r["actual"] - 1) ** 2 for r in rows if r["actual"]]))
    assert share("forecast") < 0.05 < share("last_price")


def test_pooled_forecast_knows_nothing_later(spark):
    one, two = ({(r["market"], r["month"]): r["forecast"] for r in pooled.pooled_forecast(seasonal_panel(spark, c)).collect()} for c in (False, True))
    assert one.keys() == two.keys()
    assert all(v is None and two[k] is None or v == pytest.approx(two[k], rel=1e-9) for k, v in one.items())
