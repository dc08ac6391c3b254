"""Current prices from a stream, price history, reconciled prices and saved tables, on rows built here."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from agripanel.plans import national, quotes, reports
from agripanel.session import save_tables, saved_path
from agripanel.streaming import quotes as stream

SCHEMA = ("quote_id long, commodity string, month_name string, year string, state string, market string, price string, "
          "prev_month_price string, prev_year_price string, scraped_at timestamp")


def quote(quote_id, price, day, month="May", year="2021", market="A", before=None, year_before=None, state="X", crop="soybean"):
    return (quote_id, crop, month, year, state, market, price, before, year_before, dt.datetime(2021, 6, 1) + dt.timedelta(days=day))


# Made up: revisions, a late old row, ties, copies and rows that cannot be used.
ROWS = [quote(1, "1,000", 0), quote(2, "1010", 9), quote(3, "990", 3), quote(3, "990", 3), quote(4, "1020", 9),
        quote(5, "-", 20), quote(6, "0", 21), quote(7, "500", 22, market=" "), quote(8, "500", 23, month="Mayy"), quote(9, "500", 24, state=" average "),
        quote(10, "700", 1, market="B "), quote(11, "700", 2, market="b"), quote(12, "1010", 30, month="june")]


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_keeps_the_latest_price_whatever_the_order_and_restarts(spark, monkeypatch, seed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, *places = (os.path.join(root, x) for x in ("in", "prices", "rejects", "progress"))
    rows = random.Random(seed).sample(ROWS, len(ROWS))
    schema = spark.createDataFrame([], SCHEMA).schema
    merge, calls = stream.merge_changes, []

    def stops_after_merging(batch, table):
        merge(batch, table)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made-up failure after the rows were saved")

    monkeypatch.setattr(stream, "merge_changes", stops_after_merging)
    for at in range(0, len(rows), 5):
        spark.createDataFrame(rows[at:at + 5], schema).coalesce(1).write.mode("append").parquet(source)
        try:
            got = stream.follow_quotes(spark, source, schema, *places)
        except Exception as failed:
            assert "made-up failure" in str(failed)
            got = stream.follow_quotes(spark, source, schema, *places)
    assert len(calls) > 2
    want = quotes.current_prices(spark.createDataFrame(ROWS, schema))
    assert sorted(got.select(want.columns).collect()) == sorted(want.collect())
    first = got.where("market = 'A' and month = '2021-05-01'").first()
    assert (first["price"], first["quote_id"], first["first_price"], first["n_quotes"]) == (1020, 4, 1000, 4)
    rejects = {r["quote_id"]: r["reason"] for r in spark.read.parquet(places[1]).collect()}
    assert rejects == {5: "no_price", 6: "no_price", 7: "no_market", 8: "no_month"}


def test_history_has_a_period_for_every_change_of_price(spark):
    rows = [quote(1, "100", 0), quote(2, "100", 6), quote(3, "103", 48), quote(4, "100", 60), quote(5, "99", 60), quote(6, "99", 70)]
    history = quotes.price_history(spark.createDataFrame(rows, SCHEMA).repartition(3))
    day = lambda x: x and (x - dt.datetime(2021, 6, 1)).days
    got = [(r["version"], r["price"], r["quote_id"], day(r["valid_from"]), day(r["valid_to"])) for r in history.orderBy("version").collect()]
    assert got == [(1, 100, 1, 0, 48), (2, 103, 3, 48, 60), (3, 99, 5, 60, None)]
    stood = lambda d: [r["price"] for r in quotes.prices_as_of(history, dt.datetime(2021, 6, 1) + dt.timedelta(days=d)).collect()]
    assert (stood(-1), stood(0), stood(47), stood(48), stood(99)) == ([], [100], [100], [103], [99])


def test_later_reports_stand_in_for_a_missing_price(spark):
    rows = [quote(1, "200", 0, "May", "2021", before="90", year_before="50"), quote(2, "-", 5, "April", "2021"),
            quote(3, "220", 9, "June", "2021", before="180"), quote(4, "1", 99, "May", "2022", year_before="250"), quote(5, "", 99, "June", "2021", before="190")]
    got = {r["month"]: tuple(r)[3:] for r in quotes.reconcile_prices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[dt.date(2021, 5, 1)] == (200, 190, 250, 200, "own", pytest.approx(100 * 60 / 190))
    assert got[dt.date(2021, 4, 1)] == (None, 90, None, 90, "next_month", 0)
    assert got[dt.date(2020, 5, 1)] == (None, None, 50, 50, "next_year", 0)
    assert set(got) == {dt.date(2020, 5, 1), dt.date(2021, 4, 1), dt.date(2021, 5, 1), dt.date(2021, 6, 1), dt.date(2022, 5, 1)}


def test_witnesses_of_copies_gaps_and_rows_without_crop_or_market(spark):
    # Made up: a copied row, a later one without prices, and rows that lack their crop or market.
    rows = [quote(1, "100", 0, before="90"), quote(1, "100", 0, before="90"), quote(2, None, 9, before="-"),
            quote(3, "110", 9, before="0", crop=None), quote(4, "120", 5, market=None)]
    prices = quotes.reconcile_prices(spark.createDataFrame(rows, SCHEMA))
    got = {(r["commodity"], r["market"], r["month"].month): (r["price"], r["source"]) for r in prices.collect()}
    assert got == {("soybean", "A", 5): (100, "own"), ("soybean", "A", 4): (90, "next_month"), (None, "A", 5): (110, "own")}


def test_report_rows_are_not_multiplied_before_they_are_shuffled(spark):
    prices = quotes.reconcile_prices(spark.createDataFrame(ROWS, SCHEMA))
    plan = prices._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Generate" not in plan.rpartition("Exchange")[2]


def test_constant_prices_have_no_season(spark):
    months = [(m, dt.date(2020 + i // 12, i % 12 + 1, 1), p) for i in range(60) for m, p in [("flat", 7.0), ("peak", 20.0 if i % 12 == 3 else 10.0)]]
    rows = spark.createDataFrame([("soybean", *r) for r in months], "commodity string, market string, month date, price double")
    got = {(r["market"], r["month_num"]): r for r in quotes.seasonal_profile(rows).collect()}
    assert all(got["flat", m]["seasonal_index"] == pytest.approx(100) and got["flat", m]["n_years"] == 4 for m in range(1, 13))
    assert got["peak", 4]["seasonal_index"] == pytest.approx(2 * got["peak", 5]["seasonal_index"])
    short = quotes.seasonal_profile(rows.where("month < '2021-06-01'")).where("market = 'flat'").collect()
    assert len(short) == 12 and all(r["seasonal_index"] is None for r in short)


def test_hidden_prices_are_filled_from_the_others(spark):
    rows = [("m", dt.date(2021, i + 1, 1), p) for i, p in enumerate([100.0, 110.0, 150.0])] + [("n", dt.date(2021, 1, 1), 104.0)]
    df = spark.createDataFrame([("soybean", *r) for r in rows], "commodity string, market string, month date, price double")
    got = {r["method"]: tuple(r)[2:] for r in quotes.fill_accuracy(df).collect()}
    rmse = lambda *e: round((sum(x * x for x in e) / len(e)) ** 0.5, 4)
    assert got["carry"][:3] == (3, 1, rmse(10, 10, 40)) and got["market_mean"][:3] == (3, 1, rmse(30, 15, 45))
    assert got["month_median"] == (2, 2, 4.0, round(50 * (4 / 100 + 4 / 104), 4))


def test_crop_figures_in_too_large_a_unit_are_multiplied(spark):
    rows = [("s", 2020 + i, a, p, 1.0) for i, (a, p) in enumerate([(500.0, 9.0), (520.0, 0.0), (5.1, 0.0), (0.0, 0.0)])]
    rows += [("one", 2020, 3.0, 100.0, 1.0), ("one", 2021, 0.0, 1.0, 1.0)]
    annual = spark.createDataFrame(rows, "state string, year int, area double, production double, crop_yield double")
    got = {(r["state"], r["year"]): (r["area"], r["production"], r["corrected"]) for r in national.repair_crop_units(annual).collect()}
    assert [got["s", y][0] for y in range(2020, 2024)] == [500, 520, pytest.approx(510), 0]
    assert [got["s", y][2] for y in range(2020, 2024)] == [False, False, True, False]
    assert got["one", 2020] == (3, 100, False) and got["one", 2021] == (0, 100, True)


def test_a_repeated_year_without_a_total_keeps_the_real_one(spark):
    sheet = spark.createDataFrame([(1, "2021-2022", "1,200"), (2, "2022-2023", "2400"), (3, "2022-2023 (P)", "n.a."), (4, "2023-2024", "n.a."), (5, "note", "7")],
                                  "row_no int, label string, total string")
    got = {r["month"]: r["imports"] for r in national.build_imports(sheet).collect()}
    assert (got[dt.date(2022, 1, 1)], got[dt.date(2023, 1, 1)], got[dt.date(2024, 1, 1)]) == (100, 200, 200)


def test_header_names_need_both_rows(spark):
    rows = spark.createDataFrame([("a", 0, ["Region", " Zone ", "January"]), ("a", 1, ["", "Name", "Actual", "Normal"]), ("b", 1, ["x", "y"]), ("c", 0, ["x"])],
                                 "report_file string, row_no int, cells array<string>")
    manifest = spark.createDataFrame([(f, "rainfall", 2021, 1) for f in "abc"], "file string, kind string, year int, start_month int")
    got = sorted(tuple(r) for r in reports.rain_header_columns(rows, manifest).collect())
    assert got == [("a", 1, "Region"), ("a", 2, "Zone Name"), ("a", 3, "January Actual"), ("a", 4, "January Normal")]


def test_saved_tables_are_replaced_together_or_not_at_all(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = lambda n: lambda: spark.range(n)
    save_tables(spark, folder, {"a": one(1), "b": one(2)})
    with pytest.raises(Exception, match="made-up"):
        save_tables(spark, folder, {"a": one(5), "b": lambda: spark.range(1).select(F.raise_error(F.lit("made-up")))})
    assert [spark.read.parquet(saved_path(spark, folder, n)).count() for n in "ab"] == [1, 2]
    got = save_tables(spark, folder, {"a": one(3), "b": one(4)})
    assert [got[n].count() for n in "ab"] == [3, 4]
    assert not [x for x in os.listdir(os.path.dirname(os.path.dirname(saved_path(spark, folder, "a")))) if x.startswith("staged")]
