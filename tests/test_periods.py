"""Report months from file names and printed parts."""

import datetime as dt

from pyspark.sql import functions as F

from agripanel.functions.periods import in_span, month_from_file, safe_month


def test_months_from_file_names(spark):
    names = {"a/soya_2021_03_x.html": dt.date(2021, 3, 1), "soya_2021_13_x": None, "soya_0000_01_x": None, "soya_2021_00_x": None, "soya_2021_3_x": None,
             "soya_0001_12_x": dt.date(1, 12, 1), "soya_2021_03_x/other": None, "": None, None: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert dict(rows.select("name", month_from_file("name")).collect()) == names


def test_a_file_name_is_searched_once_to_place_it_in_the_span():
    assert str(in_span(month_from_file("name"))).count("regexp_extract") == 1


def test_months_from_parts(spark):
    parts = {(2020, 2): dt.date(2020, 2, 1), (2020, 0): None, (2020, 13): None, (0, 1): None, (10000, 1): None, (-5, 1): None, (9999, 12): dt.date(9999, 12, 1),
             (None, 1): None, (2020, None): None}
    rows = spark.createDataFrame(list(parts), "y int, m int")
    assert {(y, m): d for y, m, d in rows.select("y", "m", safe_month(F.col("y"), F.col("m"))).collect()} == parts


def test_the_span_has_its_first_and_last_month(spark):
    months = [dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), None]
    rows = spark.createDataFrame([(m,) for m in months], "m date")
    assert [r[0] for r in rows.select(in_span("m")).collect()] == [False, True, True, False, False]
