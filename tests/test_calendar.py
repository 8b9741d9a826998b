import datetime as dt

import pytest
from pyspark.sql import functions as F

from beaconflow.functions.calendar import parse_day_argument, sunday_week_of_year
from beaconflow.operators.dimensions import date_rows


def test_week_numbers(spark):
    days = {"2019-04-25": 17, "2019-04-28": 18, "2018-12-30": 1, "2021-01-01": 1, "2022-12-31": 53}
    df = spark.createDataFrame([(d,) for d in days], "d string").select("d", sunday_week_of_year(F.to_date("d")).alias("w"))
    assert {r.d: r.w for r in df.collect()} == days


def test_day_argument():
    assert parse_day_argument("2024-02-29") == dt.date(2024, 2, 29)
    for bad in ["2023-02-29", "2026-2-3", "2026-13-01", "yesterday", ""]:
        with pytest.raises(ValueError):
            parse_day_argument(bad)


def test_date_rows(spark):
    df = spark.createDataFrame([(7, dt.date(2019, 4, 25))], "id long, calendar date")
    r = date_rows(df).first()
    assert (r.year, r.season, r.month, r.week, r.day, r.type) == (2019, 2, 4, 17, 25, "day")
