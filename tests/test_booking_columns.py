"""Edge cases of the booking key and the raw features, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paxcast.functions import booking_columns as bc


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


KEY_CASES = [
    ("abc123", "1/2/2018", "ABC123#01022018"),
    ("ABC123", "01/02/18", "ABC123#01022018"),
    (" abc123", "1/2/18", "ABC123#01022018"),
    ("abc123 ", "1/2/18", "ABC123 #01022018"),
    ("abc123", "1/2/1999", "ABC123#01022099"),
    ("abc123", "1/2/2018 10:45", "ABC123#01022045"),
    ("abc123", "123/2/18", "ABC123#123022018"),
    ("012345", "31/12/17", "012345#31122017"),
    ("abc123", "1/2", None),
    (None, "1/2/18", None),
    ("abc123", None, None),
    ("abc123", "", None),
    ("\tabc123", "1/2/18", "ABC123#01022018"),
]


def test_booking_key_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in KEY_CASES], "loc string, d string")
    got = [r[0] for r in df.select(bc.booking_key("loc", "d")).collect()]
    assert got == [k for _, _, k in KEY_CASES]


def test_day_month_quarter(spark):
    df = _one_col(spark, ["31/3/2018", "01/04/18", "x", "2018-04-01", " 7 / 13 /2018", "5/0/18", None])
    got = df.select(bc.departure_day("v").alias("d"), bc.departure_month("v").alias("m")) \
        .withColumn("q", bc.quarter_of_month("m")).collect()
    assert [tuple(r) for r in got] == [(31, 3, 1), (1, 4, 2), (None, None, None), (None, None, None),
                                       (7, 13, 5), (5, 0, 0), (None, None, None)]


def test_route_od(spark):
    df = _one_col(spark, ["AAABBB-XX1-Y", "AAABBB", "-XX1", None, "aaa bbb-x"])
    assert [r[0] for r in df.select(bc.route_od("v")).collect()] == ["AAABBB", "AAABBB", "", None, "aaa bbb"]


def test_pax_band(spark):
    df = _one_col(spark, [0, 1, 20, 21, 100, 101, 200, 201, -5, None], "bigint")
    got = [r[0] for r in df.select(bc.pax_band("v")).collect()]
    assert got == [None, "0-20", "0-20", "20-30", "90-100", "100-200", "100-200", None, None, None]


def test_flown_label(spark):
    df = _one_col(spark, ["FLOWN", "flown", " FLOWN ", "CANCELLED", "NO SHOW", None])
    assert [r[0] for r in df.select(bc.flown_label("v")).collect()] == [1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("flag,expected", [(1, "FLOWN"), (0, "CANCELLED"), (None, "CANCELLED")])
def test_decode(spark, flag, expected):
    df = spark.createDataFrame([(flag,)], "f int")
    assert df.select(bc.decode_status("f")).first()[0] == expected


def test_expressions_stay_in_the_jvm(spark):
    df = _one_col(spark, ["1/2/2018"]).select(bc.booking_key(F.lit("a"), "v"), bc.departure_month("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
