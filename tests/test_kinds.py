"""Value kinds on awkward cells."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ironledger.functions import kinds as K


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("x")).collect()[0]["x"]


@pytest.mark.parametrize("cell,expected", [
    ("12.9", 12), ("-2.9", -2), ("1e3", 1000), ("5d", None), ("nan", None), ("inf", None), ("", None),
    (None, None), ("\t 42 \t", 42), ("abc", None), ("1_000", None), ("+7", 7),
])
def test_int_kind(spark, cell, expected):
    assert one(spark, K.int_kind, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ("12.5", Decimal("12.5000")), ("2.00005", Decimal("2.0001")), ("-2.00005", Decimal("-2.0001")),
    ("1e3", Decimal("1000.0000")), ("nan", None), ("5d", None), ("100000000", None), ("99999999.9999",
                                                                                         Decimal("99999999.9999")),
])
def test_dec_kind(spark, cell, expected):
    assert one(spark, K.dec_kind, cell) == expected


def test_nonzero_kind(spark):
    assert one(spark, K.nonzero_kind, "0") is None
    assert one(spark, K.nonzero_kind, "-3") == Decimal("-3.0000")


@pytest.mark.parametrize("cell,expected", [
    ("1704103200", dt.datetime(2024, 1, 1, 10, 0)), ("0", None), ("", None), ("-1", dt.datetime(1969, 12, 31, 23, 59, 59)),
    ("1704103200000", None), ("1704103200.7", dt.datetime(2024, 1, 1, 10, 0)),
])
def test_epoch_kind(spark, cell, expected):
    assert one(spark, K.epoch_kind, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ("2024-1-5", dt.date(2024, 1, 5)), ("2024-02-30", None), ("not-a-date", None), ("00/00/0000", None),
    ('"2024-03-04"', dt.date(2024, 3, 4)), ("2024-03-04 10:11:12", dt.date(2024, 3, 4)), ("0000-01-01", None),
    ("2024-1-5 9:00", None),
])
def test_date_kind(spark, cell, expected):
    assert one(spark, K.date_kind, cell) == expected


@pytest.mark.parametrize("cell,expected", [
    ('"2024-01-22 12:00:00"', dt.datetime(2024, 1, 22, 12, 0)), ("2024-1-2", dt.datetime(2024, 1, 2)),
    ("junk", None),
])
def test_datetime_kind(spark, cell, expected):
    assert one(spark, K.datetime_kind, cell) == expected


@pytest.mark.parametrize("cell,expected", [("1", True), ("1.0", True), ("0", False), ("", False), (None, False),
                                           ("2", False)])
def test_flag_kind(spark, cell, expected):
    assert one(spark, K.flag_kind, cell) is expected


def test_trim_matches_python_strip(spark):
    cell = "　\t name  \n"
    assert one(spark, K.blank_null, cell) == cell.strip()
    assert one(spark, K.blank_null, " \t ") is None


def test_long_fractions_are_neither_rounded_up_nor_twice(spark):
    from ironledger.functions.kinds import dec_kind, int_kind

    row = spark.createDataFrame([("12.99999999999", "1.00004999999999999999")], "i string, d string").select(
        int_kind(F.col("i")), dec_kind(F.col("d"))).first()
    assert row[0] == 12
    assert str(row[1]) == "1.0000"
