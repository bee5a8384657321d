"""Parsing of uploaded feature text."""

import pytest
from pyspark.sql import functions as F

from returnrisk.sources.upload import parse_label, parse_number


@pytest.mark.parametrize(
    "text, ok, value",
    [
        ("12", True, 12.0),
        ("12.0", True, 12.0),
        (" 12 ", True, 12.0),
        ("1.2e+01", True, 12.0),
        ("+3", True, 3.0),
        ("-0.5", True, -0.5),
        (".5", True, 0.5),
        ("", True, None),
        ("   ", True, None),
        ("NaN", True, None),
        ("NULL", True, None),
        ("n/a", True, None),
        ("None", True, None),
        (None, True, None),
        ("1,204.50", False, None),
        ("$35.10", False, None),
        ("inf", False, None),
        ("-Infinity", False, None),
        ("0x1F", False, None),
        ("１２", False, None),
        ("−3.2", False, None),
        ("1e", False, None),
        ("0.5.1", False, None),
        ("1e999", False, None),
        ("7\u00a0", False, None),
    ],
)
def test_parse_number(spark, text, ok, value):
    df = spark.createDataFrame([(text,)], "t string")
    v, good = parse_number(F.col("t"))
    r = df.select(v.alias("v"), good.alias("ok")).first()
    assert r.ok is ok
    assert r.v == value


def test_long_decimal_becomes_nearest_double(spark):
    text = "0." + "0" * 178 + "1"
    v, good = parse_number(F.col("t"))
    r = spark.createDataFrame([(text,)], "t string").select(v.alias("v"), good.alias("ok")).first()
    assert r.ok and r.v == float(text)


@pytest.mark.parametrize("text, ok, value", [("0", True, 0), (" 1 ", True, 1), (None, True, None), ("2", False, None), ("yes", False, None)])
def test_parse_label(spark, text, ok, value):
    v, good = parse_label(F.col("t"))
    r = spark.createDataFrame([(text,)], "t string").select(v.alias("v"), good.alias("ok")).first()
    assert (r.ok, r.v) == (ok, value)
