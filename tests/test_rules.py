"""Parsing, country keys and indicator thresholds on both sides of every
boundary, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from gridscore.functions import indicators as ind
from gridscore.functions.numbers import is_unparseable, parse_count, parse_number
from gridscore.operators.cleaning import with_country_key


@pytest.mark.parametrize("raw,expected", [
    ("17.2%", 17.2), ("17.20%", 17.2), ("7 676", 7676.0), (" 299 ", 299.0), ("-", None),
    ("", None), (None, None), ("n/a", None), ("-12.5", -12.5), ("+3", 3.0), (".5", None),
    ("5.", None), ("1,000", None), ("\t42\n", 42.0),
])
def test_parse_number(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(parse_number("v").alias("x")).first()["x"] == expected


@pytest.mark.parametrize("raw,expected", [("3", 3), ("3.0", 3), ("2.5", None), ("-", None)])
def test_parse_count(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(parse_count("v").alias("x")).first()["x"] == expected


@pytest.mark.parametrize("raw,expected", [("n/a", True), ("-", False), ("", False), (None, False),
                                          ("12%", False), ("abc", True), ("1.2.3", True)])
def test_unparseable(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(is_unparseable("v").alias("x")).first()["x"] == expected


def test_country_key_rule(spark):
    aliases = spark.createDataFrame([("USA", "United States"), ("GERMANY", "Germany")],
                                    "alias string, canonical string")
    rows = [(" USA  ",), ("USA",), ("usa",), ("Germany ",), ("",), ("   ",), (None,), ("N/A",)]
    df = spark.createDataFrame(rows, "country string")
    got = [r["country_key"] for r in
           with_country_key(df, aliases).orderBy(F.monotonically_increasing_id()).collect()]
    keyed = {r[0]: k for r, k in zip(rows, got)}
    assert keyed == {" USA  ": "United States", "USA": "United States", "usa": "usa",
                     "Germany ": "Germany", "": None, "   ": None, None: None, "N/A": "N/A"}


def _rate(spark, expr_sql, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.selectExpr(expr_sql).collect()]


def test_demand_gap_boundaries(spark):
    rows = [(1000.0, 1100.1), (1000.0, 1100.0), (1099.9, 1000.0), (1100.0, 1000.0),
            (None, 5.0), (5.0, None)]
    got = _rate(spark, ind.demand_gap_outlook("c", "g"), rows, "c double, g double")
    assert got == [-1, 0, 0, 1, -1, -1]


def test_hydro_boundaries(spark):
    rows = [(None, 5.0), (99.9, None), (100.0, 0.1), (100.0, 500.0), (100.0, None), (100.0, 0.0)]
    got = _rate(spark, ind.hydro_outlook("g", "c"), rows, "g double, c double")
    assert got == [-1, -1, 0, 0, 1, 1]


def test_capacity_boundaries(spark):
    rows = [(None,), (0.0,), (9.9,), (10.0,), (99.9,), (100.0,)]
    assert _rate(spark, ind.capacity_outlook("m", 10.0), rows, "m double") == [-1, 0, 0, 1, 1, 1]
    assert _rate(spark, ind.capacity_outlook("m", 100.0), rows, "m double") == [-1, 0, 0, 0, 0, 1]


def test_nuclear_boundaries(spark):
    rows = [(0,), (None,), (1,), (2,), (3,)]
    assert _rate(spark, ind.construction_outlook("r"), rows, "r int") == [-1, -1, 0, 0, 1]
    assert _rate(spark, ind.construction_outlook("r", null_is_poor=False), rows, "r int") == \
        [-1, None, 0, 0, 1]


def test_gas_boundaries(spark):
    rows = [(0.0,), (19.9,), (None,), (20.0,), (49.9,), (50.0,)]
    assert _rate(spark, ind.reserves_outlook("y"), rows, "y double") == [-1, -1, -1, 0, 0, 1]
