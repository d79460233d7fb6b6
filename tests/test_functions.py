import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revledger.functions.binary import le_uint, parse_signed
from revledger.functions.codes import statement_date
from revledger.functions.money import display_mark, group_digits, to_major_units


def test_half_even_on_exact_decimal(spark):
    values = ["50", "150", "250", "-250", "-30", "250.000001", "-150", "349.999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_major_units(F.col("v").cast("decimal(38,6)"))).collect()]
    assert got == [0, 2, 2, -2, 0, 3, -2, 3]


@pytest.mark.parametrize(
    "mark, grouping, expected",
    [(" ", True, "-1 234 567"), ("'", True, "-1'234'567"), (None, False, "-1234567"), ("ab", True, "-1'234'567"), ("x", True, "-1'234'567"), ("", True, "-1'234'567")],
)
def test_group_digits(spark, mark, grouping, expected):
    df = spark.createDataFrame([(-1234567,), (0,), (999,)], "n bigint")
    got = [r[0] for r in df.select(group_digits(F.col("n"), mark, grouping)).collect()]
    assert got[0] == expected
    assert got[1] == "0" and got[2] == "999"


def test_display_mark():
    assert display_mark(" ") == " " and display_mark("7") == "'" and display_mark("--") == "'"


def test_base36_dates(spark):
    rows = [
        ("FT0105D1.022", "/in/year=2015/day=0513/FT0105D1.022"),
        ("FT0105d1.022", "/in/year=2015/day=0513/FT0105d1.022"),
        ("FT0102U1.023", "/in/year=2016/day=0301/FT0102U1.023"),
        ("FT010C71.017", "/in/year=2016/day=1207/FT010C71.017"),
        ("FT01?D1.022", "/in/year=2015/day=0513/x"),
        ("FT0105D1.022", "/in/nowhere/FT0105D1.022"),
    ]
    df = spark.createDataFrame(rows, "file_name string, path string")
    got = [r[0] for r in df.select(statement_date(F.col("file_name"), F.col("path"))).collect()]
    assert got == [dt.date(2015, 5, 13), dt.date(2015, 5, 13), None, dt.date(2016, 12, 7), None, None]


def test_little_endian_and_amounts(spark):
    df = spark.createDataFrame([(bytes([0, 0, 0, 0, 0x45, 0, 0, 0, 0x01, 0x01, 0x38, 0]),)], "b binary")
    r = df.select(le_uint(F.col("b"), 4, 4), le_uint(F.col("b"), 8, 2), le_uint(F.col("b"), 10, 2)).first()
    assert tuple(r) == (69, 257, 56)
    t = spark.createDataFrame([("   -1250",), ("  ",), ("12a",), ("+7",), ("0",)], "t string")
    assert [r[0] for r in t.select(parse_signed(F.col("t"))).collect()] == [-1250, None, None, 7, 0]
