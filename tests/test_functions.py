import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudscope.functions import (
    decode_label,
    month_year_to_year,
    parse_money,
    parse_timestamp,
    refund_flag,
    round_half_even,
    weekday_monday0,
    zip_code,
    zip_or_zero,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_decode_label(spark):
    vals = ["Yes", " YES\t", "yes", "No", "no\t", "maybe", "", "y es", None, "\nyes \n"]
    got = [r[0] for r in one_col(spark, vals).select(decode_label("v")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]


def test_parse_money_strict_and_lenient(spark):
    df = one_col(spark, ["$1,234.56", "$-77.00", None, "nan", "$0", "$16,251.96"])
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert got == [1234.56, -77.0, None, None, 0.0, 16251.96]
    bad = one_col(spark, ["abc"])
    assert bad.select(parse_money("v", lenient=True)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(parse_money("v")).collect()


def test_parse_timestamp_rejects_bad_text_and_ignores_zone(spark):
    vals = ["2017-12-31 23:59:59", "2016-02-30 11:20:00", "", "NaT", "31/12/2015 10:00", None, "2016-3-3 10:00:00",
            "2016-03-13 02:30:00"]
    df = one_col(spark, vals)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
            assert got == [dt.datetime(2017, 12, 31, 23, 59, 59), None, None, None, None, None, None,
                           dt.datetime(2016, 3, 13, 2, 30, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert dict(df.select(parse_timestamp("v").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_month_year(spark):
    df = one_col(spark, ["02/2020", "2/2020", "13/2020", "00/2019", "", None, "12/1999", "1/20201"])
    assert [r[0] for r in df.select(month_year_to_year("v")).collect()] == [2020, 2020, None, None, None, None, 1999, None]


def test_zip_refund_weekday_rounding(spark):
    z = spark.createDataFrame([(58523.0,), (None,)], "v double")
    assert [r[0] for r in z.select(zip_code("v")).collect()] == [58523, None]
    assert [r[0] for r in z.select(zip_or_zero("v")).collect()] == [58523, 0]
    a = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "v double")
    assert [r[0] for r in a.select(refund_flag("v")).collect()] == [1, 0, 0]
    d = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 0),), (dt.datetime(2024, 1, 7, 5, 0),)], "v timestamp_ntz")
    assert [r[0] for r in d.select(weekday_monday0("v")).collect()] == [0, 6]
    r = spark.createDataFrame([(0.03125,), (0.03135,)], "v double")
    assert [r[0] for r in r.select(round_half_even("v", 4)).collect()][0] == 0.0312
