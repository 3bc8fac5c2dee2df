"""Unusual values, empty tables and fold handling."""

import logging

from fraudscope.functions import month_year_to_year, parse_timestamp
from fraudscope.operators.profiling import class_histograms, column_profile


def test_times_and_months_take_nothing_but_the_exact_text(spark):
    texts = ["2015-01-02 10:00:59", "2015-01-02 10:00:60", "2015-01-02 10:00:59\n", "02/2020", "02/2020\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_timestamp("t").cast("string").alias("ts"), month_year_to_year("t").alias("year")
    ).collect()
    assert [r["ts"] for r in rows] == ["2015-01-02 10:00:59", None, None, None, None]
    assert [r["year"] for r in rows] == [None, None, None, 2020, None]


def test_histogram_values_on_an_edge_belong_to_the_bin_above(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 23.0), (0, 46.0)], "is_fraud int, v double")
    bins = class_histograms(df, ["v"]).where("n > 0").orderBy("bin").collect()
    assert [r["bin"] for r in bins] == [1, 16, 30]


def test_profile_of_an_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "id bigint, name string")
    rows = column_profile(df, ["id"]).collect()
    assert [tuple(r) for r in rows] == [("id", "bigint", 0, None), ("name", "string", 0, None)]
