import math

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import profiling


def test_string_cardinality_ties_and_all_null(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None)], "s string, e string")
    got = {r["column"]: (r["n_unique"], r["top_value"], r["top_freq"]) for r in profiling.string_cardinality(df, ["s", "e"]).collect()}
    assert got == {"s": (2, "a", 2), "e": (0, None, None)}


def test_wilson_interval_known_answer(spark):
    df = spark.range(8914963).select((F.col("id") < 13332).cast("int").alias("is_fraud"))
    r = profiling.fraud_rate_interval(df).first()
    assert r["n"] == 8914963 and r["n_fraud"] == 13332
    assert r["rate"] == pytest.approx(0.00149546, abs=5e-9)
    assert r["ci_lo"] == pytest.approx(0.00147031, abs=5e-9)
    assert r["ci_hi"] == pytest.approx(0.00152105, abs=5e-9)
    empty = profiling.fraud_rate_interval(df.limit(0)).first()
    assert empty["n"] == 0 and empty["rate"] is None and empty["ci_lo"] is None


def test_class_counts_keeps_empty_class(spark):
    df = spark.createDataFrame([(0,), (0,)], "is_fraud int")
    assert sorted(tuple(r) for r in profiling.class_counts(df).collect()) == [(0, 2), (1, 0)]


def test_log_histogram_example(spark):
    df = spark.createDataFrame([(v, 0) for v in [-5.0, 0.0, 1.0, 2.0, 10.0, 100.0]], "amount double, is_fraud int")
    out = profiling.log_histogram(df, "amount").collect()
    assert len(out) == 59
    assert sum(r["n"] for r in out) == 3
    assert {r["class_n"] for r in out} == {4}
    assert out[-1]["hi"] == 100.0 if out[-1]["bin"] == 59 else True
    total = sum(r["density"] * (r["hi"] - r["lo"]) for r in out)
    assert total == pytest.approx(1.0)


def test_class_histogram_constant_range(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, 0)], "x double, is_fraud int")
    out = {r["bin"]: r for r in profiling.class_histograms(df, ["x"], bins=2).collect()}
    assert (out[1]["lo"], out[1]["hi"], out[2]["hi"]) == (0.5, 1.0, 1.5)
    assert (out[1]["n"], out[2]["n"]) == (0, 2)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.1), (2.0, None, 0.1), (3.0, 5.0, 0.1), (4.0, 4.0, 0.1)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.785714, abs=1e-6)
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("c", "c")] is None
    const = spark.range(100000).select(F.lit(0.1).alias("c"), F.col("id").cast("double").alias("i")).repartition(2)
    g = {(r["col_a"], r["col_b"]): r["r"] for r in profiling.correlations(const, ["c", "i"]).collect()}
    assert g[("c", "i")] is None


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None]], "x double")
    r = profiling.describe_numeric(df, ["x"]).first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 4.75)
    assert r["std"] == pytest.approx(4.0825, abs=1e-4)
    empty = profiling.describe_numeric(spark.createDataFrame([(None,)], "x double"), ["x"]).first()
    assert empty["count"] == 0 and empty["mean"] is None


def test_missing_share_treats_empty_text_as_value(spark):
    df = spark.createDataFrame([("", 1), (None, 2)], "s string, n int")
    got = {r["column"]: r["missing_pct"] for r in profiling.missing_share(df).collect()}
    assert got == {"s": 50.0}


def test_top_categories_tie_break(spark):
    rates = spark.createDataFrame(
        [("c", "b", 1, 50.0), ("c", "a", 1, 50.0), ("c", "z", 3, 10.0)], "column string, value string, n long, fraud_rate double"
    )
    got = [(r["rank"], r["value"]) for r in profiling.top_categories(rates, 2).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_approx_cardinality_close_to_exact(spark):
    df = spark.range(20000).select((F.col("id") % 7919).alias("a"), F.lit(None).cast("string").alias("e"))
    got = {r["column"]: r["n_unique_approx"] for r in profiling.approx_cardinality(df).collect()}
    assert abs(got["a"] - 7919) / 7919 < 0.05
    assert got["e"] == 0
