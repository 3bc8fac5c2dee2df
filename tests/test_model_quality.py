"""Thresholds, segments, daily alerts and chosen settings: small tables worked by hand, and whole jobs."""

import pytest
from fraudscope.operators.metrics import average_precision
from fraudscope.operators.model_quality import daily_top, segment_table, threshold_table
from fraudscope.plans import  tables


def scored(spark, rows):
    return spark.createDataFrame(rows, "id bigint, label int, score double, kind string")


def test_every_distinct_score_is_a_threshold(spark):
    rows = threshold_table(scored(spark, [(1, 1, 0.9, "a"), (2, 0, 0.8, "a"), (3, 1, 0.8, "b"), (4, 0, 0.1, None)]))
    found = {r["threshold"]: tuple(r)[1:] for r in rows.collect()}
    assert found[0.9] == pytest.approx((2, 0, 1, 1, 1.0, 0.5, 2 / 3))
    assert found[0.8] == pytest.approx((1, 1, 0, 2, 2 / 3, 1.0, 0.8))
    assert found[0.1] == pytest.approx((0, 2, 0, 2, 0.5, 1.0, 2 / 3))
    assert threshold_table(scored(spark, [])).count() == 0


def test_segments_are_measured_on_their_own_rows(spark):
    rows = [(1, 1, 0.9, "a"), (2, 0, 0.8, "a"), (3, 1, 0.7, "a"), (4, 0, 0.1, "b"), (5, 1, 0.2, None)]
    found = {(r["column"], r["value"]): tuple(r)[2:] for r in segment_table(scored(spark, rows), ["kind"]).collect()}
    assert found.keys() == {("all", "all"), ("kind", "a"), ("kind", "b")}
    assert found["kind", "a"] == pytest.approx((3, 2, 3, 2, 2 / 3, 1.0, (1 + 2 / 3) / 2))
    assert found["kind", "b"] == (1, 0, 0, 0, 0.0, 0.0, None)
    assert found["all", "all"] == pytest.approx((5, 3, 3, 2, 2 / 3, 2 / 3, (1 + 2 / 3 + 3 / 4) / 3))
    assert [tuple(r) for r in segment_table(scored(spark, []), ["kind"]).collect()] == [("all", "all", 0, 0, 0, 0, 0.0, 0.0, None)]


def test_daily_ranking_breaks_ties_by_id(spark):
    rows = scored(spark, [(3, 0, 0.5, "x"), (2, 0, 0.5, "x"), (1, 0, 0.1, "x"), (4, 1, 0.2, "y")]).withColumnRenamed("kind", "day")
    assert sorted((r["day"], r["position"], r["id"]) for r in daily_top(rows, 2).collect()) == [("x", 1, 2), ("x", 2, 3), ("y", 1, 4)]
