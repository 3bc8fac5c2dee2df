"""Drift, permutation importance and synthetic frauds on small tables worked by hand."""

import math

import numpy as np
import pytest
from fraudscope.operators.drift import stability
from fraudscope.operators.features import TEMPORAL_FEATURES, standardization_stats
from fraudscope.operators.metrics import average_precision


def test_drift_of_known_shares(spark):
    rows = [("train", k % 2, 1.0) for k in range(10)] + [("test", int(k < 6), None if k else 1.0) for k in range(10)]
    split = spark.createDataFrame(rows, "split string, kind int, x double")
    found = {r["feature"]: r["psi"] for r in stability(split, ["kind", "x"], {"kind"}).collect()}
    assert found["kind"] == pytest.approx(0.04055, abs=1e-5)
    assert found["x"] == pytest.approx((0.1 - 1) * math.log(0.1) + (0.9 - 0.0001) * math.log(0.9 / 0.0001))
    assert [r["psi"] for r in stability(split.where("split = 'train'"), ["kind", "x"], {"kind"}).collect()] == [None, None]


def fraud_rows(spark, frauds, legit):
    rows = [(k, int(k < frauds), float(k), 5.0 * (k % 3)) for k in range(frauds + legit)]
    return spark.createDataFrame(rows, "id bigint, is_fraud int, a double, b double")
