import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators.ordering import exact_quantiles, ordered_positions


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_positions_do_not_depend_on_buckets(spark, buckets):
    rng = random.Random(7)
    # A hot timestamp holds a third of the rows; nulls sort last.
    rows = [(i, 5 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(0, 50)), rng.randint(0, 3)) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, ts int, w int").repartition(5)
    out = ordered_positions(df, [F.col("ts").asc_nulls_last(), F.col("id").asc()], {"w": F.col("w")}, num_buckets=buckets)
    got = sorted((r["position"], r["id"], r["cum_w"]) for r in out.collect())
    expect_order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    running = 0
    expected = []
    for pos, r in enumerate(expect_order):
        running += r[2]
        expected.append((pos, r[0], running))
    assert got == expected


def test_exact_quantiles_match_numpy(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v, 1.0) for v in vals], "a double, c double")
    q = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(df, ["a", "c"], [0.25, 0.5, 0.75]).collect()}
    assert q[("a", 0.25)] == pytest.approx(1.75)
    assert q[("a", 0.5)] == pytest.approx(2.5)
    assert q[("a", 0.75)] == pytest.approx(4.75)
    assert q[("c", 0.5)] == 1.0
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, 501).astype(float)
    big = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(4)
    for buckets in (1, 4):
        got = {r["p"]: r["value"] for r in exact_quantiles(big, ["v"], [0.1, 0.5, 0.9], num_buckets=buckets).collect()}
        for p in (0.1, 0.5, 0.9):
            assert got[p] == pytest.approx(np.percentile(x, p * 100))
