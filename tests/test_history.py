"""Histories of cards, clients and merchants: reference SQL, and small tables worked by hand."""

import random

import pytest
from pyspark.sql import functions as F
from fraudscope.operators.refunds import match_refunds
from fraudscope.operators.target_rates import TargetRates, fit_target_rates


def payments(spark, rows):
    names = "id bigint, card_id bigint, client_id bigint, merchant_id bigint, at string, amount double"
    return spark.createDataFrame(rows, names).withColumn("ts", F.col("at").cast("timestamp_ntz")).drop("at")


def test_rates_are_smoothed_saved_and_applied(spark, tmp_path):
    train = spark.createDataFrame([("a", int(k == 0)) for k in range(100)] + [("b", int(k == 0)) for k in range(900)], "shop string, is_fraud int")
    fit_target_rates(train, ("shop",)).save(spark, str(tmp_path / "rates"))
    rates = TargetRates.load(spark, str(tmp_path / "rates"), ("shop",))
    later = spark.createDataFrame([("a",), ("new",), (None,)], "shop string")
    found = {r["shop"]: r["rate"] for r in rates.attach(later, {"shop": "rate"}).collect()}
    assert found == pytest.approx({"a": 0.006, "new": 0.002, None: 0.002})


def test_refunds_find_the_latest_purchase_that_is_large_enough(spark):
    tx = payments(
        spark,
        [
            (1, 1, 1, 1, "2015-05-01 10:00:00", 50.0),
            (2, 1, 1, 1, "2015-05-02 10:00:00", 20.0),
            (3, 1, 1, 1, "2015-05-03 10:00:00", -30.0),
            (4, 1, 1, 1, "2015-05-04 10:00:00", -40.0),
            (5, 1, 1, 1, "2015-05-04 10:00:00", -10.0),
            (6, 1, 1, 1, "2015-05-04 10:00:00", 60.0),  # at the same second: too late
            (7, 1, 1, 1, "2015-05-04 10:00:01", -60.0),
            (8, 1, 1, 1, "2015-05-04 10:00:02", -70.0),
            (9, 1, 1, 2, "2015-05-04 10:00:02", -1.0),
            (10, 1, 1, 1, None, -5.0),
            (11, 1, 1, 1, "2015-05-03 10:00:00", -50.0),
        ],
    )
    found = {r["id"]: (r["purchase_id"], r["refunded"]) for r in match_refunds(tx).collect()}
    assert found == {3: (1, 30.0), 11: (1, 80.0), 4: (1, 120.0), 5: (2, 10.0), 7: (6, 60.0), 8: (None, None), 9: (None, None), 10: (None, None)}


def test_refunds_of_a_busy_account_equal_a_plain_search(spark):
    draw = random.Random(3)
    rows = [(k, 1, 1, 1, f"2015-01-{draw.randrange(1, 6):02} 00:00:{draw.randrange(60):02}", float(draw.choice((-1, 1, 1)) * draw.randrange(1, 40))) for k in range(600)]
    found = {r["id"]: r["purchase_id"] for r in match_refunds(payments(spark, rows)).collect()}
    for k, *_, at, amount in rows:
        if amount < 0:
            fit = [(then, other) for other, *_, then, paid in rows if then < at and paid >= -amount]
            assert found.pop(k) == (max(fit)[1] if fit else None)
    assert not found
