"""Joins, folds and correlations move or order no more rows and columns than they need."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import enrich, splits
from fraudscope.operators.enrich import attach_labels
from fraudscope.operators.profiling import correlations
from fraudscope.operators.refunds import match_refunds


def test_label_join_reads_only_used_columns(spark, tmp_path, capsys):
    rows = [(1, "$1.00", "Rome"), (1, "$1.00", "Rome"), (2, "$2.00", None), (3, None, "Oslo")]
    spark.createDataFrame(rows, "id long, amount string, merchant_city string").write.parquet(str(tmp_path / "tx"))
    labels = spark.createDataFrame([(1, 0), (2, 1), (9, 1)], "id long, is_fraud int")
    joined = attach_labels(spark.read.parquet(str(tmp_path / "tx")), labels).select("id", "amount", "is_fraud")
    assert sorted(map(tuple, joined.collect())) == [(1, "$1.00", 0), (2, "$2.00", 1)]
    joined.explain()
    assert "merchant_city" not in capsys.readouterr().out


def test_label_join_sorts_no_rows_before_their_shuffle(spark, capsys):
    rows = spark.range(100).select((F.col("id") % 40).alias("id"), F.lit("$1.00").alias("amount"))
    labels = spark.range(30).select("id", F.lit(0).alias("is_fraud"))
    joined = attach_labels(rows, labels.hint("merge"))
    assert sorted(map(tuple, joined.collect())) == [(i, "$1.00", 0) for i in range(30)]
    joined.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("Sort [") == 2, "one sort a side, after its shuffle"


def test_copies_of_a_hot_id_are_dropped_before_the_label_join(spark, monkeypatch):
    monkeypatch.setattr(enrich, "MOST_COPIES", 100)
    copies = spark.range(0, 900, numPartitions=3).select(F.lit(7).cast("long").alias("id"), F.lit("$7.00").alias("amount"))
    others = spark.range(10, 1000, numPartitions=3).select("id", F.lit("$1.00").alias("amount"))
    rows = copies.unionByName(others)
    assert enrich.thin_out(rows).where("id = 7").count() == 1
    assert enrich.thin_out(rows).count() == 991
    labels = spark.createDataFrame([(7, 1), (10, 0)], "id long, is_fraud int")
    assert sorted(map(tuple, attach_labels(rows, labels).collect())) == [(7, "$7.00", 1), (10, "$1.00", 0)]


def test_refund_matching_joins_its_purchases_once(spark, capsys):
    moment = dt.datetime(2015, 5, 1)
    rows = [(1, 0, 50.0), (2, 24, 20.0), (3, 48, -30.0), (4, 72, -40.0)]  # made-up purchases and refunds
    rows = [(i, moment + dt.timedelta(hours=h), 5, 6, amount) for i, h, amount in rows]
    found = match_refunds(spark.createDataFrame(rows, "id long, ts timestamp_ntz, card_id long, merchant_id long, amount double"))
    assert sorted((r["id"], r["purchase_id"], r["refunded"]) for r in found.collect()) == [(3, 1, 30.0), (4, 1, 70.0)]
    found.explain()
    assert "LeftSemi" not in capsys.readouterr().out


def test_only_days_in_which_a_block_ends_are_ordered(spark, monkeypatch):
    ordered = []
    place = splits.ordered_positions
    monkeypatch.setattr(splits, "ordered_positions", lambda df, *a, **k: ordered.append(df.count()) or place(df, *a, **k))
    first = dt.datetime(2015, 1, 1)
    rows = [(i, first + dt.timedelta(hours=(i * 7) % 1000)) for i in range(1000)] + [(1000, None)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = {r["id"]: r["block"] for r in splits.expanding_folds(df).collect()}
    in_time = sorted(rows, key=lambda r: (r[1] is None, r[1] or first, r[0]))
    assert got == {r[0]: max(0, 5 - (1000 - i) // 166) for i, r in enumerate(in_time)}
    assert sum(ordered) <= 5 * 24


def test_correlations_merge_moments_of_batches(spark, capsys):
    rows = [(1.0, 2.0, 7.0), (2.0, None, 7.0), (3.0, 5.0, 7.0), (4.0, 4.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    found = correlations(df, ["a", "b", "c"])
    got = {(r["col_a"], r["col_b"]): r["r"] for r in found.collect()}
    assert got["a", "b"] == pytest.approx(0.785714, abs=1e-6)
    assert got["a", "a"] == pytest.approx(1.0)
    assert got["a", "c"] is None and got["c", "c"] is None
    found.explain()
    assert "explode" not in capsys.readouterr().out, "no row is unfolded into its pairs"
