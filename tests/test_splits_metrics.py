import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import metrics, splits


def test_expanding_blocks_remainder_rule(spark):
    base = dt.datetime(2015, 1, 1)
    rows = [(i, base + dt.timedelta(hours=16 - i), 0) for i in range(16)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, is_fraud int")
    out = splits.expanding_folds(df, 5, num_buckets=3).groupBy("block").count().orderBy("block").collect()
    assert [r["count"] for r in out] == [6, 2, 2, 2, 2, 2]
    with pytest.raises(ValueError):
        splits.expanding_folds(df.limit(5), 5)


def test_fold_sizes_known_answer():
    n, k = 7203025, 5
    t = n // (k + 1)
    assert n - k * t == 1200505 and t == 1200504


def test_quotas_known_answer():
    q = splits.test_quotas({0: 8901631, 1: 13332}, 0.2)
    assert q == {0: 1780327, 1: 2666}


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, is_fraud int").repartition(3)
    s1 = splits.stratified_split(df, num_buckets=2)
    s2 = splits.stratified_split(df.repartition(7), num_buckets=5)
    a = {r["id"]: r["split"] for r in s1.collect()}
    b = {r["id"]: r["split"] for r in s2.collect()}
    assert a == b
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == 200
    n1 = sum(1 for i in test if i % 37 == 0)
    assert abs(n1 - 200 * 28 / 1000) < 1
    folds = splits.stratified_folds(s1.where(F.col("split") == "train"), k=5)
    counts = folds.groupBy("is_fraud", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in counts if r["is_fraud"] == c]
        assert max(sizes) - min(sizes) <= 1


def test_time_split_edges(spark):
    rows = [(1, dt.datetime(2017, 12, 31, 23, 59, 59)), (2, dt.datetime(2018, 1, 1)), (3, None)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = {r["id"]: r["split"] for r in splits.time_split(df).collect()}
    assert got == {1: "train", 2: "test"}


def scored(spark, scores, labels):
    df = spark.createDataFrame([(i, l, s) for i, (s, l) in enumerate(zip(scores, labels))], "id long, label int, score double")
    return df.withColumn("prediction", metrics.predict("score"))


def test_average_precision_and_auc_known_answers(spark):
    a = scored(spark, [0.1, 0.4, 0.35, 0.8], [0, 0, 1, 1])
    assert metrics.average_precision(a).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.roc_auc(a).first()["roc_auc"] == pytest.approx(0.75)
    b = scored(spark, [0.9, 0.5, 0.5, 0.5, 0.1], [1, 1, 0, 0, 0])
    assert metrics.average_precision(b).first()["average_precision"] == pytest.approx(0.75)
    assert metrics.roc_auc(b).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    c = scored(spark, [0.9, 0.8, 0.7, 0.6], [1, 0, 1, 0])
    assert metrics.average_precision(c, num_buckets=3).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    none = scored(spark, [0.2, 0.3], [0, 0])
    assert metrics.average_precision(none).first()["average_precision"] is None
    assert metrics.roc_auc(none).first()["roc_auc"] is None


def test_threshold_metrics_known_answer(spark):
    counts = spark.createDataFrame([(5, 1, 2, 2)], "tn long, fp long, fn long, tp long")
    r = metrics.threshold_metrics(counts).first()
    assert (round(r["precision"], 4), r["recall"], round(r["f1"], 4), r["accuracy"]) == (0.6667, 0.5, 0.5714, 0.7)
    zero = spark.createDataFrame([(5, 0, 2, 0)], "tn long, fp long, fn long, tp long")
    z = metrics.threshold_metrics(zero).first()
    assert (z["precision"], z["recall"], z["f1"]) == (0.0, 0.0, 0.0)


def test_logged_confusion_matrices(spark):
    # Confusion counts with known precision / recall / F1 from published experiment logs.
    cases = [((1448386, 260563, 952, 2037), (0.0078, 0.6815, 0.0153)),
             ((1708949, 0, 2923, 66), (1.0, 0.0221, 0.0432)),
             ((1780262, 65, 1095, 1571), (0.9603, 0.5893, 0.7304))]
    for (tn, fp, fn, tp), (p, r, f) in cases:
        row = metrics.threshold_metrics(spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")).first()
        assert (round(row["precision"], 4), round(row["recall"], 4), round(row["f1"], 4)) == (p, r, f)


def test_class_report_with_empty_class(spark):
    counts = spark.createDataFrame([(3, 0, 0, 0)], "tn long, fp long, fn long, tp long")
    rows = {r["row"]: r for r in metrics.class_report(counts).collect()}
    assert rows["1"]["support"] == 0 and rows["1"]["precision"] == 0.0
    assert rows["accuracy"]["f1"] == 1.0 and rows["accuracy"]["precision"] is None
    assert rows["weighted avg"]["support"] == 3


def test_exact_half_is_negative(spark):
    s = scored(spark, [0.5, 0.5000001], [0, 1])
    assert [r["prediction"] for r in s.orderBy("id").collect()] == [0, 1]
