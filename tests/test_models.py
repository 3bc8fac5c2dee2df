import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fraudscope.operators.metrics import roc_auc
from fraudscope.operators.models import (
    FOREST_STRATIFIED,
    LOGISTIC_TEMPORAL,
    FittedModel,
    ModelSpec,
    fit_model,
)


def planted(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    logit = -2.5 + 2.0 * x1 - 1.0 * x2
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, float(a), float(b), 3.0, int(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, k double, is_fraud int"), x1, x2, y


def newton_logistic(X, y, w, iters=50):
    """Independent solve of sum(w * logloss) + |beta|^2 / 2 with an unpenalised intercept."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_independent_solve(spark):
    df, x1, x2, y = planted(spark)
    model = fit_model(LOGISTIC_TEMPORAL, df, ["x1", "x2", "k"])
    scores = {r["id"]: r["score"] for r in model.transform(df).collect()}
    X = np.column_stack([x1, x2])
    Xs = (X - X.mean(axis=0)) / X.std(axis=0)
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    beta = newton_logistic(Xs, y, w)
    p = 1 / (1 + np.exp(-(np.column_stack([Xs, np.ones(len(y))]) @ beta)))
    diff = max(abs(scores[i] - p[i]) for i in range(len(y)))
    assert diff < 0.01


def test_forest_quality_floor_and_round_trip(spark, tmp_path):
    df, *_ = planted(spark, n=800, seed=2)
    spec = ModelSpec("random_forest", "forest", {**FOREST_STRATIFIED.params, "numTrees": 10, "maxDepth": 5}, "balanced")
    model = fit_model(spec, df, ["x1", "x2", "k"])
    s1 = model.transform(df)
    assert roc_auc(s1).first()["roc_auc"] > 0.8
    path = str(tmp_path / "forest")
    model.save(path)
    again = FittedModel.load(spark, path).transform(df)
    a = {r["id"]: r["score"] for r in s1.collect()}
    b = {r["id"]: r["score"] for r in again.collect()}
    assert a == b


def test_single_class_train_gives_constant_model(spark):
    df, *_ = planted(spark, n=100)
    legit = df.withColumn("is_fraud", F.lit(0))
    model = fit_model(LOGISTIC_TEMPORAL, legit, ["x1", "x2"])
    assert {r["score"] for r in model.transform(df).collect()} == {0.0}
