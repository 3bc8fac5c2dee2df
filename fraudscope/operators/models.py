"""Fraud classifiers as MLlib pipelines with class weights and train-fitted scaling.

A ``ModelSpec`` names an estimator and its settings. ``fit_model`` learns, on the train
rows only, the per-feature mean and population deviation (used to fill features still
missing after preparation and, for logistic regression, to standardize), the class
weights, and the MLlib pipeline. The ``FittedModel`` scores any rows to
``(id, label, score, prediction)`` and saves and loads as a folder.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.features import standardization_stats
from fraudscope.operators.metrics import predict


@dataclass
class ModelSpec:
    """An estimator and its settings.

    kind: 'logistic', 'forest' or 'boosted'. weighting: 'balanced' (n / (2 n_class)),
    'positive' (n_legit / n_fraud for fraud rows, 1 otherwise) or 'none'.
    """

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    weighting: str = "balanced"
    standardize: bool = False
    inverse_c: float = 1.0


# Settings of the current (temporal) experiment. Frauds are so few that a leaf could hold one or
# two of them and rank new rows by chance, so every leaf of a tree must hold a share of the train
# weight. The shares were chosen on the last year before the test part.
LOGISTIC_TEMPORAL = ModelSpec(
    "logistic_regression", "logistic", {"maxIter": 1000, "tol": 1e-3}, "balanced", standardize=True
)
FOREST_TEMPORAL = ModelSpec(
    "random_forest",
    "forest",
    {
        "numTrees": 100,
        "maxDepth": 20,
        "featureSubsetStrategy": "sqrt",
        "impurity": "gini",
        "seed": 42,
        "maxBins": 64,
        "minWeightFractionPerNode": 0.02,
        "maxMemoryInMB": 2048,
        "cacheNodeIds": True,
    },
    "balanced",
)
BOOSTED_TEMPORAL = ModelSpec(
    "boosted_trees",
    "boosted",
    {
        "maxIter": 100,
        "maxDepth": 6,
        "stepSize": 0.1,
        "lossType": "logistic",
        "featureSubsetStrategy": "onethird",
        "seed": 42,
        "maxBins": 64,
        "minWeightFractionPerNode": 0.1,
    },
    "positive",
)

# Settings of the archive (stratified) experiment.
LOGISTIC_STRATIFIED = ModelSpec(
    "logistic_regression", "logistic", {"maxIter": 1000, "tol": 1e-4}, "balanced", standardize=True
)
FOREST_STRATIFIED = ModelSpec(
    "random_forest",
    "forest",
    {
        "numTrees": 20,
        "maxDepth": 30,
        "featureSubsetStrategy": "sqrt",
        "impurity": "gini",
        "seed": 42,
        "maxBins": 64,
        "minWeightFractionPerNode": 0.001,
        "maxMemoryInMB": 2048,
        "cacheNodeIds": True,
    },
    "balanced",
)


def class_weight_values(train: DataFrame, label: str, weighting: str) -> dict[int, float]:
    """Weight per class from the train rows' class counts (two scalars)."""
    counts = {r["label"]: r["n"] for r in train.groupBy(F.col(label).alias("label")).count().withColumnRenamed("count", "n").collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    total = n0 + n1
    if weighting == "balanced":
        return {c: (total / (2.0 * m) if m else 0.0) for c, m in ((0, n0), (1, n1))}
    if weighting == "positive":
        return {0: 1.0, 1: (n0 / n1) if n1 else 1.0}
    return {0: 1.0, 1: 1.0}


# Label metadata declaring two classes, so a train part holding one class still gives a
# two-class model (MLlib would otherwise infer the class count from the largest label).
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def binary_label(label: str):
    return F.col(label).cast("double").alias("label", metadata=BINARY_LABEL_METADATA)


def _weight_column(label: str, weights: dict[int, float]):
    return F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])).cast("double")


def _estimator(spec: ModelSpec, weight_sum: float):
    common = {"featuresCol": "features", "labelCol": "label", "weightCol": "weight"}
    if spec.kind == "logistic":
        # Minimising C * sum(w * loss) + |b|^2 / 2 equals MLlib's weighted mean loss with
        # regParam = 1 / (C * sum(w)), on the already standardized features.
        reg = 1.0 / (spec.inverse_c * weight_sum) if weight_sum > 0 else 0.0
        return LogisticRegression(
            **common, regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True, **spec.params
        )
    if spec.kind == "forest":
        return RandomForestClassifier(**common, **spec.params)
    if spec.kind == "boosted":
        return GBTClassifier(**common, **spec.params)
    raise ValueError(f"unknown model kind {spec.kind!r}")


class FittedModel:
    """A fitted pipeline with the train statistics it needs to score new rows."""

    def __init__(
        self,
        spec: ModelSpec,
        features: list[str],
        stats: DataFrame,
        pipeline: PipelineModel | None,
        constant_score: float | None = None,
    ):
        self.spec = spec
        self.features = list(features)
        self.stats = stats
        self.pipeline = pipeline
        self.constant_score = constant_score
        self._stat_rows = {r["feature"]: r for r in stats.collect()}

    def _inputs(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for f in self.features:
            r = self._stat_rows[f]
            x = F.col(f).cast("double")
            mean = r["mean"] if r["mean"] is not None else 0.0
            if self.spec.standardize:
                if r["constant"] or not r["std"]:
                    exprs[f] = F.lit(0.0)
                else:
                    exprs[f] = F.coalesce((x - F.lit(mean)) / F.lit(r["std"]), F.lit(0.0))
            else:
                exprs[f] = F.coalesce(x, F.lit(float(mean)))
        return df.withColumns(exprs)

    def transform(self, df: DataFrame, label: str = "is_fraud", threshold: float = 0.5) -> DataFrame:
        """(id, label, score, prediction): fraud probability and the hard label (> threshold)."""
        if self.constant_score is not None:
            scored = df.select("id", F.col(label).cast("int").alias("label"), F.lit(self.constant_score).alias("score"))
            return scored.withColumn("prediction", predict("score", threshold))
        x = self._inputs(df).withColumn("label", binary_label(label)).withColumn("weight", F.lit(1.0))
        out = self.pipeline.transform(x)
        scored = out.select(
            "id",
            F.col(label).cast("int").alias("label"),
            vector_to_array("probability").getItem(1).alias("score"),
        )
        return scored.withColumn("prediction", predict("score", threshold))

    def save(self, path: str) -> None:
        if self.pipeline is not None:
            self.pipeline.write().save(f"{path}/pipeline")
        self.stats.write.mode("errorifexists").parquet(f"{path}/stats")
        meta = {"spec": asdict(self.spec), "features": self.features, "constant_score": self.constant_score}
        spark = self.stats.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        spec = ModelSpec(**meta["spec"])
        stats = spark.read.parquet(f"{path}/stats")
        constant = meta.get("constant_score")
        pipeline = None if constant is not None else PipelineModel.load(f"{path}/pipeline")
        return FittedModel(spec, meta["features"], stats, pipeline, constant)


def fit_model(spec: ModelSpec, train: DataFrame, features: list[str] | tuple[str, ...], label: str = "is_fraud") -> FittedModel:
    """Fit fill values, scaling, class weights and the estimator on the train rows only."""
    features = list(features)
    stats = standardization_stats(train, features)
    stats = train.sparkSession.createDataFrame(stats.collect(), stats.schema)
    counts = {r[0]: r[1] for r in train.groupBy(F.col(label).cast("int")).count().collect()}
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        # One class only: every row gets that class's probability.
        return FittedModel(spec, features, stats, None, 0.0 if counts.get(1, 0) == 0 else 1.0)
    weights = class_weight_values(train, label, spec.weighting)
    partial = FittedModel(spec, features, stats, None)
    x = partial._inputs(train).withColumns({"label": binary_label(label), "weight": _weight_column(label, weights)})
    weight_sum = x.agg(F.sum("weight")).first()[0] or 0.0
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error"), _estimator(spec, weight_sum)]
    ).fit(x)
    return FittedModel(spec, features, stats, pipeline)
