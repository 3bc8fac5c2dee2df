"""Smoothed fraud rates per value of a column, learned on one part and applied to another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.history import smoothed_rate
from fraudscope.operators.joins import join_dimension


@dataclass
class TargetRates:
    """The overall rate, and per column a table (value, n, f, rate) of its values in the fitted rows."""

    overall: float | None
    rates: dict[str, DataFrame]

    def attach(self, rows: DataFrame, names: dict[str, str]) -> DataFrame:
        """Adds for each column of ``names`` its value's rate; an unknown or null value gets the overall one."""
        for column, name in names.items():
            rates = self.rates[column].select(F.col("value").alias(column), F.col("rate").alias(name))
            rows = join_dimension(rows, rates, column, "left").withColumn(name, F.coalesce(name, F.lit(self.overall).cast("double")))
        return rows

    def save(self, spark: SparkSession, folder: str) -> None:
        spark.createDataFrame([(self.overall,)], "overall double").write.mode("errorifexists").parquet(f"{folder}/overall")
        for column, rates in self.rates.items():
            rates.write.mode("errorifexists").parquet(f"{folder}/{column}")

    @staticmethod
    def load(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> TargetRates:
        overall = spark.read.parquet(f"{folder}/overall").first()["overall"]
        return TargetRates(overall, {column: spark.read.parquet(f"{folder}/{column}") for column in columns})


def fit_target_rates(train: DataFrame, columns: tuple[str, ...], label: str = "is_fraud", smoothing: float = 100.0) -> TargetRates:
    """Rates (f + smoothing * overall) / (n + smoothing) of every value of the columns.

    A value seen in few rows stays near the overall rate. Without rows there is no rate.
    """
    overall = train.agg(F.avg(F.col(label).cast("double"))).first()[0]

    def rates(column: str) -> DataFrame:
        counts = train.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"), F.sum(label).alias("f"))
        return counts.withColumn("rate", smoothed_rate("f", "n", F.lit(overall).cast("double"), smoothing))

    return TargetRates(overall, {column: rates(column) for column in columns})
