"""Dimension joins.

Users, cards and merchant categories are dimensions of the transaction fact table. Spark
chooses the join: it broadcasts a dimension whose estimated or measured size is within
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides, where adaptive
execution splits skewed partitions (one fleet account can own a large share of all payments).
``salt_buckets`` can spread hot keys explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str] | F.Column,
    how: str = "left",
    salt_buckets: int = 0,
    salt_key: str | None = None,
) -> DataFrame:
    """Join a fact table to a dimension.

    With ``salt_buckets`` > 1 and an equi-join column ``on``, each fact row gets a salt from
    ``salt_key`` (a column unique per fact row) and the dimension is replicated once per
    salt, so a hot key is spread over that many tasks.
    """
    if salt_buckets > 1 and isinstance(on, str) and salt_key is not None:
        salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(salt_buckets)))
        salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).cast("long"))
        return salted_fact.join(salted_dim, [on, "_salt"], how).drop("_salt")
    return fact.join(dim, on, how)
