"""Bounded samples for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1 << 30


def about(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows chosen by a hash of their key, all rows if there are fewer.

    The choice depends on the keys alone, so a lost task picks the same rows again.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(SPREAD)) < int(SPREAD * limit / total))
