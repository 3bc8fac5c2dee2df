"""Writers for feature tables and small reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a (possibly large) table to a new folder ``path``; an existing one is an error.

    Nothing already at ``path`` is replaced or removed, so a mistyped path cannot wipe data.

    Parquet keeps the types; ``fmt='csv'`` writes text with a header row. Each task
    writes its own file, so the write scales with the cluster.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """Write an aggregated report as one CSV file with a header.

    Only for small results (metrics, profiles, rankings): the rows are gathered into a
    single task so the report is one readable file. ``path`` must not exist yet.
    """
    small = df.coalesce(1)
    if order_by:
        small = small.sortWithinPartitions(*order_by)
    small.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path
