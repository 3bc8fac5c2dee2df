"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root, work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there."""
    path = work_dir(rows.sparkSession, name, uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Alternates two steps that keep components whole: every node's larger neighbours, and
    then its smaller ones, are linked to the smallest node around it. Stars are left at the
    end. Minima are aggregated before they are joined back, so no node's neighbours meet in
    one task, and each round starts from a checkpoint.
    """
    checkpoint_root(links.sparkSession)
    tie = lambda rows: rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = tie(links).checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = tie(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(lowest, "a")
        edges = tie(moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", "m"))).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
