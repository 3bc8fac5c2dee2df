"""Releases: which folder holds the current version of a named output.

Jobs write every table and model to a new folder and then release it under a name. Readers
look up the newest release, so a new version replaces the earlier one in one step: at no time
is there none, and a job that still reads the earlier version isn't disturbed. Each release
is one small record in a folder of its own, so jobs may release at the same time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fraudscope.session import work_dir

RECORD = "name string, source string, folder string, released bigint"


def release(spark: SparkSession, name: str, source: str, folder: str) -> None:
    """Make ``folder`` the current version of ``name`` for the input folder ``source``."""
    record = [(name, source.rstrip("/"), folder, time.time_ns())]
    path = f"{work_dir(spark, 'releases')}/entry=r{uuid.uuid4().hex}"
    spark.createDataFrame(record, RECORD).coalesce(1).write.mode("errorifexists").parquet(path)


def current_release(spark: SparkSession, name: str, source: str) -> str | None:
    """Folder of the newest release of ``name`` for ``source``, or None if there is none."""
    try:
        records = spark.read.schema(f"{RECORD}, entry string").parquet(work_dir(spark, "releases"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    mine = records.where((F.col("name") == name) & (F.col("source") == source.rstrip("/")))
    newest = mine.agg(F.max_by("folder", F.struct("released", "entry")).alias("folder")).first()
    return newest["folder"]
