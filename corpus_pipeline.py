"""Corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; every result is written
as Parquet and read again as the next stage's documents. All stages but the last return the
columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import contamination, credentials, quality
from fraudscope.llm.columns import read_table
from fraudscope.llm.components import stored
from fraudscope.llm.similar_texts import link_similar_texts
from fraudscope.llm.subwords import Subwords


def drop_bad_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer doesn't reject."""
    return docs.where(quality.score_quality(F.col("text"), quality.fit_scorer(docs)) >= quality.KEEP)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group linked by 80% equal five-word runs."""
    groups = link_similar_texts(docs, width=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten words in a row from the benchmark.

    A short answer alone is no sign of a leak, as clean documents hold common words too; it
    counts where it follows on other benchmark text, such as its question.
    """
    found = contamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    leaked = F.exists("ranges", lambda r: r.end - r.start >= 10)
    return docs.join(found.where(leaked).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    clean = credentials.redact_secrets(F.col("text"), credentials.fit_ratios(docs))
    return docs.withColumn("text", clean).withColumn("n_chars", F.length("text").cast("long"))


def encode_subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of every document beside its id, language and source."""
    ids = Subwords(spark).encode(F.col("text")).alias("ids")
    return docs.select("doc_id", "lang", "source", ids).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", drop_bad_text),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding", encode_subwords),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
