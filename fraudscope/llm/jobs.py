"""Named jobs over the text tables: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import class_model, contamination, credentials, languages, main_text, quality, quality_rules, token_files
from fraudscope.llm.columns import fold_of, read_table
from fraudscope.llm.similar_texts import link_similar_texts
from fraudscope.llm.similar_vectors import link_similar_vectors
from fraudscope.llm.subwords import Subwords


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold_of(F.col("doc_id"), 4) == 2)
    profiles = languages.fit_profiles(docs.where(~F.col("held_out")))
    found = languages.predict_language(F.col("text"), profiles)
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text decoded from them."""
    codec = Subwords(spark)
    ids = codec.encode(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    decoded = docs.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    spans = credentials.find_secrets(F.col("text"), credentials.fit_ratios(docs))
    found = docs.select("doc_id", spans.alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(credentials.named(fixed), 256).alias("base_sha256"),
        credentials.named(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words and the items they belong to."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    hits = F.aggregate("ranges", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.start)
    found = contamination.find_contamination(docs, benchmark).withColumn("n_hit", hits)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and return what the files hold per document."""
    folder = token_files.token_folder(spark)
    return token_files.read_token_files(token_files.write_token_files(read_table(spark, data_dir, "documents"), folder), folder)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text.extract(F.col("html"), main_text.fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good text, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.score_quality(F.col("text"), quality.fit_scorer(docs))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= quality.KEEP)


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word n-grams."""
    return link_similar_texts(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the embedding vectors of each label."""
    return link_similar_vectors(read_table(spark, data_dir, "embeddings"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    held_out = (fold_of(F.col("doc_id"), 7) == 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents")
    scores = class_model.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    verdict = quality_rules.judge(F.col("text"), quality_rules.order_rules(docs))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")
