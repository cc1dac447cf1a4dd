"""Corpus queries over a folder of tables: documents, pages, conversations, benchmark, labels.

Every function takes (spark, root) and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    articles, decontamination, language_model, licenses, lines, quality, resampling, simhash, toxicity,
    url_rules, whitening,
)
from tessera.llm.shared import read
from tessera.session import work_dir

# Host, path and verdict of the address rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity, grade and verdict of every document."""
    docs = read(spark, root, "documents")
    model = toxicity.fit_severity(docs, read(spark, root, "labels"))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).drop("text")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a byte model and under word frequencies of the corpus."""
    return language_model.score_documents(read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule decides about each page's address, and how."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, root, "pages"), rules)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document, and how well the best notice fits."""
    found = licenses.find_notices(read(spark, root, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    fit = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    words = F.transform(exact, lambda s: s["word"])
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        listed(exact).alias("base_labels"), listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(fit), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return decontamination.leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_key")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = simhash.near_duplicate_groups(read(spark, root, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, fixed rules and outlier verdict of every document."""
    return quality.judge(read(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return articles.extract_articles(read(spark, root, "pages"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and which quarter is drawn."""
    scored = resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"), "item_id")
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding; deviations beyond 64 bits are null."""
    return whitening.whiten(read(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds."""
    cleaned = lines.drop_repeated_lines(read(spark, root, "documents"), work_dir(spark, "line-index"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
