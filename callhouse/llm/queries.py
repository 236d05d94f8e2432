"""Queries that run each operator with its default settings, given `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars), `labels.parquet`
(doc_id, quality) and `pages.parquet` (page_id, url, html). Each query processes its full table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callhouse.llm.backoff import score_corpus
from callhouse.llm.extraction import extract_main_text
from callhouse.llm.languages import identify_language, train_language_model
from callhouse.llm.mixing import build_mixing_schedule, temperature_weights
from callhouse.llm.near_duplicates import cluster_near_duplicates
from callhouse.llm.packing import build_packing_index
from callhouse.llm.pseudonyms import pseudonymize, get_session_key
from callhouse.llm.quality import apply_quality_rules, learn_quality_rules
from callhouse.llm.tables import read_table
from callhouse.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's stupid-backoff score using leave-one-out trigram counts."""
    return score_corpus(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents", spread=True)
    docs = docs.withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's base statistics and verdict."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return build_packing_index(read_table(spark, data_dir, "documents", spread=True))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to models trained on the rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixing schedule that weights sources by size ** 0.7."""
    docs = read_table(spark, data_dir, "documents")
    return build_mixing_schedule(docs, temperature_weights(docs))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the pseudonyms used."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    pseudonymized = pseudonymize(docs, get_session_key(spark))
    return pseudonymized.select("doc_id", "text", "n_replaced", "pseudonyms")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark each cluster's representative as `kept`."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents", spread=True)
    )
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
