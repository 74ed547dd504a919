"""Jobs over review text: the cleaning steps one by one, and their composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.functions import text
from reviewlake.jobs import tables


def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_reviews(spark, tables_dir).select("review_id", "review_body")


def collapsed_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("review_id", text.collapse_whitespace("review_body").alias("text"))


def lowercased_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("review_id", text.lowercase_text("review_body").alias("text"))


def stripped_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("review_id", text.strip_tags("review_body").alias("text"))


def normalized_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bodies(spark, tables_dir).select("review_id", text.normalize_quotes("review_body").alias("text"))


def cleaned_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_text with its character and word counts."""
    cleaned = _bodies(spark, tables_dir).select("review_id", text.clean_text("review_body").alias("clean_text"))
    return cleaned.select(
        "review_id", "clean_text",
        text.char_count("clean_text").cast("int").alias("n_chars"),
        text.word_count("clean_text").alias("n_words"),
    )


def special_chars_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text keeping only letters, digits and spaces."""
    cleaned = _bodies(spark, tables_dir).select("review_id", text.clean_text("review_body").alias("clean_text"))
    return cleaned.select("review_id", text.strip_special_chars("clean_text").alias("text"))


def gold_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of gold rows (review_id, clean_text, sentiment_label) for a quick look."""
    return tables.gold(spark, tables_dir).select("review_id", "clean_text", "sentiment_label").limit(n)
