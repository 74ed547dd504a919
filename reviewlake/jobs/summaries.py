"""Jobs over gold: label shares, quality scores, manifest and per-product orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs import tables
from reviewlake.operators import insights, ordering, quality
from reviewlake.session import new_work_dir
from reviewlake.sources.layers import utc_now, write_layer


def sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: gold reviews, their share and their mean cleaned length."""
    return quality.sentiment_summary(tables.gold(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_counts(tables.gold(spark, tables_dir))


def label_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_ratios(tables.gold(spark, tables_dir))


def avg_clean_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.avg_text_length(tables.gold(spark, tables_dir))


def missing_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_ratios(tables.gold(spark, tables_dir))


def completeness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.completeness_score(tables.gold(spark, tables_dir))


def balance_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.balance_score(tables.gold(spark, tables_dir))


def gold_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of gold, which is stored with its quality scores beside the gold layer."""
    root = new_work_dir(spark, "manifest")
    gold = spark.read.parquet(write_layer(tables.gold(spark, tables_dir), root, "gold"))
    stored = write_layer(quality.scored_manifest(gold, utc_now()), root, "gold_manifest")
    return spark.read.parquet(stored).drop("completeness_score", "balance_score")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights over all gold rows."""
    return quality.class_weights(tables.gold(spark, tables_dir))


def product_review_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.product_review_rank(tables.gold(spark, tables_dir))


def product_rolling_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.product_rolling_sentiment(tables.gold(spark, tables_dir))


def customer_review_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.customer_review_sequence(tables.gold(spark, tables_dir))


def product_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.product_sentiment_profile(tables.gold(spark, tables_dir))


def product_monthly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and month: reviews, mean rating and mean sentiment score."""
    return ordering.product_monthly_sentiment(tables.gold(spark, tables_dir))


def sentiment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment by marketplace, category and year, with subtotals at every level."""
    return insights.sentiment_cube(tables.latest_gold(spark, tables_dir, ["marketplace", "product_category"]))


def complaint_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ten terms that most set its negative reviews apart."""
    gold = tables.latest_gold(spark, tables_dir).select("product_id", "sentiment_label", "clean_text")
    return insights.complaint_terms(tables.materialize(spark, gold, "complaints"))
