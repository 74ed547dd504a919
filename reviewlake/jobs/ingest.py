"""Jobs over the bronze and silver steps: typing, lineage, column guards, filters, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, GOLD_COLUMNS, RAW_COLUMNS
from reviewlake.functions.parsing import empty_to_null, flag_to_boolean, strict_date
from reviewlake.functions.labels import label_from_rating
from reviewlake.jobs import tables
from reviewlake.operators import conform, quality
from reviewlake.operators.dedup import SILVER_PREFERENCE, keep_one_per_key
from reviewlake.plans.layers import silver_from_bronze
from reviewlake.plans.repair import quarantine_lines
from reviewlake.session import new_work_dir
from reviewlake.sources.layers import utc_now, write_layer


def typed_raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines through the fixed 15-column raw schema; bad numbers and dates are null."""
    return tables.raw_reviews(spark, tables_dir)


def lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw rows plus the run's load time and the source path."""
    return tables.bronze(spark, tables_dir)


def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, distinct keys, date range and duplicated review keys of bronze."""
    return quality.bronze_profile(tables.bronze(spark, tables_dir), BRONZE_COLUMNS)


def expected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the 17 expected bronze columns bronze has, also where a delivery lacks some."""
    delivered = conform.select_available(tables.read_table(spark, tables_dir, "raw_reviews"), RAW_COLUMNS)
    bronze = conform.add_lineage(delivered, tables.table_path(tables_dir, "raw_reviews"), utc_now())
    return conform.missing_columns(spark, bronze, BRONZE_COLUMNS)


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver guard: one row per required field, or an error naming the absent ones."""
    return conform.required_field_report(spark, tables.silver(spark, tables_dir))


def bronze_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze's schema as (position, name, data_type, nullable) rows."""
    return conform.schema_rows(spark, tables.bronze(spark, tables_dir))


def bronze_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per bronze column."""
    return quality.null_counts(tables.bronze(spark, tables_dir))


def approx_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct reviews, products and customers in bronze."""
    return quality.approx_distinct_counts(
        tables.bronze(spark, tables_dir),
        ["review_id", "product_id", "customer_id"],
        ["approx_distinct_reviews", "approx_distinct_products", "approx_distinct_customers"],
    )


def rating_votes_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver's float rating and int votes, and gold's truncated int rating."""
    casted = conform.cast_rating_votes(tables.bronze(spark, tables_dir))
    return casted.select(
        "review_id", "star_rating", "helpful_votes", "total_votes",
        conform.truncate_rating("star_rating").alias("gold_star_rating"),
    )


def boolean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vine and verified_purchase as booleans, true only for an exact 'Y'."""
    raw = tables.raw_reviews(spark, tables_dir)
    return raw.select("review_id", flag_to_boolean("vine").alias("vine"),
                      flag_to_boolean("verified_purchase").alias("verified_purchase"))


def review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered date text and its strict yyyy-MM-dd parse."""
    lines = tables.delivered_lines(spark, tables_dir)
    return lines.select(
        empty_to_null("review_id").alias("review_id"),
        F.col("review_date").alias("review_date_text"),
        strict_date(empty_to_null("review_date")).alias("review_date"),
    )


def lowercase_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze column names before and after lower-casing."""
    return conform.column_name_rows(spark, tables.bronze(spark, tables_dir))


def complete_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with every required field present."""
    return conform.drop_incomplete(tables.bronze(spark, tables_dir))


def in_range_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with a rating from 1 to 5."""
    return conform.filter_rating_range(tables.bronze(spark, tables_dir))


def usable_text_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with a rating and a raw body longer than five characters after trimming spaces."""
    return conform.filter_usable_text(tables.bronze(spark, tables_dir))


def deduplicated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per review_id after the completeness and rating filters."""
    bronze = tables.bronze(spark, tables_dir)
    # Bronze types are kept: silver holds the same rows, typed for storage.
    kept = conform.filter_rating_range(conform.drop_incomplete(bronze))
    return keep_one_per_key(kept, "review_id", SILVER_PREFERENCE)


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver row counts, rows lost and the retention ratio."""
    bronze = tables.bronze(spark, tables_dir)
    return quality.retention(spark, bronze.count(), silver_from_bronze(bronze).count())


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct review keys from bronze to silver, and where rows are lost."""
    return quality.layer_row_counts(tables.bronze(spark, tables_dir))


def ratings_to_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze rating with its sentiment label."""
    bronze = tables.bronze(spark, tables_dir)
    return bronze.select("review_id", "star_rating", label_from_rating("star_rating").alias("sentiment_label"))


def gold_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze projected to the gold column list, skipping columns bronze lacks."""
    return conform.select_available(tables.bronze(spark, tables_dir), GOLD_COLUMNS)


def gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold built from silver: usable text, int rating, cleaned text, label."""
    return tables.gold(spark, tables_dir)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines that silver rejects, with the reasons, written as a quarantine layer."""
    return quarantine_lines(spark, tables.delivered_lines(spark, tables_dir), new_work_dir(spark, "quarantine"))
