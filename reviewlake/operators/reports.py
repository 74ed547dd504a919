"""Delivery reports over the landing lines: per-file quality and re-delivered reviews.

Lines are compared by a 128-bit digest of their fields (nulls and empty text kept
apart), so counting distinct lines shuffles 16 bytes per line instead of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.config import FILE_NAME, RAW_COLUMNS, REQUIRED_FIELDS
from reviewlake.functions.parsing import empty_to_null, strict_date, strict_int


def line_digest(columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """md5 of the JSON array of the fields: equal digests mean equal raw text."""
    return F.md5(F.to_json(F.array(*[F.col(c) for c in columns])))


def file_quality_report(lines: DataFrame, landing: DataFrame, late_days: int = 30) -> DataFrame:
    """One row per landing file, files without lines included with zeros.

    bad_ratings / bad_dates: non-empty text that does not type (ratings also when
    outside 1-5); missing_required: a required field null after typing;
    repeated_lines: lines minus distinct lines; late_rows: typed review_date more than
    ``late_days`` days before the file's batch_date.
    """
    rating_text = empty_to_null("star_rating")
    date_text = empty_to_null("review_date")
    rating = strict_int(rating_text)
    date = strict_date(date_text)
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        typed = rating if c == "star_rating" else date if c == "review_date" else empty_to_null(c)
        missing = missing | typed.isNull()
    flagged = lines.select(
        FILE_NAME,
        line_digest().alias("_line"),
        (rating_text.isNotNull() & (rating.isNull() | ~rating.between(1, 5))).alias("_bad_rating"),
        (date_text.isNotNull() & date.isNull()).alias("_bad_date"),
        missing.alias("_missing"),
        date.alias("_date"),
    )
    batches = landing.select(FILE_NAME, "batch_date")
    flagged = flagged.join(batches, on=FILE_NAME, how="left")
    late = F.col("_date") < F.date_sub(F.col("batch_date"), late_days)
    # Identical lines share every flag, so counting per (file, line) first is exact.
    per_line = flagged.groupBy(FILE_NAME, "_line").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_bad_rating").alias("_bad_rating"),
        F.first("_bad_date").alias("_bad_date"),
        F.first("_missing").alias("_missing"),
        F.sum(F.when(late, 1).otherwise(0)).alias("_late"),
    )
    per_file = per_line.groupBy(FILE_NAME).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_bad_rating"), F.col("n")).otherwise(0)).alias("bad_ratings"),
        F.sum(F.when(F.col("_bad_date"), F.col("n")).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(F.col("_missing"), F.col("n")).otherwise(0)).alias("missing_required"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("_late").alias("late_rows"),
    )
    out = landing.select(FILE_NAME, "batch_date", "arrived_at").join(per_file, on=FILE_NAME, how="left")
    counts = ["rows", "bad_ratings", "bad_dates", "missing_required", "repeated_lines", "late_rows"]
    return out.select(
        FILE_NAME, "batch_date", "arrived_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def duplicate_review_report(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Review keys (null as one key) on more than one line: lines, files, versions, arrival span."""
    keyed = lines.select("review_id", FILE_NAME, line_digest().alias("_line"))
    per_version = keyed.groupBy("review_id", FILE_NAME, "_line").agg(F.count(F.lit(1)).alias("n"))
    arrivals = landing.select(FILE_NAME, "arrived_at")
    per_version = per_version.join(arrivals, on=FILE_NAME, how="left")
    per_key = per_version.groupBy("review_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct(FILE_NAME).cast("bigint").alias("files"),
        F.count_distinct("_line").cast("bigint").alias("versions"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    return per_key.where(F.col("rows") > 1)
