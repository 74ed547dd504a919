"""The four ingestion stages and the end-to-end run, each writing its layer and run log.

Layers live under one root folder (see sources.layers for how a rerun replaces a
layer whole), and every stage appends its parameters and metrics to the run-log
table.  Each stage reads the layer the previous one wrote, so a failing stage stops
the run and leaves earlier layers intact.  Metrics come from the written layer, so
no stage computes its layer twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, DEFAULT_LABEL, GOLD_COLUMNS, SENTIMENT_MAP
from reviewlake.operators import quality
from reviewlake.operators.conform import require_columns, schema_rows
from reviewlake.plans.layers import bronze_from_lines, gold_from_silver, silver_from_bronze
from reviewlake.sources.landing import read_landing_tsv
from reviewlake.sources.layers import (
    append_run_log,
    layer_path,
    log_rows,
    new_run_id,
    read_layer,
    utc_now,
    write_layer,
)


@dataclass
class Lake:
    """Where a run keeps its layers and its run log."""

    root: str
    run_log: str = ""
    clock: dt.datetime = field(default_factory=utc_now)

    def __post_init__(self):
        if not self.run_log:
            self.run_log = f"{self.root}/run_log"


def bronze_ingest(spark: SparkSession, landing: str, lake: Lake, quote: str = "", lines: DataFrame | None = None) -> DataFrame:
    """Landing folder of tab-separated files -> bronze layer.

    Logs rows_read and columns (metrics) and source and output (params).  ``lines``
    may supply already-read delivered lines (for example from a table of lines);
    otherwise the folder is read as tab-separated files.
    """
    if lines is None:
        lines = read_landing_tsv(spark, landing, quote)
    bronze = bronze_from_lines(lines, landing, lake.clock)
    path = write_layer(bronze, lake.root, "bronze")
    written = spark.read.parquet(path)
    rows_read = written.count()  # answered from Parquet footers
    values = spark.range(1).select(
        F.lit(rows_read).alias("rows_read"),
        F.lit(len(bronze.columns)).alias("columns"),
        F.lit(landing).alias("source"),
        F.lit(path).alias("output"),
    )
    append_run_log(log_rows(values, new_run_id(), "bronze_ingest", ["rows_read", "columns"], ["source", "output"]), lake.run_log)
    return written


def bronze_validation(spark: SparkSession, lake: Lake) -> DataFrame:
    """Profiles bronze without rejecting data; stores null counts and the schema beside it.

    Logs row_count, column_count, distinct_reviews, distinct_products and
    duplicate_reviews (metrics), the date range, the layer's path, its column list and its
    schema document (params).  Returns the one-row profile.
    """
    bronze_path = layer_path(spark, lake.root, "bronze")
    bronze = spark.read.parquet(bronze_path)
    profile_path = write_layer(quality.bronze_profile(bronze, BRONZE_COLUMNS), lake.root, "bronze_profile")
    write_layer(quality.null_counts(bronze), lake.root, "bronze_null_counts")
    write_layer(schema_rows(spark, bronze), lake.root, "bronze_schema")
    profile = spark.read.parquet(profile_path)
    values = profile.select(
        "*",
        F.col("min_review_date").cast("string").alias("min_review_date_text"),
        F.col("max_review_date").cast("string").alias("max_review_date_text"),
        F.lit(bronze_path).alias("bronze_path"),
        F.lit(",".join(bronze.columns)).alias("columns"),
        F.lit(bronze.schema.json()).alias("schema"),
    ).withColumnsRenamed({"min_review_date": "_lo", "max_review_date": "_hi"}).withColumnsRenamed(
        {"min_review_date_text": "min_review_date", "max_review_date_text": "max_review_date"}
    )
    metrics = ["row_count", "column_count", "distinct_reviews", "distinct_products", "duplicate_reviews"]
    params = ["min_review_date", "max_review_date", "bronze_path", "columns", "schema"]
    append_run_log(log_rows(values, new_run_id(), "bronze_validation", metrics, params), lake.run_log)
    return profile


def silver_refine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze -> silver: types, complete and in-range rows, one per review_id.

    Logs invalid_rows and retention_ratio (metrics) and bronze_rows, silver_rows and
    process_date (params).
    """
    bronze = read_layer(spark, lake.root, "bronze")
    bronze_rows = bronze.count()
    path = write_layer(silver_from_bronze(bronze), lake.root, "silver")
    silver = spark.read.parquet(path)
    silver_rows = silver.count()
    values = quality.retention(spark, bronze_rows, silver_rows).withColumn(
        "process_date", F.lit(utc_now().strftime("%Y-%m-%d %H:%M:%S"))
    )
    append_run_log(
        log_rows(values, new_run_id(), "silver_refine", ["invalid_rows", "retention_ratio"],
                 ["bronze_rows", "silver_rows", "process_date"]),
        lake.run_log,
    )
    return silver


def gold_metrics(gold: DataFrame) -> DataFrame:
    """The gold stage's metrics as one wide row, from one aggregate and one label count."""
    n = F.count(F.lit(1))
    wide = gold.agg(
        n.alias("total_rows"),
        F.avg(F.char_length("clean_text")).alias("avg_review_length"),
        *[F.try_divide(F.count_if(F.col(c).isNull()).cast("double"), n.cast("double")).alias(f"missing_ratio_{c}")
          for c in gold.columns],
    )
    ratios = [F.col(f"missing_ratio_{c}") for c in gold.columns]
    completeness = F.lit(1.0) - sum(ratios[1:], ratios[0]) / F.lit(len(ratios))
    return wide.withColumn("completeness_score", completeness)


def gold_build(spark: SparkSession, lake: Lake, mapping=SENTIMENT_MAP, default_label: str = DEFAULT_LABEL) -> DataFrame:
    """Silver -> gold, then gold's quality metrics, manifest and run log.

    Fails with the list of absent required fields when silver lacks any.
    """
    silver = require_columns(read_layer(spark, lake.root, "silver"))
    path = write_layer(gold_from_silver(silver, mapping, default_label), lake.root, "gold")
    gold = spark.read.parquet(path)
    created_at = utc_now()
    write_layer(quality.scored_manifest(gold, created_at), lake.root, "gold_manifest")
    ratios = quality.label_ratios(gold).collect()  # one row per label present
    balance = quality.balance_score(gold).first()["balance_score"]
    wide = gold_metrics(gold).withColumns({
        "balance_score": F.lit(balance).cast("double"),
        "n_columns": F.lit(len(gold.columns)),
        "columns": F.lit(", ".join(gold.columns)),
        **{f"label_ratio_{r['sentiment_label']}": F.lit(r["ratio"]) for r in ratios},
    })
    metrics = (
        ["avg_review_length", "completeness_score", "balance_score"]
        + [f"label_ratio_{r['sentiment_label']}" for r in ratios]
        + [f"missing_ratio_{c}" for c in GOLD_COLUMNS if c in gold.columns]
    )
    params = ["total_rows", "n_columns", "columns"]
    append_run_log(log_rows(wide, new_run_id(), "gold_build", metrics, params), lake.run_log)
    return gold


def run_reviews_pipeline(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    quote: str = "",
    mapping=SENTIMENT_MAP,
    default_label: str = DEFAULT_LABEL,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Bronze ingest, bronze validation, silver and gold in order; returns gold."""
    bronze_ingest(spark, landing, lake, quote, lines=lines)
    bronze_validation(spark, lake)
    silver_refine(spark, lake)
    return gold_build(spark, lake, mapping, default_label)
