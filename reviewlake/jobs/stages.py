"""Jobs that run the writing stages over the table of delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs import tables
from reviewlake.plans import stages
from reviewlake.session import new_work_dir
from reviewlake.sources.layers import read_layer, read_run_log


def _lake(spark: SparkSession) -> stages.Lake:
    return stages.Lake(root=new_work_dir(spark, "lake"))


def _ingested(spark: SparkSession, tables_dir: str) -> stages.Lake:
    """A fresh lake whose bronze layer holds the delivered lines."""
    lake = _lake(spark)
    source = tables.table_path(tables_dir, "raw_reviews")
    stages.bronze_ingest(spark, source, lake, lines=tables.delivered_lines(spark, tables_dir))
    return lake


def bronze_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation stage over bronze: its profile, with null counts, schema and log written beside it."""
    return stages.bronze_validation(spark, _ingested(spark, tables_dir))


def recorded_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze's schema as the validation stage recorded it, next to the schema document in its log."""
    lake = _ingested(spark, tables_dir)
    stages.bronze_validation(spark, lake)
    return read_layer(spark, lake.root, "bronze_schema")


def silver_refine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver stage over bronze: typed, complete, in-range rows, one per review."""
    return stages.silver_refine(spark, _ingested(spark, tables_dir))


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver from the delivered lines, then the gold stage with its metrics and log."""
    lake = _ingested(spark, tables_dir)
    stages.silver_refine(spark, lake)
    return stages.gold_build(spark, lake)


def stage_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-log rows one full run of the four stages appends."""
    lake = _lake(spark)
    source = tables.table_path(tables_dir, "raw_reviews")
    stages.run_reviews_pipeline(spark, source, lake, lines=tables.delivered_lines(spark, tables_dir))
    return read_run_log(spark, lake.run_log).select(
        "run_id", "run_name", "kind", "key", "value_num", "value_text", "logged_at")


def pipeline_over_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four stages over the table of delivered lines; returns gold."""
    lake = _lake(spark)
    source = tables.table_path(tables_dir, "raw_reviews")
    return stages.run_reviews_pipeline(spark, source, lake, lines=tables.delivered_lines(spark, tables_dir))
