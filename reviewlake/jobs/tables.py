"""Shared inputs of the jobs: the tables of a folder and the layers derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.conform import gold_rows
from reviewlake.plans.layers import bronze_from_lines, gold_from_silver, silver_by_delivery, silver_from_bronze
from reviewlake.sources.landing import read_landing_table, type_lines
from reviewlake.sources.layers import utc_now


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered review lines with their fields as text, plus file_name."""
    return read_landing_table(spark, table_path(tables_dir, "raw_reviews"))


def raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines typed through the raw schema (no file_name)."""
    return type_lines(delivered_lines(spark, tables_dir))


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze over the delivered lines, with this run's load time and the source path."""
    return bronze_from_lines(delivered_lines(spark, tables_dir), table_path(tables_dir, "raw_reviews"), utc_now())


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_bronze(bronze(spark, tables_dir))


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_from_silver(silver(spark, tables_dir))


def latest_gold(spark: SparkSession, tables_dir: str, also=()) -> DataFrame:
    """Gold over each review's latest delivery, with further silver columns named in ``also``."""
    silver = silver_by_delivery(delivered_lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files"))
    return gold_rows(silver, also=also)


def materialize(spark: SparkSession, df: DataFrame, purpose: str, release=()) -> DataFrame:
    """Writes a job's result to a fresh work table, frees the job's cached frames, reads it back.

    Jobs that persist intermediate frames end this way, so a long session running many
    jobs does not accumulate cached data, and the result no longer depends on them.
    """
    from reviewlake.session import new_work_dir
    from reviewlake.sources.layers import write_layer

    path = write_layer(df, new_work_dir(spark, purpose), "result")
    for frame in release:
        frame.unpersist()
    return spark.read.parquet(path)
