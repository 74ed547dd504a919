"""Jobs over delivered files merged by review_id: silver, its history, and what changed in gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reviewlake.config import MAX_FEATURES
from reviewlake.jobs import tables
from reviewlake.operators import snapshots
from reviewlake.plans import repair
from reviewlake.session import new_work_dir
from reviewlake.sources.layers import write_layer
from reviewlake.streaming import files, merge

#: The date whose gold is compared with today's unless another is given.
COMPARED_WITH = dt.datetime(2015, 6, 1)


def _merged(spark: SparkSession, tables_dir: str) -> str:
    """Merges every delivered file into empty tables; returns their folder."""
    root = new_work_dir(spark, "upsert")
    merge.merge_files(spark, tables.delivered_lines(spark, tables_dir),
                      tables.read_table(spark, tables_dir, "landing_files"), root)
    return root


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file merged into an empty silver; returns the resulting silver."""
    return merge.current_silver(spark, _merged(spark, tables_dir))


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each review with its period of validity, written as a layer.

    Later files extend the history by merging them into the same tables.
    """
    root = _merged(spark, tables_dir)
    return spark.read.parquet(write_layer(merge.review_versions(spark, root), root, "review_history"))


def vocabulary_drift(spark: SparkSession, tables_dir: str, as_of: dt.datetime = COMPARED_WITH,
                     max_features: int = MAX_FEATURES) -> DataFrame:
    """Terms that entered or left gold's vocabulary since a date, and how their counts changed."""
    gold = merge.gold_snapshots(spark, _merged(spark, tables_dir), as_of)
    return snapshots.vocabulary_changes(gold, max_features)


def gold_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = COMPARED_WITH) -> DataFrame:
    """Gold reviews added, changed and removed since a date, written as a layer."""
    root = _merged(spark, tables_dir)
    changes = snapshots.row_changes(merge.gold_snapshots(spark, root, since))
    return spark.read.parquet(write_layer(changes, root, "gold_changes"))


def repaired_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after miswritten ratings and dates of quarantined lines were repaired and merged."""
    root = _merged(spark, tables_dir)
    repair.quarantine_lines(spark, tables.delivered_lines(spark, tables_dir), root)
    repair.reload_repaired(spark, tables.read_table(spark, tables_dir, "landing_files"), root)
    return merge.current_silver_with_repairs(spark, root)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each delivered file that arrive behind the 30-day watermark."""
    return files.late_rows_per_file(tables.delivered_lines(spark, tables_dir),
                                    tables.read_table(spark, tables_dir, "landing_files"))


def merged_silver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """silver_upsert without the merge time, for comparison with the reference SQL."""
    return silver_upsert(spark, tables_dir).drop("ingestion_timestamp")


def repaired_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """repaired_silver without the merge time, for comparison with the reference SQL."""
    return repaired_silver(spark, tables_dir).drop("ingestion_timestamp")


def gold_after_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over every delivered file merged in arrival order."""
    return merge.current_gold(spark, _merged(spark, tables_dir))
