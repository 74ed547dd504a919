"""Reloading quarantined lines whose rating or date is merely miswritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.quarantine import rejected_lines, split_repairable
from reviewlake.sources.layers import read_layer, write_layer
from reviewlake.streaming import merge

QUARANTINE = "quarantine"


def quarantine_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Writes the lines that silver rejects, with the reasons, as the quarantine layer; returns it."""
    return spark.read.parquet(write_layer(rejected_lines(lines), root, QUARANTINE))


def reload_repaired(spark: SparkSession, landing: DataFrame, root: str) -> int:
    """Merges the repairable lines of the quarantine layer into silver and takes them out of the layer.

    The others stay with their reasons.  Returns how many lines were new to silver.  The merge comes
    first and knows its lines again, so a rerun after a stop at any point ends the same.
    """
    repaired, others = split_repairable(read_layer(spark, root, QUARANTINE))
    added = merge.merge_repaired_lines(spark, repaired, landing, root)
    write_layer(others, root, QUARANTINE)
    return added
