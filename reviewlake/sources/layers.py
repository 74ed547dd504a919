"""Layer tables and the run log, written so a rerun never leaves a partial layer.

Each write of a layer goes to a new version folder under ``<root>/<layer>/``, and
only after Spark has committed the files is the version recorded in an append-only
commit table ``<root>/_commits``.  Readers take the newest recorded version.  A job
that stops halfway leaves an unrecorded folder that no reader sees; its rerun writes
a complete new version.  Nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("run_name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("value_num", T.DoubleType(), True),
    T.StructField("value_text", T.StringType(), True),
    T.StructField("logged_at", T.TimestampType(), False),
])


def new_run_id() -> str:
    """32 hex digits, like the run keys of the run log."""
    return uuid.uuid4().hex


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def write_layer(
    df: DataFrame,
    root: str,
    layer: str,
    partition_by: list[str] | None = None,
) -> str:
    """Writes a new version of a layer and records it; returns the version's path."""
    spark = df.sparkSession
    stamp = utc_now()
    version = f"{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{layer}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit = spark.createDataFrame([(layer, version, path, stamp)], _COMMIT_SCHEMA)
    commit.write.mode("append").parquet(f"{root}/_commits")
    return path


def layer_path(spark: SparkSession, root: str, layer: str) -> str:
    """Path of the newest committed version of a layer."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/_commits")
        latest = (
            commits.where(F.col("layer") == layer)
            .orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("path")
            .first()
        )
    except Exception as exc:  # no commit table yet
        raise FileNotFoundError(f"no committed layer '{layer}' under {root}") from exc
    if latest is None:
        raise FileNotFoundError(f"no committed layer '{layer}' under {root}")
    return latest["path"]


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """The newest committed version of a layer."""
    return spark.read.parquet(layer_path(spark, root, layer))


def log_rows(
    values: DataFrame,
    run_id: str,
    run_name: str,
    metrics: list[str] = (),
    params: list[str] = (),
    logged_at: dt.datetime | None = None,
) -> DataFrame:
    """Long run-log rows from the columns of a metrics frame.

    Each metric column becomes a row with value_num set; each param column a row with
    value_text set.  The frame is usually one row; every row of it is logged.
    """
    logged_at = logged_at or utc_now()
    entries = [
        F.struct(
            F.lit("metric").alias("kind"),
            F.lit(k).alias("key"),
            F.col(f"`{k}`").cast("double").alias("value_num"),
            F.lit(None).cast("string").alias("value_text"),
        )
        for k in metrics
    ] + [
        F.struct(
            F.lit("param").alias("kind"),
            F.lit(k).alias("key"),
            F.lit(None).cast("double").alias("value_num"),
            F.col(f"`{k}`").cast("string").alias("value_text"),
        )
        for k in params
    ]
    if not entries:
        return values.sparkSession.createDataFrame([], RUN_LOG_SCHEMA)
    rows = values.select(F.inline(F.array(*entries)))
    return rows.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_name).alias("run_name"),
        "kind",
        "key",
        "value_num",
        "value_text",
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
    )


def append_run_log(rows: DataFrame, path: str) -> None:
    """Appends rows to the run-log table; earlier runs stay."""
    rows.select([f.name for f in RUN_LOG_SCHEMA.fields]).write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)
