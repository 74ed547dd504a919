"""Structured Streaming over a landing folder of tab-separated review files.

Files are picked up as they land, one file per micro-batch unless stated otherwise, and Spark's
checkpoint records which files are done, so a restarted query neither skips nor repeats one.

* bronze: typed lines appended through the file sink (exactly once), stamped with
  the micro-batch's processing time; files that wait together share a micro-batch;
* daily counts: reviews per review day and marketplace with a 30-day event-time
  watermark; late rows are dropped by Spark's stateful aggregation and the state
  below the watermark is evicted;
* silver and gold: files are merged by review_id (streaming.merge); those that wait together share
  a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake.config import FILE_NAME, LINE_SCHEMA, RAW_COLUMNS
from reviewlake.sources.landing import type_lines, with_delivery_name
from reviewlake.streaming import merge

#: Partitions of queries that keep or log a few rows per day.  Each costs a task and its own state in every micro-batch.
FEW_PARTITIONS = 8

STREAM_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField(FILE_NAME, T.StringType(), True)])


#: Rows count as late by the watermark after the batch before, also where batches follow each other at once.
#: By default Spark compares them with the watermark of one batch earlier.
LATE_BY_LAST_BATCH = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@contextmanager
def _few_partitions(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Queries that are started meanwhile keep these settings and shuffle into few partitions."""
    key = "spark.sql.shuffle.partitions"
    settings = settings | {key: str(min(int(spark.conf.get(key)), FEW_PARTITIONS))}
    usual = {k: spark.conf.get(k) for k in settings}
    try:
        for k, value in settings.items():
            spark.conf.set(k, value)
        yield
    finally:
        for k, value in usual.items():
            spark.conf.set(k, value)


def landing_stream(spark: SparkSession, landing: str, files_per_batch: int = 1, quote: str = "",
                   part: str | None = None) -> DataFrame:
    """Delivered lines of files as they land: 15 text fields plus file_name.

    ``part`` names a further column for the path of the file, which tells the parts of one
    delivery apart.
    """
    lines = (
        spark.readStream.format("csv")
        .schema(STREAM_SCHEMA)
        .option("sep", "\t")
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", quote)
        .option("escape", "\\" if quote else "")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
    )
    paths = [F.col("_metadata.file_path").alias(part)] if part else []
    return with_delivery_name(lines).select(*RAW_COLUMNS, FILE_NAME, *paths)


def start_bronze_stream(spark: SparkSession, landing: str, bronze: str, checkpoint: str,
                        files_per_batch: int = 200) -> StreamingQuery:
    """Appends each landed file's typed lines to a bronze table, exactly once.

    No file's lines depend on another's, so up to ``files_per_batch`` waiting files are taken together.
    """
    typed = type_lines(landing_stream(spark, landing, files_per_batch), [FILE_NAME]).withColumn(
        "ingestion_timestamp", F.current_timestamp())
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start(bronze)
    )


def start_file_log(spark: SparkSession, bronze: str, log: str, checkpoint: str) -> StreamingQuery:
    """Follows the bronze stream's table and logs the rows of every file as they are appended."""

    def append(rows: DataFrame, batch_id: int) -> None:
        bronze_file_log(rows).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    written = spark.readStream.schema(spark.read.parquet(bronze).schema).parquet(bronze)
    with _few_partitions(spark):
        return (
            written.select(FILE_NAME, "ingestion_timestamp")
            .writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).start()
        )


def file_log(spark: SparkSession, log: str) -> DataFrame:
    """The logged rows per processed file; a batch that was repeated after a stop counts once."""
    once = spark.read.parquet(log).distinct()
    return once.groupBy(FILE_NAME, "ingestion_timestamp").agg(F.sum("rows").cast("bigint").alias("rows"))


def bronze_file_log(bronze: DataFrame) -> DataFrame:
    """Rows per processed file and when it was processed."""
    return bronze.groupBy(FILE_NAME, "ingestion_timestamp").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


# Spark treats an event as late when event_time <= watermark; one extra millisecond
# of delay makes a day exactly 30 days behind the newest day still count.
WATERMARK_DELAY = "30 days 1 millisecond"


def daily_counts_stream(lines: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Reviews per review_date and marketplace, dropping rows behind the watermark."""
    typed = type_lines(lines).where(F.col("review_date").isNotNull())
    timed = typed.withColumn("_event_time", F.col("review_date").cast("timestamp"))
    return (
        timed.withWatermark("_event_time", delay)
        .groupBy("_event_time", "review_date", "marketplace")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .drop("_event_time")
    )


def start_daily_counts(spark: SparkSession, landing: str, table: str, checkpoint: str) -> StreamingQuery:
    """Keeps a table of (batch_id, review_date, marketplace, reviews) updates; see daily_counts."""

    def upsert(updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    with _few_partitions(spark, **LATE_BY_LAST_BATCH):
        return (
            daily_counts_stream(landing_stream(spark, landing))
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(upsert)
            .start()
        )


def daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: each (review_date, marketplace) at its latest update."""
    updates = spark.read.parquet(table)
    key = [F.col("review_date"), F.col("marketplace")]
    latest = updates.groupBy(*key).agg(F.max(F.struct("batch_id", "reviews")).alias("_u"))
    return latest.select("review_date", "marketplace", F.col("_u.reviews").cast("bigint").alias("reviews"))


def start_day_log(spark: SparkSession, landing: str, log: str, checkpoint: str) -> StreamingQuery:
    """Logs each landed file's rows per review day, from which logged_late_rows tells the late ones.

    Runs beside the daily counts, with a checkpoint of its own; Spark drops late rows there
    without saying which file they came in.
    """

    def append(lines: DataFrame, batch_id: int) -> None:
        days = type_lines(lines, [FILE_NAME]).groupBy(FILE_NAME, "review_date").agg(F.count(F.lit(1)).alias("rows"))
        days.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    with _few_partitions(spark):
        return landing_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).start()


def logged_late_rows(spark: SparkSession, log: str, delay_days: int = 30) -> DataFrame:
    """Per streamed file: rows, late_rows behind the watermark of earlier files, and undated_rows."""
    days = spark.read.parquet(log).distinct()
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    marks = days.groupBy("batch_id").agg(F.max("review_date").alias("_newest")).select(
        "batch_id", F.date_sub(F.max("_newest").over(before), delay_days).alias("_watermark"))
    rows_if = lambda test: F.coalesce(F.sum(F.when(test, F.col("rows"))), F.lit(0)).cast("bigint")
    return days.join(marks, "batch_id").groupBy(FILE_NAME).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        rows_if(F.col("review_date") < F.col("_watermark")).alias("late_rows"),
        rows_if(F.col("review_date").isNull()).alias("undated_rows"),
    )


def late_rows_per_file(lines: DataFrame, landing: DataFrame, delay_days: int = 30) -> DataFrame:
    """Rows of each file behind the watermark left by the files delivered before it.

    The watermark before a file is the newest review date of all earlier files
    (arrival order, then name) minus ``delay_days``; rows with a null date are
    counted separately as undated.  One row per file, from per-file aggregates.
    """
    typed = type_lines(lines, [FILE_NAME])
    per_file = typed.groupBy(FILE_NAME).agg(F.max("review_date").alias("_newest"))
    order = landing.select(FILE_NAME, "arrived_at").join(per_file, on=FILE_NAME, how="left")
    before = Window.orderBy("arrived_at", FILE_NAME).rowsBetween(Window.unboundedPreceding, -1)
    marks = order.withColumn("_watermark", F.date_sub(F.max("_newest").over(before), delay_days))
    joined = typed.join(marks.select(FILE_NAME, "_watermark"), on=FILE_NAME, how="left")
    return joined.groupBy(FILE_NAME).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("review_date") < F.col("_watermark")).cast("bigint").alias("late_rows"),
        F.count_if(F.col("review_date").isNull()).cast("bigint").alias("undated_rows"),
    )


def start_gold_stream(spark: SparkSession, landing: str, landing_files: Callable[[], DataFrame], root: str,
                      checkpoint: str, compact_every: int = 100, files_per_batch: int = 200) -> StreamingQuery:
    """Merges each landed file into silver and gold and refreshes the gold manifest.

    Up to ``files_per_batch`` waiting files are taken together.  They are still merged one after the
    other in order of arrival, each with its own counts, but the manifest is refreshed once for all.
    ``landing_files`` is called for every micro-batch, so that it knows files which arrived
    after the stream began.  After every ``compact_every`` batches the tables are compacted.
    """

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        merge.merge_files(spark, lines, landing_files(), root, arrival_required=True)
        merge.refresh_manifest(spark, root)
        if (batch_id + 1) % compact_every == 0:
            merge.compact(spark, root)

    return (
        landing_stream(spark, landing, files_per_batch, part=merge.PART)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch)
        .start()
    )
