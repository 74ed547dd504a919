"""Data-quality metrics of the layers, each a small DataFrame computed in one pass.

Metrics that the original batch scripts computed with one action per column (null
counts, missing ratios) are fused into a single aggregate, and key-based metrics
(distinct and duplicated keys) share one keyed aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, REQUIRED_FIELDS


def _unpivot_rows(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*entries)))


def bronze_profile(bronze: DataFrame, expected: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """One row: shape, distinct review and product keys, date range, duplicated review keys.

    Distinct reviews and products are counted exactly with one keyed aggregation over
    both key columns; a review key on more than one row counts once as duplicated,
    null counting as one key.  missing_columns lists absent expected names in order.
    """
    missing = [c for c in expected if c not in bronze.columns]
    has_date = "review_date" in bronze.columns
    date = F.col("review_date") if has_date else F.lit(None).cast("date")
    keys = bronze.select(
        F.lit("review").alias("kind"), F.col("review_id").alias("key"), date.alias("review_date")
    ).unionByName(
        bronze.select(
            F.lit("product").alias("kind"), F.col("product_id").alias("key"),
            F.lit(None).cast("date").alias("review_date"),
        )
    )
    per_key = keys.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("review_date").alias("lo"),
        F.max("review_date").alias("hi"),
    )
    is_review = F.col("kind") == "review"
    return per_key.agg(
        F.coalesce(F.sum(F.when(is_review, F.col("n"))), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(bronze.columns)).cast("int").alias("column_count"),
        F.count_if(is_review & F.col("key").isNotNull()).cast("bigint").alias("distinct_reviews"),
        F.count_if(~is_review & F.col("key").isNotNull()).cast("bigint").alias("distinct_products"),
        F.min("lo").alias("min_review_date"),
        F.max("hi").alias("max_review_date"),
        F.count_if(is_review & (F.col("n") > 1)).cast("bigint").alias("duplicate_reviews"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(position, column_name, nulls) for every column, from one aggregate."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_rows(wide, entries)


def missing_ratios(df: DataFrame) -> DataFrame:
    """(position, column_name, missing_ratio): nulls / rows per column; null when empty."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.try_divide(F.col(f"c{i}").cast("double"), F.col("_n").cast("double")).alias("missing_ratio"))
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_rows(wide, entries)


def completeness_score(df: DataFrame) -> DataFrame:
    """1 minus the mean missing ratio over all columns, equally weighted; null when empty."""
    ratios = missing_ratios(df)
    return ratios.agg((F.lit(1.0) - F.avg("missing_ratio")).alias("completeness_score"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str], lg_k: int = 21) -> DataFrame:
    """Sketch-based distinct counts, one mergeable HLL sketch per column.

    The sketch keeps exact coupons while a column has few distinct values, so small
    counts are exact, and its error stays well under 1% for large ones.  No shuffle
    of distinct keys is needed: each task builds its sketch and sketches merge.
    """
    return df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("double").alias(n)
        for c, n in zip(columns, names)
    ])


def retention(spark, bronze_rows: int, silver_rows: int) -> DataFrame:
    """(bronze_rows, silver_rows, invalid_rows, retention_ratio) from the two layer counts.

    The ratio is rounded half up to 4 places and is null for an empty bronze.
    """
    one = spark.range(1).select(
        F.lit(bronze_rows).cast("bigint").alias("bronze_rows"),
        F.lit(silver_rows).cast("bigint").alias("silver_rows"),
    )
    return one.select(
        "bronze_rows",
        "silver_rows",
        (F.col("bronze_rows") - F.col("silver_rows")).alias("invalid_rows"),
        F.round(F.try_divide(F.col("silver_rows").cast("double"), F.col("bronze_rows").cast("double")), 4)
        .alias("retention_ratio"),
    )


def label_counts(gold: DataFrame, label: str = "sentiment_label") -> DataFrame:
    """(sentiment_label, reviews) for each label present."""
    return gold.groupBy(label).agg(F.count(F.lit(1)).alias("reviews"))


def _with_share(counts: DataFrame) -> DataFrame:
    # The frame has one row per label, so a global window over it is a few rows.
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.withColumn("ratio", F.col("reviews") / total)


def label_ratios(gold: DataFrame, label: str = "sentiment_label") -> DataFrame:
    """(sentiment_label, reviews, ratio) for each label present."""
    return _with_share(label_counts(gold, label))


def sentiment_summary(gold: DataFrame) -> DataFrame:
    """Per label: reviews, share of all gold rows and mean characters of clean_text."""
    counts = gold.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.char_length("clean_text")).alias("avg_chars"),
    )
    return _with_share(counts).select("sentiment_label", "reviews", "ratio", "avg_chars")


def avg_text_length(gold: DataFrame, column: str = "clean_text") -> DataFrame:
    """Mean characters of the cleaned text; null for an empty gold."""
    return gold.agg(F.avg(F.char_length(column)).alias("avg_review_length"))


def balance_score(gold: DataFrame, label: str = "sentiment_label") -> DataFrame:
    """1 - max_k |n_k - N/K| / N over the K labels present; null for an empty gold."""
    return balance_of_counts(label_counts(gold, label))


def balance_of_counts(counts: DataFrame) -> DataFrame:
    """The balance score from one row per label with its number of reviews."""
    totals = counts.agg(F.sum("reviews").alias("n"), F.count(F.lit(1)).alias("k"),
                        F.collect_list("reviews").alias("counts"))
    worst = F.aggregate(
        F.col("counts"), F.lit(0.0),
        lambda acc, x: F.greatest(acc, F.abs(x - F.col("n") / F.col("k"))),
    )
    return totals.select(F.when(F.col("n") > 0, F.lit(1.0) - worst / F.col("n")).alias("balance_score"))


def class_weights(df: DataFrame, label: str = "sentiment_label") -> DataFrame:
    """(label, rows, weight) with weight N / (K * n_k) over the labels present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.withColumn(
        "weight",
        F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows")),
    )


def manifest(gold: DataFrame, created_at: dt.datetime, label: str = "sentiment_label") -> DataFrame:
    """One record: creation time, row total and rows per label (labels ascending), plus JSON."""
    return _manifest_record(label_counts(gold, label), created_at, label)


def _manifest_record(counts: DataFrame, created_at: dt.datetime, label: str = "sentiment_label") -> DataFrame:
    one = counts.agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(label), F.col("reviews")))))
        .alias("label_distribution"),
    )
    one = one.withColumn("created_at", F.lit(created_at).cast("timestamp"))
    return one.select(
        "created_at",
        "total_rows",
        "label_distribution",
        F.to_json(F.struct(
            F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("created_at"),
            F.col("total_rows"),
            F.col("label_distribution"),
        )).alias("manifest_json"),
    )


def scored_manifest(gold: DataFrame, created_at: dt.datetime) -> DataFrame:
    """The manifest as it is stored beside gold: with completeness_score and balance_score."""
    scores = {"completeness_score": completeness_score(gold), "balance_score": balance_score(gold)}
    return manifest(gold, created_at).withColumns(
        {name: F.lit(score.first()[0]).cast("double") for name, score in scores.items()})


def manifest_of_counts(counts: DataFrame, nulls: int, columns: int, created_at: dt.datetime) -> DataFrame:
    """scored_manifest from gold's reviews per label and the null values in all its columns."""
    values = F.col("total_rows").cast("double") * columns
    return _manifest_record(counts, created_at).withColumns({
        "completeness_score": F.lit(1.0) - F.try_divide(F.lit(float(nulls)), values),
        "balance_score": F.lit(balance_of_counts(counts).first()[0]).cast("double"),
    })


def layer_row_counts(bronze: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows and distinct review keys at bronze, complete, in_range and silver, and rows lost.

    One keyed aggregation over review_id gives every layer's numbers: silver keeps
    one row per distinct key of the in-range rows.
    """
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    rating = F.col("star_rating").cast("float")
    in_range = complete & rating.between(1, 5)
    per_key = bronze.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_bronze"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(in_range).alias("n_in_range"),
    )
    has_key = F.col("review_id").isNotNull()
    wide = per_key.agg(
        F.coalesce(F.sum("n_bronze"), F.lit(0)).alias("bronze_rows"),
        F.count_if(has_key).alias("bronze_keys"),
        F.coalesce(F.sum("n_complete"), F.lit(0)).alias("complete_rows"),
        F.count_if(has_key & (F.col("n_complete") > 0)).alias("complete_keys"),
        F.coalesce(F.sum("n_in_range"), F.lit(0)).alias("in_range_rows"),
        F.count_if(has_key & (F.col("n_in_range") > 0)).alias("in_range_keys"),
    )
    layers = [
        ("bronze", "bronze_rows", "bronze_keys", None),
        ("complete", "complete_rows", "complete_keys", "bronze_rows"),
        ("in_range", "in_range_rows", "in_range_keys", "complete_rows"),
        ("silver", "in_range_keys", "in_range_keys", "in_range_rows"),
    ]
    entries = [
        F.struct(
            F.lit(name).alias("layer"),
            F.col(rows).cast("bigint").alias("rows"),
            F.col(keys).cast("bigint").alias("distinct_review_ids"),
            (F.lit(0) if prev is None else F.col(prev) - F.col(rows)).cast("bigint").alias("lost_rows"),
        )
        for name, rows, keys, prev in layers
    ]
    return _unpivot_rows(wide, entries)
