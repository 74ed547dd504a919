"""Per-group orderings that stay parallel when one group holds a large share of rows.

A window partitioned by product_id sends a whole product to one task, and one product
holds about a tenth of all reviews.  Instead, a row's place in its group is split
into two parts:

* rows of the group on other (earlier or later) dates, counted from a per-(group,
  date) aggregate -- partial aggregation keeps this cheap for hot groups, and the
  aggregate has one row per group and day, so a window over it is small;
* its place among rows of the same group and date, from a window partitioned by
  (group, date), which spreads a hot group over all of its days.

The join of rows to the day table and that window share one hash partitioning on
(group, date), so the rows shuffle once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.labels import sentiment_score


def _day_totals(df: DataFrame, group: str, date: str, newest_first: bool, value: Column | None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_day_rows")]
    if value is not None:
        aggs.append(F.sum(value).alias("_day_value"))
    days = df.groupBy(group, date).agg(*aggs)
    order = F.col(date).desc() if newest_first else F.col(date).asc()
    before = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = days.withColumn("_rows_before", F.coalesce(F.sum("_day_rows").over(before), F.lit(0)))
    if value is not None:
        out = out.withColumn("_value_before", F.coalesce(F.sum("_day_value").over(before), F.lit(0)))
    return out


def group_positions(
    df: DataFrame,
    group: str,
    date: str,
    tie: str,
    newest_first: bool,
    value: Column | None = None,
) -> DataFrame:
    """Adds, per row, its ordering facts within its group.

    Order: date (descending when newest_first) then ``tie`` ascending.  Adds
    ``_rows_before`` (rows of the group on strictly earlier positions' dates),
    ``_pos`` (0-based position), and when ``value`` is given ``_prefix`` (sum of value
    over positions 0.._pos inclusive).  Group and date must be non-null, as they are in
    gold.
    """
    v = value
    rows = df if v is None else df.withColumn("_v", v)
    days = _day_totals(rows, group, date, newest_first, F.col("_v") if v is not None else None)
    day_cols = [group, date, "_rows_before"] + (["_value_before"] if v is not None else [])
    joined = rows.join(days.select(*day_cols), on=[group, date], how="inner")
    within = Window.partitionBy(group, date).orderBy(F.col(tie).asc())
    out = joined.withColumn("_pos", F.col("_rows_before") + F.row_number().over(within) - 1)
    if v is not None:
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("_prefix", F.col("_value_before") + F.sum("_v").over(running))
    return out


def product_review_rank(gold: DataFrame) -> DataFrame:
    """Rank of each review within its product, newest first; equal dates share a rank.

    review_rank = 1 + rows of the same product with a strictly later date, which is
    rank() over (partition by product order by date desc) without a per-product task.
    """
    days = _day_totals(gold, "product_id", "review_date", True, None)
    ranked = gold.join(
        days.select("product_id", "review_date", "_rows_before"),
        on=["product_id", "review_date"],
        how="inner",
    )
    return ranked.select(
        "review_id", "product_id", "review_date",
        (F.col("_rows_before") + 1).cast("int").alias("review_rank"),
    )


def product_rolling_sentiment(gold: DataFrame, span: int = 6) -> DataFrame:
    """Mean sentiment score of a review and the up to span-1 reviews just before it.

    Order within a product: review_date descending, then review_id ascending, so the
    rows before are newer or tied.  The window sum is the difference of two prefix
    sums; the earlier prefix is looked up by (product, position), a join whose keys are
    unique, so no task receives a whole product.
    """
    score = sentiment_score("sentiment_label")
    pos = group_positions(gold, "product_id", "review_date", "review_id", True, value=score)
    earlier = pos.select(
        F.col("product_id").alias("_p"),
        (F.col("_pos") + span).alias("_q"),
        F.col("_prefix").alias("_prefix_before"),
    )
    joined = pos.join(
        earlier,
        on=[pos["product_id"] == earlier["_p"], pos["_pos"] == earlier["_q"]],
        how="left",
    )
    window_rows = F.least(F.col("_pos") + 1, F.lit(span))
    return joined.select(
        "review_id", "product_id", "review_date",
        F.col("_v").cast("int").alias("sentiment_score"),
        ((F.col("_prefix") - F.coalesce(F.col("_prefix_before"), F.lit(0))) / window_rows)
        .cast("double").alias("avg_sentiment_product"),
    )


def customer_review_sequence(gold: DataFrame) -> DataFrame:
    """1-based place of each review among its customer's, oldest first, then by review_id."""
    pos = group_positions(gold, "customer_id", "review_date", "review_id", False)
    return pos.select(
        "review_id", "customer_id", "review_date",
        (F.col("_pos") + 1).cast("int").alias("review_seq"),
    )


def product_sentiment_profile(gold: DataFrame, recent: int = 6) -> DataFrame:
    """Per product: reviews by label, mean rating, date range and recent sentiment.

    recent_sentiment is the mean score of the product's ``recent`` newest rows (date
    descending, then review_id).  Only rows on a product's newest few days can be
    among them, so positions are computed for those rows alone.
    """
    label = F.col("sentiment_label")
    totals = gold.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(label == "negative").alias("negative"),
        F.count_if(label == "neutral").alias("neutral"),
        F.count_if(label == "positive").alias("positive"),
        F.avg("star_rating").alias("avg_rating"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    days = _day_totals(gold, "product_id", "review_date", True, None).where(F.col("_rows_before") < recent)
    candidates = gold.join(
        days.select("product_id", "review_date", "_rows_before"),
        on=["product_id", "review_date"],
        how="inner",
    )
    within = Window.partitionBy("product_id", "review_date").orderBy(F.col("review_id").asc())
    newest = (
        candidates.withColumn("_pos", F.col("_rows_before") + F.row_number().over(within) - 1)
        .where(F.col("_pos") < recent)
        .groupBy("product_id")
        .agg(F.avg(sentiment_score("sentiment_label")).alias("recent_sentiment"))
    )
    out = totals.join(newest, on="product_id", how="left")
    return out.select(
        "product_id",
        F.col("reviews").cast("bigint"),
        F.col("negative").cast("bigint"),
        F.col("neutral").cast("bigint"),
        F.col("positive").cast("bigint"),
        F.col("avg_rating").cast("double"),
        "first_review_date",
        "last_review_date",
        F.col("recent_sentiment").cast("double"),
    )


def product_monthly_sentiment(gold: DataFrame) -> DataFrame:
    """Per product and review month: reviews, mean rating and mean sentiment score.

    A plain two-key aggregate; partial aggregation keeps the hot product cheap.
    """
    month = F.trunc("review_date", "month").alias("month")
    return gold.groupBy("product_id", month).agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("star_rating").alias("avg_rating"),
        F.avg(sentiment_score("sentiment_label")).alias("avg_sentiment"),
    )
