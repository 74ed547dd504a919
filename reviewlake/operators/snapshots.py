"""Comparing two snapshots of gold: which reviews and which vocabulary terms changed.

Both snapshots come as one table of (review_id, before, after), where each side is a struct of the
other gold columns, or null where that snapshot lacks the review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.config import GOLD_COLUMNS, MAX_FEATURES
from reviewlake.operators.features import top_terms, with_terms
from reviewlake.session import new_work_dir

VALUES = [c for c in GOLD_COLUMNS if c != "review_id"]


def row_changes(both: DataFrame) -> DataFrame:
    """One row per review that differs: added, removed or changed, with the new values.

    changed_columns names the columns that differ, in gold order, and is empty unless both snapshots
    have the review.  Putting the rows in place of the old ones turns the first snapshot into the second.
    """
    differs = F.filter(F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), c) for c in VALUES)), lambda c: c.isNotNull())
    added, removed = F.col("before").isNull(), F.col("after").isNull()
    change = F.when(added, "added").when(removed, "removed").otherwise("changed")
    found = both.select("review_id", change.alias("change"), F.when(added | removed, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"), *(F.col(f"after.{c}").alias(c) for c in VALUES))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def term_changes(both: DataFrame) -> DataFrame:
    """(term, count_before, count_after) over the whole snapshots.

    A text that both snapshots share, as most do, is cut into terms once.
    """
    text = lambda side: F.col(f"{side}.clean_text")
    once = lambda side: F.struct(text(side).alias("clean_text"), F.lit(int(side == "before")).alias("before"), F.lit(int(side == "after")).alias("after"))
    shared = F.struct(text("after").alias("clean_text"), F.lit(1).alias("before"), F.lit(1).alias("after"))
    texts = both.select(F.inline(F.when(text("before") == text("after"), F.array(shared)).otherwise(F.array(once("before"), once("after")))))
    terms = with_terms(texts.where("clean_text IS NOT NULL")).select(F.explode("terms").alias("term"), "before", "after")
    total = lambda side: F.sum(side).cast("bigint").alias(f"count_{side}")
    return terms.groupBy("term").agg(total("before"), total("after"))


def vocabulary_changes(both: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """One row per term among the most frequent of either snapshot: entered, left or kept.

    Counts are those of the whole snapshot, even where the term isn't in its vocabulary.
    """
    spark = both.sparkSession
    path = new_work_dir(spark, "term-changes")
    term_changes(both).write.parquet(path)
    counts = spark.read.parquet(path)
    chosen = [
        top_terms(counts.withColumn("total_count", F.col(f"count_{side}")).where("total_count > 0"), max_features)
        .select("term", "count_before", "count_after", F.lit(side).alias("side"))
        for side in ("before", "after")
    ]
    sides = chosen[0].unionByName(chosen[1]).groupBy("term", "count_before", "count_after").agg(F.collect_set("side").alias("sides"))
    status = F.when(F.size("sides") == 2, "kept").when(F.array_contains("sides", "after"), "entered").otherwise("left")
    return sides.select("term", status.alias("status"), "count_before", "count_after",
                        (F.col("count_after") - F.col("count_before")).alias("count_change"))
