"""Lazy layer definitions: how each layer derives from the one before it.

These build the plans only; the stage runners in plans.stages write them.  Because
the definitions are lazy, a query over gold that needs only a few columns lets
Catalyst prune the rest all the way down to the scan of the delivered lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.config import DEFAULT_LABEL, FILE_NAME, REQUIRED_FIELDS, SENTIMENT_MAP
from reviewlake.operators.conform import (
    add_lineage,
    drop_incomplete,
    filter_rating_range,
    gold_rows,
    to_silver_columns,
    usable_text,
)
from reviewlake.operators.dedup import SILVER_PREFERENCE, keep_one_per_key
from reviewlake.sources.landing import type_lines


def bronze_from_lines(lines: DataFrame, source: str, clock: dt.datetime) -> DataFrame:
    """Bronze: every delivered line typed through the raw schema, plus lineage."""
    return add_lineage(type_lines(lines), source, clock)


def valid_silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver typing and both row filters (complete, rating 1-5), before deduplication."""
    typed = to_silver_columns(bronze)
    return filter_rating_range(drop_incomplete(typed, REQUIRED_FIELDS))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver: typed, complete, in-range rows, one per review_id.

    Filtering comes first, so an invalid row never displaces a valid one.
    """
    return keep_one_per_key(valid_silver_rows(bronze), "review_id", SILVER_PREFERENCE)


def _typed_deliveries(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Delivered lines with silver's types, the arrival time of their file and its name."""
    arrivals = landing.groupBy(FILE_NAME).agg(F.min("arrived_at").alias("_arrived_at"))
    return to_silver_columns(type_lines(lines.join(arrivals, FILE_NAME, "left"), ["_arrived_at", FILE_NAME]))


# The order of a review's deliveries; ties go by the remaining columns.
DELIVERY_ORDER = ["_arrived_at", FILE_NAME, "total_votes"]


def silver_by_delivery(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """Silver with each review's latest valid delivery: by arrival of its file, file name, then votes.

    The same rows as after merging every file, from one pass over the lines, without lineage.
    """
    valid = filter_rating_range(drop_incomplete(_typed_deliveries(lines, landing)))
    return keep_one_per_key(valid, "review_id", DELIVERY_ORDER).drop("_arrived_at", FILE_NAME)


def unrated_reviews(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """The latest delivery of each review that has usable text but no valid rating in any valid delivery.

    Whether a review has a valid delivery and which of its others is the latest come from one aggregate.
    """
    typed = _typed_deliveries(lines, landing)
    complete = F.forall(F.array(*(F.col(c).isNotNull() for c in REQUIRED_FIELDS if c != "star_rating")), lambda known: known)
    rated = F.coalesce(F.col("star_rating").between(1, 5), F.lit(False))
    values = [*DELIVERY_ORDER, *(c for c in typed.columns if c not in ("review_id", *DELIVERY_ORDER))]
    unrated = complete & ~rated & usable_text(rating=F.lit(0))
    found = typed.where("review_id IS NOT NULL").groupBy("review_id").agg(
        F.bool_or(complete & rated).alias("_in_silver"), F.max(F.when(unrated, F.struct(*values))).alias("_row"))
    return found.where("NOT _in_silver AND _row IS NOT NULL").select("review_id", "_row.*").drop("_arrived_at")


def gold_from_silver(silver: DataFrame, mapping=SENTIMENT_MAP, default_label: str = DEFAULT_LABEL) -> DataFrame:
    """Gold: usable text, integer rating, cleaned text and label, in gold column order."""
    return gold_rows(silver, mapping, default_label)
