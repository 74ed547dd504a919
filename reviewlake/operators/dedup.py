"""One row per key, chosen deterministically with a map-side combinable aggregate.

Keeping one row per key is a ``max`` over the whole row, its columns in order of
preference: each task first reduces its own rows per key, so a key that holds a third of
all rows still shuffles only one row per task, every text travels once, and the choice
does not depend on partitioning (a recomputed task after an executor loss picks the same
row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Silver's tie rule among rows of one review_id: the most voted delivery (re-delivered
# reviews carry higher votes), then the newest date, then the remaining columns.
SILVER_PREFERENCE = [
    "total_votes", "helpful_votes", "review_date", "marketplace", "customer_id",
    "product_id", "product_parent", "product_title", "product_category", "star_rating",
    "vine", "verified_purchase", "review_headline", "review_body",
]


def keep_one_per_key(
    df: DataFrame,
    key: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """One row per key value: the greatest by ``prefer`` (nulls lowest), then by all columns.

    Keys compare as exact values; a null key is one group.  Columns keep their order.
    """
    others = [c for c in df.columns if c != key]
    order = [c for c in prefer if c in others] + [c for c in others if c not in prefer]
    if not order:
        return df.select(key).distinct()
    picked = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
