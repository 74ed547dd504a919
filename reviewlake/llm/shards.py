"""Shuffled shards of near-equal row counts, without shuffling the rows themselves.

A keyed Feistel network permutes the global row numbers 0..N-1.  The permuted number gives
the shard (its remainder) and the slot within the shard (its quotient), so anybody who knows
N and the seed can compute where a row lies.  Shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import number_rows

ROUNDS = 6
#: Walks end long before this many steps: each leaves the range with odds of 1 in 16 or less.
LONGEST_WALK = 64


def permuted(number: Column, count: int, seed: int) -> Column:
    """The place of row `number` in a pseudo-random permutation of `count` rows.

    The network permutes the pairs of two digits below `side`, a range somewhat larger than
    the count; numbers that land outside the count walk on until they are inside.
    """
    side = max(1, math.isqrt(max(count, 1) - 1) + 1)

    def network(value: Column) -> Column:
        halves = F.struct(F.floor(value / side).alias("a"), (value % side).alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
            lambda s, i: F.struct(
                s["b"].alias("a"), F.pmod(s["a"] + F.pmod(F.xxhash64(F.lit(seed), i, s["b"]), F.lit(side)), F.lit(side)).alias("b")
            ),
            lambda s: s["a"] * side + s["b"],
        )

    # A walk meets each number outside the count once at most.
    steps = min(side * side - count, LONGEST_WALK)
    start = network(number.cast("long"))
    if steps < 1:
        return start
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, lambda x, _: F.when(x < count, x).otherwise(network(x)))


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds `shard` and `slot` to every row; slots count from 0 without gaps in each shard.

    Rows are numbered in the given order, so the result depends neither on files nor on
    partitions.  Null keys come first, repeated rows each get a place of their own, and
    columns already named shard or slot are replaced.
    """
    numbered = number_rows(rows.drop("shard", "slot"), order, "_number")
    count = numbered.count()
    place = numbered.withColumn("_place", permuted(F.col("_number"), count, seed))
    return place.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("_place") / shards).cast("long")
    ).drop("_number", "_place")
