"""Column expressions and table steps that the corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import new_work_dir

#: White space between words: the space and the ASCII controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]++"


def words(text: Column) -> Column:
    """The words of a text as an array; none for a null, empty or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def bound(value: Column, use) -> Column:
    """use(value) with the value computed once per row, however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone: crc32 of the id's digits modulo `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")


def write_and_read(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Cuts the lineage with a table in the shared work folder, so lost executors cost no rework."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Adds gapless row numbers from 0 in the given order.

    Rows are range-partitioned, so no task sees them all; each numbers its own rows, and a
    table with one row per partition holds where each starts.  Rows that tie on the whole
    order are dealt over several partitions and numbered in any order among themselves.
    """
    tie = F.monotonically_increasing_id()
    spread = df.withColumn("_tie", tie).repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = write_and_read(spread.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", part).join(starts, "_part")
    return numbered.withColumn(name, F.col("_start") + place).drop("_part", "_place", "_start")


def unit_hash(seed: int, *values: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / F.lit(math.ldexp(1, 53))
