"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix, measured in words.  A document's expected copies are
its source's target over the source's size.  Within a source the expected copies are summed
in order, one random offset is added, and a document is emitted once for each whole number
that its sum crosses.  Documents are taken in order of size: then the words taken differ from
the target by less than one of the source's longest documents, whatever the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.columns import number_rows, unit_hash, word_count

#: Weights of the sources in the order of their names, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each word of the documents.
GROWTH = 1.5
#: Times that a document is used at most.
MOST_COPIES = 2


def source_targets(sizes: DataFrame, weights=WEIGHTS, growth: float = GROWTH, most: float = MOST_COPIES) -> DataFrame:
    """Adds `target` to a table with one row per source and its `source_size`.

    Targets share the mix by weight but stop at `most` times the source's size; what is cut
    is shared again among the others.  Sources are capped in order of size over weight, so a
    running sum finds the level at which the others share the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("_weight", weight.cast("double")).withColumn("_most", F.col("source_size") * float(most))
    every = Window.partitionBy()
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) * float(growth) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    shared = weighted.withColumn("_level", rest / F.sum("_weight").over(onward))
    # The first source below its cap sets the level for itself and all after it.
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(every)
    capped = F.least(F.col("_most"), F.coalesce(F.col("_shared"), F.lit(float("inf"))) * F.col("_weight"))
    return shared.withColumn("_shared", level).withColumn("target", capped).select(*sizes.columns, "target")


def plan_mix(docs: DataFrame, seed: int = 0, keys: list[str] | None = None) -> DataFrame:
    """For each document, how many copies the mix takes.

    Returns the key columns (doc_id unless named) with source, size, source_size, target and
    copies.  A null or blank text has size 0; a source of such texts alone has target 0.
    Repeated rows are sampled one by one.
    """
    keys = keys or ["doc_id"]
    sized = docs.select(*keys, "source", word_count(F.col("text")).alias("size"))
    order = [F.col("source").isNull(), "source", "size", F.xxhash64(F.lit(seed), *keys), *keys]
    numbered = number_rows(sized, order, "_number")
    sources = source_targets(
        numbered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_number").alias("_first"))
    ).withColumnRenamed("source", "_source")
    planned = numbered.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("_number") - F.col("_first")
    offset = unit_hash(seed, F.coalesce("source", F.lit("")))
    crossed = lambda n: F.floor(n * rate + offset)
    return planned.withColumn("copies", (crossed(place + 1) - crossed(place)).cast("int")).drop("_number", "_first", "_source")


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix: every row as often as the plan takes it, all columns kept.

    Rows that repeat a doc_id and text share their copies, so none is taken twice for another.
    """
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        "row", F.struct("row.doc_id", F.xxhash64("row.text", "row.source").alias("content")).alias("key")
    )
    slim = keyed.select("key", "row.text", "row.source")
    copies = plan_mix(slim, seed, ["key"]).groupBy(F.col("key").alias("planned")).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("twins"))
    same = F.col("key.doc_id").eqNullSafe(F.col("planned.doc_id")) & (F.col("key.content") == F.col("planned.content"))
    joined = keyed.join(copies.where("copies > 0"), same)
    twin = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
    own = F.floor(F.col("copies") / F.col("twins")) + (twin <= F.col("copies") % F.col("twins")).cast("int")
    return joined.withColumn("own", own).where("own > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("own").cast("long")))).select("row.*")
