"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import write_and_read


def _stars(edges: DataFrame, outward: bool) -> DataFrame:
    """Links every vertex's neighbours to the smallest vertex near it.

    Outward, the larger neighbours are linked; inward, the vertex and its smaller ones.
    """
    if outward:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = both.join(least, "a")
    if outward:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = near.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each linked vertex: columns vertex and root.

    `edges` holds pairs of non-null long vertices a and b, in any direction and order;
    repeated pairs and loops are harmless.  Each round is written to the shared work folder.
    """
    links, seen = write_and_read(edges.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        links = write_and_read(_stars(_stars(links, True), False), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(roots)
