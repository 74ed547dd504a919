"""A bounded sample of labelled texts, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import fold

#: Folds of the document ids, and the one whose labels are never learned from.
FOLDS, HELD_OUT = 3, 1


def held_out(doc_id):
    return fold(doc_id, FOLDS) == HELD_OUT


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> tuple[list[str], list[int]]:
    """At most `size` texts with their 0/1 labels, half of each kind where there are enough.

    Takes the labelled ids outside the held-out fold with the smallest hashes, so the sample
    does not depend on partitions.  Rows without a label or id are left out, and a document
    with several labels counts once for each kind.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null").where(~held_out(F.col("doc_id")))
    halves = [known.where(F.col("label") == kind).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for kind in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # `size` rows of two numbers at most
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
