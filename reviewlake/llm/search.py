"""Ranks all documents for each of a set of queries by the terms they share.

The search runs in reverse: queries are few and documents many, so the inverted index covers the
queries' terms and goes to every task.  Each document's term counts are streamed through it once,
and a task keeps the best documents found so far for every query in a heap of fixed size.  The
heaps are then merged, first in groups of tasks, then into one for each query.

A query set of any size is searched in blocks of bounded size, each by passes over all documents.

A null or termless text, of a document or a query, matches nothing.  Repeated rows are documents or
queries of their own.  Documents with a null id come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.columns import write_and_read

#: Distinct terms of a block of queries, each counted once for every query that holds it.
BLOCK_POSTINGS = 2_000_000
#: Groups in which the heaps of tasks are merged first.
MERGE_GROUPS = 64
#: Expanded (document, query) pairs that a task scores at once.
PAIRS_AT_ONCE = 1_000_000
#: Stands for a null document id in heaps: above every other id.
NO_ID = (1 << 63) - 1

#: Bytes to terms: letters in lower case, digits and all bytes of other scripts stay, the rest separates.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """How often each query holds each of its terms; `row` tells queries with equal ids apart."""
    ascii_lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    numbered = queries.select(F.col(query_id).alias("query_id"), F.monotonically_increasing_id().alias("row"), ascii_lower.alias("text"))
    single = numbered.select("query_id", "row", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    return single.groupBy("row", "query_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _blocks(held: DataFrame) -> list[tuple[int, int | None]]:
    """Cuts the rows of `query_terms` into blocks of whole queries: (first row, row after the last).

    A block holds BLOCK_POSTINGS terms at most, or one query that has more.
    """
    sizes = held.groupBy("row").agg(F.count(F.lit(1)).alias("terms")).orderBy("row").toLocalIterator()
    bounds, filled = [], 0
    for r in sizes:
        if not bounds or filled + r["terms"] > BLOCK_POSTINGS:
            bounds.append(r["row"])
            filled = 0
        filled += r["terms"]
    return [(a, b) for a, b in zip(bounds, [*bounds[1:], None])]


@dataclass
class Index:
    """The inverted index of a block: which queries hold a term, and how often."""

    numbers: dict[bytes, int]
    starts: np.ndarray
    queries: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, postings: list[tuple[bytes, int, int]]) -> Index:
        """From (term, query number, times)."""
        numbers = {t: i for i, t in enumerate(sorted({t for t, _, _ in postings}))}
        rows = np.array(sorted((numbers[t], q, n) for t, q, n in postings), np.int64).reshape(-1, 3)
        return cls(numbers, np.searchsorted(rows[:, 0], np.arange(len(numbers) + 1)), rows[:, 1], rows[:, 2])


def count_terms(docs: DataFrame, doc_id: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """For each document with a term: n terms in all, and the numbers and counts of those in the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for key, body in zip(batch["doc_id"], batch["text"].cast(pa.large_binary())):
                if found := terms(body.as_py() or b""):
                    counts = Counter(found)
                    shared = sorted(numbers[t] for t in counts.keys() & numbers.keys())
                    rows.append((len(found), shared, counts))
                    ids.append(key.as_py())
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([r[0] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                pa.array([[r[2][names[i]] for i in r[1]] for r in rows], pa.list_(pa.int64())),
            ], ["doc_id", "n", "terms", "counts"])

    names = list(numbers)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class Heaps:
    """The best documents of every query, up to a fixed number, by score and then smallest id."""

    def __init__(self, queries: int, size: int):
        self.size = size
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        #: Scores below these can't enter any more.
        self.least = np.ones(queries, np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hopeful = np.flatnonzero(scores >= self.least[queries])
        for q, score, key in zip(queries[hopeful].tolist(), scores[hopeful].tolist(), ids[hopeful].tolist()):
            heap = self.heaps[q]
            if len(heap) < self.size:
                heappush(heap, (score, -key))
            else:
                heappushpop(heap, (score, -key))
            if len(heap) == self.size:
                self.least[q] = heap[0][0]


def _best_of_task(counted: DataFrame, index: Index, weights: np.ndarray, n_docs: int, n_terms: int, size: int, n_queries: int) -> DataFrame:
    """Scores every counted document for every query of the index; each task returns its heaps."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, held = Heaps(n_queries, size), np.diff(index.starts)
        for batch in batches:
            lengths = batch["terms"].value_lengths().to_numpy()
            doc_ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            length_part = np.array([75 + 25 * n * n_docs // n_terms for n in batch["n"].to_pylist()], np.int64)
            term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), lengths)
            part = weights[term] * (1_000_000_000 * count // (1_000 * count + 12 * length_part[doc]))
            # Documents are taken in runs whose expanded pairs and score tables stay bounded.
            ends = np.concatenate([[0], np.cumsum(lengths)])
            pairs = np.concatenate([[0], np.cumsum(held[term])])[ends] + np.arange(batch.num_rows + 1) * n_queries
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(pairs, pairs[first] + PAIRS_AT_ONCE, "right")) - 1)
                run = slice(ends[first], ends[last])
                times = held[term[run]]
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(index.starts[term[run]], times)
                scores = np.zeros((last - first) * n_queries, np.int64)
                np.add.at(scores, np.repeat(doc[run] - first, times) * n_queries + index.queries[place], np.repeat(part[run], times) * index.times[place])
                hit = np.flatnonzero(scores)
                heaps.add(hit % n_queries, scores[hit], doc_ids[first + hit // n_queries])
                first = last
        rows = [(q, score, -key) for q, heap in enumerate(heaps.heaps) for score, key in heap]
        columns = np.array(rows, np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.T], ["query", "score", "doc_id"])

    return counted.mapInArrow(search, "query long, score long, doc_id long")


def _merge_heaps(found: DataFrame, size: int) -> DataFrame:
    """The best rows of each query over all tasks, with their rank."""
    best_first = [F.col("score").desc(), F.col("doc_id")]
    some = Window.partitionBy("query", "_group").orderBy(*best_first)
    grouped = found.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).withColumn("rank", F.row_number().over(some))
    whole = Window.partitionBy("query").orderBy(*best_first)
    return grouped.where(F.col("rank") <= size).withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= size).drop("_group")


def _search_block(docs: DataFrame, held: list, size: int, doc_id: str, text: str) -> DataFrame:
    rows = {r["row"]: r["query_id"] for r in held}
    places = {row: i for i, row in enumerate(rows)}
    index = Index.of([(r["term"].encode(), places[r["row"]], r["times"]) for r in held])
    counted = write_and_read(count_terms(docs, doc_id, text, index.numbers), "term-counts")
    totals = counted.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    frequency = np.zeros(len(index.numbers), np.int64)
    # One row for each term of the block.
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    found = _best_of_task(counted, index, weights, totals["docs"], totals["terms"], size, len(rows))
    names = docs.sparkSession.createDataFrame(list(enumerate(rows.values())), "query long, query_id long")
    return _merge_heaps(found, size).join(names, "query").select(
        "query_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, queries: DataFrame, size: int = 20, doc_id: str = "doc_id", query_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """The `size` best documents of each query: (query_id, rank from 1, doc_id, score).

    A term weighs floor(1000 ln((2N+2) / (2df+1))), for N documents with terms, df of which hold
    it.  Of tf occurrences, each further one adds less, and so does a document longer than most:
    see `_best_of_task`.  Only scores above 0 count; equal ones rank by id.
    """
    held = write_and_read(query_terms(queries, query_id, text), "query-terms")
    found = []
    for first, end in _blocks(held):
        block = held.where(F.col("row") >= first) if end is None else held.where((F.col("row") >= first) & (F.col("row") < end))
        found.append(_search_block(docs, block.collect(), size, doc_id, text))  # bounded by BLOCK_POSTINGS
    if not found:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
