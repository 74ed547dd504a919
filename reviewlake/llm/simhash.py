"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared bit-sliced.  The fingerprints of a block are stored vertically, one
bit plane after the other, so one machine word holds the same bit of 64 fingerprints.  The
distances of 64 pairs are then counted at once by carry-save addition over the planes, and
a word of pairs is abandoned as soon as all of them exceed the radius.

Only fingerprints that agree in two of `radius + 2` parts can be within the radius, so only
those meet in a block.  Equal fingerprints are compared once, and large blocks are split into
pairs of smaller ones.  A block reports links that connect its fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.llm.columns import write_and_read
from reviewlake.llm.components import connected_components

SHINGLE = 4
RADIUS = 4
SEED = 42
BITS = 64
#: Fingerprints of a bucket that are compared in one block; larger buckets are split.
BLOCK = 4096
#: Bit planes counted before looking for words of pairs to abandon.
STRIDE = 8


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The majority bits of the hashed word shingles; A-Z count as a-z.  No words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - shingle)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())), np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """All columns but the text, and the 64-bit fingerprint (as a signed long) of every row."""
    fields = docs.drop("text", "fingerprint").schema.fields
    names = [f.name for f in fields]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    return docs.select(*names, "text").mapInArrow(convert, T.StructType([*fields, T.StructField("fingerprint", T.LongType())]))


def _bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row k holds bit k of all fingerprints, 64 to a word, with a spare word at the end."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    room = np.zeros((BITS, (len(prints) // 64 + 2) * 64), np.uint8)
    room[:, : len(prints)] = bits.T
    return np.packbits(room, axis=1, bitorder="little").view(np.uint64)


def _pack(flags: np.ndarray, words: int) -> np.ndarray:
    room = np.zeros(words * 64, bool)
    room[: len(flags)] = flags
    return np.packbits(room, bitorder="little").view(np.uint64)


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within the radius in the same group; equal groups are adjacent.

    Each step compares every fingerprint with the one `gap` places on, in all groups at once.
    """
    planes = _bit_planes(prints)
    counters = radius.bit_length()
    for gap in range(1, len(prints)):
        together = groups[gap:] == groups[:-gap]
        if not together.any():
            return
        near = _pack(together, planes.shape[1] - 1)
        at = np.flatnonzero(near)
        near = near[at]
        jump, shift = gap // 64, np.uint64(gap % 64)
        counts = np.zeros((counters, len(at)), np.uint64)
        for k in range(0, BITS, STRIDE):
            low, high = at + jump, np.minimum(at + jump + 1, planes.shape[1] - 1)
            moved = planes[k:k + STRIDE, low] >> shift
            if shift:
                moved |= planes[k:k + STRIDE, high] << (np.uint64(64) - shift)
            for carry in planes[k:k + STRIDE, at] ^ moved:
                for counter in counts:
                    counter ^= carry
                    carry = carry & ~counter
                near &= ~carry  # the counters are full: too far apart
            near &= _at_most(counts, radius)
            alive = near != 0
            if not alive.all():
                at, near, counts = at[alive], near[alive], counts[:, alive]
            if not len(at):
                break
        if len(at):
            word, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            first = at[word] * 64 + bit
            yield first, first + gap


def _at_most(counts: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counters, lowest bit first, hold the radius or less."""
    less, equal = np.zeros_like(counts[0]), ~np.zeros_like(counts[0])
    for k in reversed(range(len(counts))):
        if radius >> k & 1:
            less |= equal & ~counts[k]
            equal &= counts[k]
        else:
            equal &= ~counts[k]
    return less | equal


def _connecting_links(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of all near pairs, one link for each two clusters that they join."""
    cluster = np.arange(len(prints))
    a, b = [], []

    def root(i: int) -> int:
        while cluster[i] != i:
            cluster[i] = i = cluster[cluster[i]]
        return i

    for first, second in near_pairs(prints, groups, radius):
        apart = cluster[first] != cluster[second]
        for i, j in zip(first[apart].tolist(), second[apart].tolist()):
            if (x := root(i)) != (y := root(j)):
                cluster[max(x, y)] = min(x, y)
                a.append(i)
                b.append(j)
        while (up := cluster[cluster]).tobytes() != cluster.tobytes():
            cluster = up
    return prints[a], prints[b]


def _part_keys(fingerprint_: Column, radius: int) -> Column:
    """For each two of the fingerprint's parts, a key of which parts they are and their bits."""
    parts = radius + 2
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return F.array(*(
        F.struct(F.lit(n).cast("short").alias("parts"), fingerprint_.bitwiseAND(F.lit(signed(x | y))).alias("bits"))
        for n, (x, y) in enumerate(combinations(masks, 2))
    ))


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs a, b of distinct fingerprints that connect all those within the radius."""
    keyed = prints.select("fingerprint", F.explode(_part_keys(F.col("fingerprint"), radius)).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("parts", "bits").count().where("count > 1")
    pieces = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), pieces)
    blocks = (
        keyed.join(shared, ["parts", "bits"])
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
        .select("fingerprint", F.xxhash64("parts", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(block: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = _connecting_links(values.view(np.uint64), block, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        block = values = np.empty(0, np.int64)
        for batch in batches:
            block = np.concatenate([block, batch["block"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy()])
            whole = np.searchsorted(block, block[-1]) if len(block) else 0  # the last block may go on
            if whole:
                yield links(block[:whole], values[:whole])
                block, values = block[whole:], values[whole:]
        if len(block):
            yield links(block, values)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long").distinct()


def _with_roots(classes: DataFrame, radius: int) -> DataFrame:
    """Adds to each distinct fingerprint the `root` that it shares with all its near copies."""
    roots = connected_components(fingerprint_links(classes, radius)).withColumnRenamed("vertex", "fingerprint")
    return classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links between fingerprints that differ
    in `radius` bits or fewer.  Texts without words have fingerprint 0 and link like others.
    Null ids are kept and never name a component unless it has no other.
    """
    rows = write_and_read(with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle), "fingerprints")
    classes = write_and_read(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    rooted = _with_roots(classes, radius)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return rows.join(named, "fingerprint").select("doc_id", digits, "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents without near copies: of each group one row, with the smallest doc_id there.

    All columns pass through.  Rows are told apart by a key of their own, so different texts
    stay even where ids are null or repeated.
    """
    # The keys depend on how rows are dealt out, so they are written before anything reads them.
    keyed = write_and_read(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").cast("long").alias("doc_id"), "_row")
    prints = with_fingerprints(keyed.select("doc_id", "_row", "text"), shingle)
    classes = write_and_read(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprint-classes")
    survivors = _with_roots(classes, radius).groupBy("root").agg(F.min("first").alias("first"))
    return keyed.join(survivors.select("first._row"), "_row", "left_semi").select(*docs.columns)
