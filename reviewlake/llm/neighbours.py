"""Quality scores by the votes of the nearest labelled texts.

A text is described by the character pairs it uses and by how often it repeats itself.  A
singular value decomposition of labelled texts turns these into short latent-semantic vectors.
Every document is compared with all labelled vectors, block by block, and the labels of the
nearest vote with the weight of their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.labelled import held_out, labelled_sample

#: Labelled texts that are decomposed and vote, at most.
SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.5
#: Documents that are compared with all labelled vectors at once.
BLOCK = 256
#: Kinds of characters: every printable ASCII sign, other controls, and all other bytes.
KINDS = 97
#: How much a repeated passage counts beside the character pairs.
REPEAT_WEIGHT = 2.0
_KIND = np.array([b - 31 if 32 <= b < 127 else 0 if b < 128 else 96 for b in range(256)], np.int32)
TERMS = KINDS * KINDS + 2


def describe(text: str | None) -> np.ndarray:
    """Square roots of the shares of all character pairs, then of repeated and new passages."""
    data = (text or "").encode()
    kinds = _KIND[np.frombuffer(data, np.uint8)]
    counts = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=TERMS).astype(np.float32) if len(data) > 1 else np.zeros(TERMS, np.float32)
    counts /= max(len(data) - 1, 1)
    words = data.split()
    passages = max(len(words) - 2, 1)
    fresh = len(set(zip(words, words[1:], words[2:]))) / passages if len(words) > 2 else 1.0
    counts[-2:] = REPEAT_WEIGHT * (1 - fresh), fresh
    return np.sqrt(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        terms = np.stack([describe(t) for t in texts])
        near = _unit(terms * self.rarity @ self.basis) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, nearest, axis=1), 1e-6)
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def fit(texts: list[str], labels: list[int], seed: int = 0) -> Voters:
    """Latent vectors of the labelled texts, by a randomised singular value decomposition."""
    if not texts:
        return Voters(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    terms = np.stack([describe(t) for t in texts])
    rarity = np.log((1 + len(texts)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    terms *= rarity
    size = min(DIMENSIONS, len(texts))
    sketch = terms.T @ np.random.default_rng(seed).normal(size=(len(texts), size + 16)).astype(np.float32)
    for _ in range(3):
        sketch = terms.T @ (terms @ np.linalg.qr(sketch)[0])
    span = np.linalg.qr(sketch)[0]
    _, _, turned = np.linalg.svd(terms @ span, full_matrices=False)
    basis = span @ turned[:size].T
    return Voters(rarity, basis, _unit(terms @ basis), np.array(labels, np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    At most `sample` labelled texts outside the held-out fold vote; their vectors are the only
    thing broadcast.  Null texts are compared as empty ones.  Without labels all scores are 0.5.
    """
    voters = docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, labels, "quality", sample)))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                scores = pa.array(voters.value.scores(block["text"].to_pylist()).astype(np.float64))
                yield pa.RecordBatch.from_arrays([block["doc_id"], scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
