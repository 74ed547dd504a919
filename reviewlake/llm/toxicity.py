"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is a bag of its character n-grams.  A text is the average of the embeddings of all
its n-grams, and a linear softmax over that average gives the score.  Embeddings and softmax
are trained together, so a misspelling never seen in training is scored by the n-grams it
shares with known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.labelled import held_out, labelled_sample

#: Labelled texts that the model is fitted on, at most.
SAMPLE = 8000
SHORTEST, LONGEST = 4, 7
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 10
BATCH = 128
#: Labelled texts that must hold an n-gram for it to be learned; rarer ones are noise.
FEWEST_TEXTS = 8
RATE = 0.02
#: Pull of every parameter towards zero, so that only n-grams that keep helping gain weight.
DECAY = 1.0
#: Averages of hundreds of n-grams are small numbers; the softmax reads them enlarged.
SCALE = 100.0
THRESHOLD = 0.7
#: Odd multipliers that hash the characters of an n-gram, and then the n-gram to its bucket.
STEP, SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def subwords(text: str | None) -> np.ndarray:
    """Buckets of the character n-grams of all words; a space marks both ends of a word."""
    marked = f" {' '.join((text or '').lower().split())} "
    letters = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.cumsum(letters == ord(" "))
    hashes, found = letters, []
    for n in range(2, min(LONGEST, len(letters)) + 1):
        hashes = hashes[:-1] * STEP + letters[n - 1:]
        if n >= SHORTEST:
            inside = spaces[n - 2:-1] == spaces[:1 - n]  # no space but at the ends
            found.append(hashes[inside] * SPREAD >> np.uint64(64 - BUCKETS.bit_length() + 1))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


@dataclass
class Model:
    #: What each n-gram adds to the log odds of the toxic class, before averaging.
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterator[str | None]) -> Iterator[float]:
        for text in texts:
            grams = subwords(text)
            odds = self.weights[grams].sum(dtype=np.float64) / max(len(grams), 1) + self.bias
            yield 1 / (1 + float(np.exp(-np.clip(odds, -50, 50))))


def _shares(text: str) -> np.ndarray:
    """The share of every bucket in the text's n-grams."""
    grams = subwords(text)
    return np.bincount(grams, minlength=BUCKETS) / max(len(grams), 1)


def train(texts: list[str], labels: list[int], seed: int = 0) -> Model:
    """Fits embeddings and softmax by Adam; both classes weigh the same.

    Without texts of both kinds every score is the share of toxic ones, or 0.
    """
    y = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 50.0 if y.any() else -50.0)
    rng = np.random.default_rng(seed)
    share = np.array([1 / max((y == k).sum(), 1) for k in (0, 1)]) * len(y) / 2
    spread = np.zeros(BUCKETS, np.int64)
    for text in texts:
        spread += _shares(text) > 0
    learned = np.flatnonzero(spread >= FEWEST_TEXTS)
    bags = []  # only what is learned, so that long texts take little memory
    for text in texts:
        shares = _shares(text)[learned]
        present = np.flatnonzero(shares).astype(np.uint16)
        bags.append((present, shares[present].astype(np.float32)))
    params = [rng.normal(0, 0.1, (len(learned), DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)]
    params = [p.astype(np.float32) for p in params]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for start in range(0, len(order), BATCH):
            batch = order[start:start + BATCH]
            x = np.zeros((len(batch), len(learned)), np.float32)
            for row, i in enumerate(batch):
                x[row, bags[i][0]] = bags[i][1] * SCALE
            embedding, softmax, bias = params
            hidden = x @ embedding
            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2, dtype=np.float32)[y[batch]]) * (share[y[batch]] / len(batch))[:, None].astype(np.float32)
            slopes = [x.T @ (error @ softmax.T), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, slope, m, s in zip(params, slopes, means, squares):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                move = (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
                p -= RATE * (1 - epoch / EPOCHS) * (move + DECAY * p)
    embedding, softmax, bias = params
    weights = np.zeros(BUCKETS, np.float32)
    weights[learned] = SCALE * embedding @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    Learns from at most `sample` labelled texts outside the held-out fold.  A null or blank
    text has no n-grams and gets the score of the bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(docs, labels, "toxic", sample)))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.scores(t.as_py() for t in batch["text"]), pa.float64(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
