"""Counts the tokens of whole documents under a SentencePiece BPE vocabulary.

Most words of a text are vocabulary strings that encode alone as one token.  Which ones do is
proven once, before any text is read, by merging every vocabulary string by itself.  Texts are cut
into pre-tokens where no vocabulary string reaches across; a pre-token among the proven strings
counts one, and only the rest are merged, each task remembering what it has merged.

A null text has no tokens, like an empty one.  Strings of control tokens inside a text are
ordinary text, as in the library's default.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A task remembers so many merged pre-tokens of so many characters at most.
MEMORY, LONGEST_REMEMBERED = 1_000_000, 32
#: Pre-tokens up to this length are merged by scanning a list, longer ones by a heap.
SHORT = 64
#: Longer texts are cut into pre-tokens one at a time, never all at once.
LONG_TEXT = 1_000_000
#: Order of two neighbours that never merge.
NEVER = 1 << 30
#: The vocabulary's sign for a space.
SPACE_SIGN = "▁"


def merge_short(text: str, order: dict[str, int]) -> list[str]:
    """Merges neighbours until none is left: earliest string in the order first, then leftmost."""
    parts, find = list(text), order.get
    orders = [find(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while orders and (first := min(orders)) != NEVER:
        i = orders.index(first)
        parts[i:i + 2] = [joined := parts[i] + parts[i + 1]]
        del orders[i]
        if i:
            orders[i - 1] = find(parts[i - 1] + joined, NEVER)
        if i < len(orders):
            orders[i] = find(joined + parts[i + 1], NEVER)
    return parts


def merge_long(text: str, order: dict[str, int]) -> list[str]:
    """The same for any length: time grows hardly faster than the text."""
    parts = list(text)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    pairs = [(order[two], i, two) for i in range(len(parts) - 1) if (two := text[i:i + 2]) in order]
    heapify(pairs)
    while pairs:
        _, i, joined = heappop(pairs)
        j = after[i]
        if j == len(parts) or not parts[i] or parts[i] + parts[j] != joined:
            continue  # one of the two was merged with another neighbour before
        parts[i], parts[j] = joined, ""
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts) and (two := parts[left] + parts[after[left]]) in order:
                heappush(pairs, (order[two], left, two))
    return [p for p in parts if p]


def count_merged(text: str, order: dict[str, int]) -> int:
    """Tokens of a pre-token; characters outside the vocabulary count one for each of their bytes."""
    parts = merge_short(text, order) if len(text) <= SHORT else merge_long(text, order)
    return sum(1 if p in order else len(p.encode()) for p in parts)


@dataclass(frozen=True)
class PieceVocabulary:
    """What counting needs of a vocabulary; spaces are written as spaces."""

    #: Order of each string in merging; equal scores share one.
    order: dict[str, int]
    #: Strings proven to encode alone as one token.
    whole: frozenset[str]
    #: Matches the pre-tokens of a text.
    pre_tokens: str

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Reads a SentencePiece model file and proves which of its strings are whole tokens."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)) or model.normalize("ﬁ  x ") != f"{SPACE_SIGN}ﬁ  x ".replace(" ", SPACE_SIGN):
            raise ValueError(f"{path}: only models with byte fallback and without normalisation can be counted")
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
        return cls.of_scores({model.id_to_piece(i).replace(SPACE_SIGN, " "): model.get_score(i) for i in ids if not special(i)})

    @classmethod
    def of_scores(cls, scores: dict[str, float]) -> PieceVocabulary:
        places = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        order = {piece: places[score] for piece, score in scores.items()}
        if any(re.search("[^ ] ", piece) for piece in order):
            raise ValueError("a vocabulary string holds a space behind another character")
        # A character that no longer string holds never merges; a space merges only with what follows it.
        joined = "".join(re.escape(c) for c in sorted(set("".join(p for p in order if len(p) > 1)) - {" "})) or " "
        whole = frozenset(piece for piece in order if count_merged(piece, order) == 1)
        return cls(order, whole, f" +[{joined}]*|[{joined}]+|[^ ]")


class _Counts(dict):
    """Tokens of a pre-token: one for proven strings, merged when first seen for others."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__(dict.fromkeys(vocabulary.whole, 1))
        self.vocabulary = vocabulary

    def __missing__(self, pre_token: str) -> int:
        n = count_merged(pre_token, self.vocabulary.order)
        if len(pre_token) <= LONGEST_REMEMBERED:
            if len(self) >= len(self.vocabulary.whole) + MEMORY:
                self.clear()
                self.update(dict.fromkeys(self.vocabulary.whole, 1))
            self[pre_token] = n
        return n


def text_counter(vocabulary: PieceVocabulary):
    """A function that counts the tokens of one text."""
    counts, cuts = _Counts(vocabulary), re.compile(vocabulary.pre_tokens)

    def count(text: str | None) -> int:
        if not text:
            return 0
        # The library puts a space before every text that isn't empty.
        text = " " + text.replace(SPACE_SIGN, " ")
        found = cuts.findall(text) if len(text) <= LONG_TEXT else (m[0] for m in cuts.finditer(text))
        return sum(map(counts.__getitem__, found))

    return count


def token_count(text: str | Column, vocabulary: PieceVocabulary) -> Column:
    """The number of tokens of a text column, as a long; no begin, end or other tokens are added."""

    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = text_counter(vocabulary)
        for batch in texts:
            yield pa.array((count(t.as_py()) for t in batch), pa.int64(), size=len(batch))

    return counted(text)
