"""Byte-level BPE encoding and decoding of whole documents.

Two neighbouring bytes that no vocabulary token holds side by side mark a certain cut: no
merge can ever cross it.  The fragments between cuts are encoded independently and their
ids concatenated, so a task encodes equal fragments once and long texts stay cheap.  The
commonest such cut, before a space that follows a visible character, is made first and on
the whole text; the others are made inside the words of each piece, where the vocabulary's
word pattern, which looks at neighbouring characters, has had its say.

Token ids travel packed, four little-endian bytes each.  A null text encodes like an
empty one: no ids.
"""

from __future__ import annotations

import heapq
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words of the byte-level vocabulary: contractions, letters, digits, other signs, space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes that a task spends on remembered pieces, on words and on fragments each, before it starts afresh.
MEMORY = 100 << 20
#: Bytes of a remembered key's place in its table, beside the key and its ids.
PLACE = 100
#: Longer keys, in characters, hardly ever return, so they are not remembered.
LONGEST_KEY = 200
#: Fragments of more bytes are merged with a heap, whose time grows almost in step with the length.
SHORT_FRAGMENT = 200
#: Order of a pair that no merge joins.
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 byte values in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary (JSON text)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.merge_order = {(a, b): i for i, (a, b, _) in enumerate(merges)}
        self.merged = [c for _, _, c in merges]
        #: Byte pairs that some token holds side by side; every other pair is a certain cut.
        self.joined = {t[i:i + 2] for t in self.tokens.values() for i in range(len(t) - 1)}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def fragments(self, word: bytes) -> list[bytes]:
        """The word cut wherever two neighbouring bytes occur together in no token."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """Applies merges in vocabulary order, each to all its places from left to right."""
        ids = [self.byte_ids[b] for b in fragment]
        if len(ids) > SHORT_FRAGMENT:
            return self._merge_long(ids)
        order = self.merge_order.get
        orders = [order(pair, NEVER) for pair in zip(ids, ids[1:])]
        while orders and (first := min(orders)) != NEVER:
            merged, i = self.merged[first], 0
            for _ in range(orders.count(first)):
                try:
                    i = orders.index(first, i)
                except ValueError:
                    break  # the place overlapped the one before it
                ids[i:i + 2] = [merged]
                del orders[i]
                if i:
                    orders[i - 1] = order((ids[i - 1], merged), NEVER)
                if i < len(orders):
                    orders[i] = order((merged, ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of (order, place), over ids linked to their neighbours."""
        order, end = self.merge_order.get, len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(o, i) for i, pair in enumerate(zip(ids, ids[1:])) if (o := order(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            o, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j == end or order((ids[i], ids[j])) != o:
                continue  # an earlier merge took one of the two
            ids[i], ids[j] = self.merged[o], None
            after[i] = j = after[j]
            if j < end:
                before[j] = i
                if (o := order((ids[i], ids[j]))) is not None:
                    heapq.heappush(heap, (o, i))
            if (h := before[i]) >= 0 and (o := order((ids[h], ids[i]))) is not None:
                heapq.heappush(heap, (o, h))
        return [i for i in ids if i is not None]


class _Packed(dict):
    """Remembers the packed ids of keys, computing the missing ones; bounded in bytes."""

    def __init__(self, encode):
        self.encode = encode
        self.held = 0

    def __missing__(self, key):
        value = self.encode(key)
        if len(key) <= LONGEST_KEY:
            self.held += sys.getsizeof(key) + sys.getsizeof(value) + PLACE
            if self.held > MEMORY:
                self.clear()
                self.held = sys.getsizeof(key) + sys.getsizeof(value) + PLACE
            self[key] = value
        return value


class Codec:
    """Encodes texts to packed ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        pack = lambda ids: b"".join(i.to_bytes(4, "little") for i in ids)
        fragments = _Packed(lambda fragment: pack(v.encode_fragment(fragment)))
        self.words = _Packed(lambda word: b"".join(map(fragments.__getitem__, v.fragments(word.encode()))))
        #: None stands for a piece without a certain cut behind it: it ends in white space.
        self.pieces = _Packed(lambda piece: self.encode_piece(" " + piece) if piece and not piece[-1].isspace() else None)
        self.special = {t: pack([i]) for t, i in v.special.items()}

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(piece)))

    def encode_plain(self, text: str) -> bytes:
        """Encodes a text without special tokens, cut before each space after a visible character."""
        first, *pieces = text.split(" ")
        if pieces and (not first or first[-1].isspace()):
            return self.encode_piece(text)
        packed = list(map(self.pieces.__getitem__, pieces))
        return self.encode_piece(text) if None in packed else self.encode_piece(first) + b"".join(packed)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(t in text for t in self.special):
            return self.encode_plain(text)
        parts = self.vocabulary.split_special.split(text)
        return b"".join(self.special[part] if i % 2 else self.encode_plain(part) for i, part in enumerate(parts))

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = memoryview(packed or b"").cast("I")
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _share(docs: DataFrame, vocabulary_path: str) -> str:
    """Sends the vocabulary file to every executor, later ones included; returns its name."""
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    return vocabulary_path.rstrip("/").rpartition("/")[2]


def _codec(name: str) -> Codec:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Codec(Vocabulary(file.read()))


def _map_column(docs: DataFrame, name: str, source: str, target: str, kind: str, method: str) -> DataFrame:
    """Adds `target`, replacing any column of that name, from `source` by a codec method."""
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c != target])
    arrow_kind = {"binary": pa.large_binary(), "string": pa.large_string()}[kind]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        apply = getattr(codec, method)
        for batch in batches:
            values = pa.array((apply(x.as_py()) for x in batch[source]), arrow_kind, size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, target])

    return kept.mapInArrow(convert, StructType([*kept.schema.fields]).add(target, kind))


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the packed token ids of every text; no special tokens are added.

    A special token's own string inside a text becomes that token.  Other columns pass
    through, and a column already named like the result is replaced.
    """
    return _map_column(docs, _share(docs, vocabulary_path), text, ids, "binary", "encode")


def decode_ids(encoded: DataFrame, vocabulary_path: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Adds the text of packed token ids, special tokens included; null ids give ''."""
    return _map_column(encoded, _share(encoded, vocabulary_path), ids, text, "string", "decode")
