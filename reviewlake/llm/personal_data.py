"""Personal data in texts, found by strict patterns and by a classifier nobody labelled for.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; those
spans always count.  Looser patterns find further candidates, such as numbers written without a
country code, spelled-out addresses and access keys.  For each candidate several labelers vote:
its pattern, word lists, the words before it and its surroundings.  Expectation-maximisation
over all documents' votes estimates how reliable each labeler is, and a classifier trained on the
resulting probabilities decides which candidates are added.

Votes and features take few values, so Spark counts their combinations over the whole corpus and
the fitting sees a small table.  Positions count characters; the end is exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
SPELLED_EMAIL = re.compile(r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}+(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[a-z]{2,63}+)+")
SECRET = re.compile(r"(?i)(?<![a-z])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\x20?[=:]\x20?\"?([a-z0-9_/+-]{12,}+)")
#: Words that announce a kind of data, and first digits of card numbers by network.
ANNOUNCING = {
    "email": ("mail", "contact", "write", "@"), "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "debit", "iban", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "secret": ("token", "secret", "password", "key"),
}
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
MAIL_DOMAINS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "io")
BEFORE = 24

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Looks at each @ once, so long texts without addresses stay cheap."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.fullmatch(text[start - 1]):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that are certain, by kind and start, and those that failed a pattern's check."""
    good, failed = list(emails(text)) if "@" in text else [], []
    if DIGIT.search(text):
        checks = (
            ("ip", IP, lambda s: all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in s.split("."))),
            ("card", CARD, lambda s: 16 <= len(d := digits_of(s)) <= 19 and passes_luhn(d)),
            ("phone", PHONE, lambda s: 8 <= len(digits_of(s)) <= 15),
        )
        for kind, pattern, check in checks:
            if kind == "phone" and "+" not in text:
                continue
            for m in pattern.finditer(text):
                (good if check(m[0]) else failed).append((kind, *m.span()))
    return good, failed


def union_of(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches of text that the spans cover, in order; overlapping spans share one."""
    stretches: list[tuple[int, int]] = []
    for start, end in sorted((a, b) for _, a, b in spans):
        if stretches and start < stretches[-1][1]:
            stretches[-1] = stretches[-1][0], max(end, stretches[-1][1])
        else:
            stretches.append((start, end))
    return stretches


def candidates(text: str, certain: list[Span], failed: list[Span]) -> list[Span]:
    """Further spans that may be personal data and overlap neither certain ones nor each other."""
    found = [s for s in failed if s[0] == "card" and 13 <= len(digits_of(text[s[1]:s[2]])) <= 19]
    if DIGIT.search(text):
        found += [("phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
    if "=" in text or ":" in text:
        found += [("secret", *m.span(1)) for m in SECRET.finditer(text)]
    if ("(" in text or "[" in text) and "at" in text.lower():
        found += [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)]
    covered = union_of(certain)
    starts = [a for a, _ in covered]
    kept, free_from = [], 0
    for span in sorted(found, key=lambda s: (s[1], -s[2])):
        before = bisect_left(starts, span[2])  # the last covered stretch that begins before the span ends
        if span[1] >= free_from and (before == 0 or covered[before - 1][1] <= span[1]):
            kept.append(span)
            free_from = span[2]
    return kept


def votes(text: str, span: Span, strict: bool) -> tuple[int, ...]:
    """1 for personal data, -1 against and 0 for no opinion: pattern, list, context, surroundings."""
    kind, start, end = span
    inside, before = text[start:end], text[max(0, start - BEFORE):start].lower()
    digits = digits_of(inside)
    listed = {
        "email": inside.lower().rpartition(".")[2].strip("])( ") in MAIL_DOMAINS, "ip": not inside.startswith(("0", "127.", "255.")),
        "card": digits.startswith(CARD_STARTS), "phone": len(digits) >= 10, "secret": bool(digits) and len(set(inside)) >= 8,
    }[kind]
    announced = any(word in before for word in ANNOUNCING[kind])
    edges = text[max(0, start - 1):start] + text[end:end + 1]
    return (1 if strict else -1 if kind == "card" else 0, 1 if listed else -1, 1 if announced else 0, -1 if any(c.isalnum() for c in edges) else 1)


def traits(text: str, span: Span) -> tuple[str, ...]:
    """What the final classifier sees: the span's kind, size, make-up and neighbours."""
    kind, start, end = span
    inside = text[start:end]
    digits = digits_of(inside)
    beside = lambda c: "letter" if c.isalpha() else "digit" if c.isdigit() else "space" if c.isspace() or not c else "sign"
    return (
        kind, f"{kind} size {min(len(inside) // 4, 12)}", f"{kind} checksum {kind == 'card' and passes_luhn(digits)}",
        f"{kind} start {digits[:1] if kind == 'card' else ''}", f"{kind} parted {any(c in inside for c in ' .-')}",
        f"{kind} announced {any(w in text[max(0, start - BEFORE):start].lower() for w in ANNOUNCING[kind])}",
        f"{kind} before {beside(text[max(0, start - 1):start])}", f"{kind} after {beside(text[end:end + 1])}",
    )


def estimate(ballots: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each combination of votes is personal data, by expectation-maximisation.

    Each labeler is right with a probability of its own whenever it has an opinion.
    """
    right, share = np.full(ballots.shape[1], 0.8), 0.5
    chance = np.full(len(ballots), 0.5)
    for _ in range(rounds):
        strength = np.log(right / (1 - right))
        chance = 1 / (1 + np.exp(-(ballots @ strength + np.log(share / (1 - share)))))
        agree = np.where(ballots > 0, chance[:, None], 1 - chance[:, None]) * (ballots != 0)
        weight = (ballots != 0) * counts[:, None]
        # Two votes of prior belief keep a labeler from being trusted or distrusted blindly.
        right = np.clip(((agree * counts[:, None]).sum(axis=0) + 1.6) / (weight.sum(axis=0) + 2), 0.55, 0.99)
        share = np.clip((chance @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
    return chance


@dataclass
class SpanClassifier:
    """A logistic classifier over the traits of a span."""

    weights: dict[str, float]

    def accepts(self, text: str, span: Span) -> bool:
        return sum(self.weights.get(t, 0.0) for t in traits(text, span)) > 0


def train_classifier(seen: list[tuple[list[int], list[str], int]], steps: int = 400) -> SpanClassifier:
    """Fits the classifier on combinations of votes and traits with their counts."""
    if not seen:
        return SpanClassifier({})
    seen = sorted(seen)
    counts = np.array([n for _, _, n in seen], float)
    target = estimate(np.array([v for v, _, _ in seen], float), counts)
    names = sorted({t for _, row, _ in seen for t in row})
    place = {t: i for i, t in enumerate(names)}
    x = np.zeros((len(seen), len(names)))
    for i, (_, row, _) in enumerate(seen):
        x[i, [place[t] for t in row]] = 1
    share, w = counts / counts.sum(), np.zeros(len(names))
    for _ in range(steps):
        w -= x.T @ (share * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w
    return SpanClassifier(dict(zip(names, w.tolist())))


def learn_classifier(docs: DataFrame) -> SpanClassifier:
    """Collects every document's votes, counted by combination, and trains on them."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple, int] = {}
            for value in batch["text"]:
                text = value.as_py() or ""
                certain, failed = strict_spans(text)
                for spans, strict in ((certain, True), (candidates(text, certain, failed), False)):
                    for span in spans:
                        key = votes(text, span, strict), traits(text, span)
                        counts[key] = counts.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in counts], pa.list_(pa.int32())), pa.array([k[1] for k in counts], pa.list_(pa.string())), pa.array(list(counts.values()), pa.int64()),
            ], ["votes", "traits", "n"])

    counted = docs.select("text").mapInArrow(convert, "votes array<int>, traits array<string>, n long").groupBy("votes", "traits").agg(F.sum("n").alias("n"))
    return train_classifier([(r["votes"], r["traits"], r["n"]) for r in counted.collect()])


def find_spans(docs: DataFrame) -> DataFrame:
    """Adds `certain_spans` and `spans` (kind, start, end) to every document.

    `spans` also holds what the classifier adds.  Both are ordered by kind, then start.  All
    other columns pass through, and a null text has no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_classifier(docs))
    kept = docs.drop("certain_spans", "spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rank = {k: i for i, k in enumerate(KINDS)}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (rank[s[0]], s[1]))]
        for batch in batches:
            certain_rows, all_rows = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                certain, failed = strict_spans(text)
                added = [s for s in candidates(text, certain, failed) if model.value.accepts(text, s)]
                certain_rows.append(as_rows(certain))
                all_rows.append(as_rows(certain + added))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(certain_rows, kind), pa.array(all_rows, kind)], [*batch.schema.names, "certain_spans", "spans"]
            )

    span = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
    added = [T.StructField(name, T.ArrayType(span)) for name in ("certain_spans", "spans")]
    return kept.mapInArrow(convert, T.StructType([*kept.schema.fields, *added]))


def redact_text(text: str, spans: list[Span]) -> str:
    """Replaces each stretch that the spans cover by the kind of the span that begins it."""
    kinds = {start: kind for kind, start, _ in sorted(spans, key=lambda s: (s[1], s[2]))}
    pieces, done = [], 0
    for start, end in union_of(spans):
        pieces += [text[done:start], f"[{kinds[start].upper()}]"]
        done = end
    return "".join([*pieces, text[done:]])


def redact(found: DataFrame) -> DataFrame:
    """Replaces every span of a text by its kind in brackets, and drops the span columns.

    Nothing of a span stays: spans that overlap are replaced together.  A null text stays null.
    """
    at = found.columns.index("text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                redact_text(text.as_py(), [(s["kind"], s["start"], s["end"]) for s in spans.as_py()]) if len(spans) else text.as_py()
                for text, spans in zip(batch["text"], batch["spans"])
            ]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field("text").type))

    return found.mapInArrow(convert, found.schema).drop("certain_spans", "spans")
