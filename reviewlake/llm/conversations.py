"""Repairs the turn structure of conversations at the least cost.

A sound conversation is an optional system message followed by pairs of a user and an assistant
message, or nothing.  Messages may be kept, given another role, deleted or inserted, each at a
price, and the cheapest edits are found by interval parsing.

The repair grammar is in Chomsky normal form.  A symbol X[p,q] stands for messages that lead from
place p of a sound conversation to place q, and X[p,q] -> X[p,r] X[r,q] are its only binary rules.
Each span of messages has one cell per symbol, with the least (cost, edits) that turn the span into
such messages, insertions included.  Since a symbol names both its ends, every way to split a
longer span gives the same cell.  So spans of 1, 2, 4, ... messages are combined bottom-up, in time
that grows with the conversation's length and not with its cube, and a long conversation is parsed
in segments by many tasks.  Only the segments' cells, about a byte a message, come together.

Messages count in the order of their turn, nulls first; within one turn by a digest of role and
text.  A null role or text counts as an empty one, and a null conversation id is one conversation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import number_rows

#: Messages that are parsed together at most.
SEGMENT = 4096
SPACES = " \t\n\x0b\x0c\r"

#: Where a message leads: from a place and the role's initial to the next place.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
RULES = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
SOUND_ENDS = (START, AFTER_ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

#: Costs of edits; a truncated message that isn't deleted adds its own.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: (cost, initials of the edits, and for each edit the role it gives: = for the old one, - for none)
Edits = tuple[int, str, str]
#: The cheapest edits of a span for each symbol.
Cells = dict[tuple[int, int], Edits]


def _cheapest(options: Iterable[tuple[tuple[int, int], Edits]]) -> Cells:
    cells: Cells = {}
    for symbol, edits in options:
        if symbol not in cells or edits < cells[symbol]:
            cells[symbol] = edits
    return cells


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    return _cheapest(((p, q), (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
                     for (p, r), a in left.items() for (s, q), b in right.items() if r == s)


def _insertions() -> Cells:
    """The cells of an empty span: what insertions alone can do."""
    once = _cheapest([((p, p), (0, "", "")) for p in range(4)]
                     + [((p, q), (INSERT, "I", role)) for (p, role), q in RULES.items() if role in ROLES])
    closed = once
    while (longer := join_spans(closed, once)) != closed:
        closed = longer
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=None)  # a dozen codes
def message_cells(initial: str, fault: str) -> Cells:
    """The cells of one message, with insertions before it."""
    edits = [((p, p), (DELETE, "D", "-")) for p in range(4)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        edits += [((p, q), (KEEP + extra, "K", "=")) for (p, role), q in RULES.items() if role == initial]
        edits += [((p, q), (REROLE + extra, "R", role)) for (p, role), q in RULES.items() if role in ROLES]
    return join_spans(INSERTIONS, _cheapest(edits))


def join_all(spans: list[Cells]) -> Cells:
    """Combines neighbouring spans, two by two, until one is left."""
    while len(spans) > 1:
        spans = [join_spans(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def parse_segment(codes: str) -> Cells:
    """The cells of messages given by two letters each: the role's initial and the fault."""
    return join_all([message_cells(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)])


def best_edits(spans: list[Cells]) -> Edits:
    """The cheapest edits that make the joined spans a sound conversation."""
    whole = join_spans(join_all(spans), INSERTIONS)
    return min(whole[START, end] for end in SOUND_ENDS)


_CELLS = pa.list_(pa.struct([("p", pa.int8()), ("q", pa.int8()), ("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string())]))
_PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()),
                   ("messages", pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())])))])
_CELLS_TYPE = "array<struct<p: tinyint, q: tinyint, cost: long, audit: string, roles: string>>"
_PLAN_TYPE = "struct<cost: long, audit: string, messages: array<struct<source: int, role: string>>>"


def _segment_cells(codes: pa.Array) -> pa.Array:
    parse = lru_cache(maxsize=10_000)(lambda c: [(p, q, *edits) for (p, q), edits in parse_segment(c).items()])
    names = ("p", "q", "cost", "audit", "roles")
    return pa.array([[dict(zip(names, cell)) for cell in parse(c.as_py())] for c in codes], _CELLS)


def _repair_plan(segments: pa.Array) -> pa.Array:
    """From the cells of a conversation's segments to its edits and the messages that result.

    A message names the old one it comes from, unless it is inserted, and its role if that is new.
    """
    plans = []
    for conversation in segments:
        spans = [{(c["p"], c["q"]): (c["cost"], c["audit"], c["roles"]) for c in cells} for cells in conversation.as_py()]
        cost, audit, roles = best_edits(spans)
        messages, source = [], 0
        for edit, role in zip(audit, roles):
            if edit != "D":
                messages.append({"source": None if edit == "I" else source, "role": ROLES.get(role)})
            source += edit != "I"
        plans.append({"cost": cost, "audit": audit, "messages": messages})
    return pa.array(plans, _PLAN)


def _coded(turns: DataFrame) -> DataFrame:
    """Two letters for each message: its role's initial (s, u, a or -) and what is wrong with it.

    b: nothing visible; t: the last visible character ends no sentence; -: neither.
    """
    initial, ending = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(ending == "", "b").when(ending.isin(".", "!", "?"), "-").otherwise("t")
    return turns.select("conv_id", "turn", "same", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits (see `repair_conversations`)."""
    placed = number_rows(_coded(turns), ["conv_id", "turn", "same"], "place")
    repeated = placed.groupBy("same").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    fault = F.when(F.col("fault") == "b", "b").when(F.col("place") > F.col("first"), "d").otherwise(F.col("fault"))
    judged = placed.join(repeated, "same", "left").withColumn("fault", fault)

    rows = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    of_fault = lambda kind: F.count_if(F.col("fault") == kind)
    segments = judged.groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(
        rows.alias("rows"), of_fault("b").alias("blank"), of_fault("d").alias("duplicate"), of_fault("t").alias("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    )
    codes = F.array_join(F.transform("rows", lambda r: F.concat(r["initial"], r["fault"])), "")
    initials = F.array_join(F.transform("rows", lambda r: r["initial"]), "")
    parsed = segments.withColumns({"cells": F.arrow_udf(_segment_cells, _CELLS_TYPE)(codes), "initials": initials}).drop("rows")

    total = lambda name: F.sum(name).cast("long").alias(name)
    parts = F.array_sort(F.collect_list(F.struct("segment", "low", "high", "initials", "cells")))
    whole = parsed.groupBy("conv_id").agg(
        parts.alias("parts"), *map(total, ("blank", "duplicate", "truncated", "turns")), F.min("low").alias("low"), F.max("high").alias("high"))
    # A turn that goes on in the next segment was counted in both.
    n = F.size("parts")
    split = F.zip_with(F.slice("parts", F.lit(1), n - 1), F.slice("parts", F.lit(2), n - 1), lambda a, b: a["high"] == b["low"])
    turns_seen = F.col("turns") - F.size(F.filter(split, lambda same: same))
    all_initials = F.array_join(F.transform("parts", lambda p: p["initials"]), "")
    sound_pairs = F.regexp_count(all_initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    plan = F.arrow_udf(_repair_plan, _PLAN_TYPE)(F.transform("parts", lambda p: p["cells"]))
    return whole.withColumn("plan", plan).select(
        "conv_id", F.coalesce(F.col("high") - F.col("low") + 1 - turns_seen, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", (F.char_length(all_initials) - 1 - sound_pairs).cast("long").alias("illegal"), "plan",
    )


def _messages(rows: Column, plan: Column) -> Column:
    """The repaired messages; texts are taken over from the old ones."""
    return F.transform(plan["messages"], lambda m: F.struct(
        F.coalesce(m["role"], F.get(rows, m["source"])["role"]).alias("role"),
        F.coalesce(F.get(rows, m["source"])["text"], F.lit("")).alias("text")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text) rows; other columns are ignored.

    gaps: turn numbers missing between the first and the last.  blank, duplicate, truncated:
    messages by their first fault, where a duplicate repeats the role and text of an earlier one.
    illegal: neighbours whose roles don't follow each other.  cost and audit: the cheapest edits and
    their initials in order (Keep, Rerole, Delete, Insert), the first by alphabet if several cost
    the same.  repaired: the resulting messages as an array of (role, text), which makes a whole
    conversation one value.  An empty table gives no rows.
    """
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    known = known.withColumn("same", F.md5(F.to_json(F.struct("conv_id", "role", "text"))))
    plans = plan_repairs(known)
    summary = F.struct(*(c for c in plans.columns if c != "conv_id"))
    # Messages and plans meet in one grouping, so that each text is shuffled once.
    messages = known.select("conv_id", F.struct("turn", "same", "role", "text").alias("row"))
    both = messages.unionByName(plans.select("conv_id", summary.alias("found")), allowMissingColumns=True)
    whole = both.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"), F.first("found", ignorenulls=True).alias("found"))
    return whole.select(
        "conv_id", *(F.col("found")[c].alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")),
        F.col("found.plan.cost").alias("cost"), F.col("found.plan.audit").alias("audit"),
        _messages(F.col("rows"), F.col("found.plan")).alias("repaired"),
    )
