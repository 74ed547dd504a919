"""Conversation repair against trying out all edits.  All messages are made up for the tests."""

import random
import re
from itertools import product

from reviewlake.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?")


def first_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        visible = (text or "").rstrip(" \t\n\x0b\x0c\r")
        key = (role or "", text or "")
        faults.append("b" if not visible else "d" if key in seen else "-" if visible[-1] in ".!?" else "t")
        seen.add(key)
    return faults


def cheapest_by_trial(rows, most_inserted=2):
    """Every choice of edits with up to so many insertions in each gap; (cost, audit, messages)."""
    faults, best = first_faults(rows), None
    inserts = [""] + ["".join(p) for n in range(1, most_inserted + 1) for p in product("ua", repeat=n)]
    choices = [["D"] if f in "bd" else ["K", "u", "a", "D"] for f in faults]
    for edits in product(*choices):
        for gaps in product(inserts, repeat=len(rows) + 1):
            cost, audit, messages = 0, "", []
            for i, gap in enumerate(gaps):
                cost, audit = cost + 5 * len(gap), audit + "I" * len(gap)
                messages += [(c.ROLES[r], "") for r in gap]
                if i < len(rows):
                    e, (_, role, text) = edits[i], rows[i]
                    audit += e if e in "KD" else "R"
                    cost += {"K": 0, "D": 2}.get(e, 1) + 5 * (faults[i] == "t" and e != "D")
                    if e != "D":
                        messages.append((role or "" if e == "K" else c.ROLES[e], text or ""))
            initials = "".join(r[:1] or "-" for r, _ in messages)
            if SOUND.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, messages)
    return best


def faults_by_hand(rows):
    turns, faults = [t for t, _, _ in rows if t is not None], first_faults(rows)
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal


def random_conversations(n, length=4):
    rng = random.Random(11)
    for key in range(n):
        turns = sorted(rng.sample(range(9), rng.randint(1, length)))
        yield key, [(t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "Why?", "and then", " \n", ""])) for t in turns]


def repaired(spark, chats):
    rows = [(key, *row, "other") for key, chat in chats for row in chat]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    return {r["conv_id"]: r for r in c.repair_conversations(turns).collect()}


def check(found, chats):
    for key, rows in chats:
        r = found[key]
        assert tuple(r)[1:6] == faults_by_hand(rows)
        cost, audit, messages = cheapest_by_trial(rows)
        assert (r["cost"], r["audit"], [tuple(m) for m in r["repaired"]]) == (cost, audit, messages), rows


def test_repairs_are_the_cheapest(spark):
    chats = [*random_conversations(60, 3), (100, [(None, None, "Hi."), (4, "user", None)]), (None, [(1, "user", "A?"), (2, "assistant", "B.")])]
    found = repaired(spark, chats)
    assert len(found) == len(chats)
    check(found, chats)


def test_segments_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(c, "SEGMENT", 2)
    chats = [*random_conversations(25, 3), (200, [(1, "user", "A."), (1, "user", "A."), (1, "user", "A.")])]
    check(repaired(spark, chats), chats)


def test_long_conversation(spark):
    turns = [(i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 10_001)]
    r = repaired(spark, [(1, turns)])[1]
    assert (r["cost"], r["audit"], len(r["repaired"])) == (0, "K" * 10_000, 10_000)


def test_empty_table(spark):
    assert repaired(spark, []) == {}
