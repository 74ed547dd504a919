"""Learned quality rules: a decision list over text statistics.

Sequential covering learns rules that reject junk.  A rule is grown one threshold condition
at a time on two thirds of the labelled rows, pruned on the other third, and kept while it is
right there more often than not.  Rows that a rule covers are set aside before the next one
is grown.  The rules become one ordered Spark conditional expression.

Every step counts all labelled rows by feature and value range in one aggregation, so only
histograms of a fixed size reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.columns import fold, write_and_read
from reviewlake.llm.statistics import with_statistics

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Value ranges per feature come from this many quantiles of each class.
QUANTILES = 16
MOST_RULES = 12
MOST_CONDITIONS = 4
#: Share of a rule's held-back rows that must be junk, and the fewest junk rows it must reject.
LEAST_PRECISION = 0.8
LEAST_COVERED = 3


def features(stats: Column) -> dict[str, Column]:
    """What the rules may test: rates, so that a text's length alone decides nothing."""
    n, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_chars"], F.lit(1))
    return {
        "chars_per_word": stats["word_chars"] / n,
        "symbols_per_word": stats["n_symbols"] / n,
        "repeated_lines_per_word": stats["n_dup_lines"] / n,
        "repeated_word_share": stats["n_repeat_words"] / n,
        "capital_share": stats["n_capitals"] / chars,
        "sign_share": stats["n_signs"] / chars,
        "distinct_word_share": stats["n_distinct_words"] / n,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.column(values) for c in rule), F.lit(True))


def keeps(rules: list[Rule], values: dict[str, Column]) -> Column:
    """The decision list as one conditional expression: false at the first rule that fits."""
    if not rules:
        return F.lit(True)
    first, *others = rules
    listed = F.when(covers(first, values), F.lit(False))
    for rule in others:
        listed = listed.when(covers(rule, values), F.lit(False))
    return listed.otherwise(F.lit(True))


def _cut_points(labelled: DataFrame, names: list[str]) -> dict[str, list[float]]:
    """Per feature, where its values may be cut: quantiles of the junk and of the good rows."""
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    rows = labelled.groupBy("junk").agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in names)).collect()
    return {n: sorted({x for r in rows for x in r[n] or []}) for n in names}


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """For each condition on one feature, how many junk and good rows meet it."""
    points_below = lambda name: F.size(F.filter(F.lit(cuts[name]), lambda point: point < F.col(name)))
    ranges = [F.struct(F.lit(n).alias("feature"), points_below(n).alias("range")) for n, c in cuts.items() if c]
    if not ranges:
        return {}
    found = (
        rows.select("junk", F.explode(F.array(*ranges)).alias("at")).groupBy("at.feature", "at.range")
        .agg(F.sum(F.col("junk").cast("int")).alias("junk"), F.count(F.lit(1)).alias("n")).collect()
    )
    by = {(r["feature"], r["range"]): (r["junk"], r["n"] - r["junk"]) for r in found}
    met = {}
    for name, points in cuts.items():
        # Range i holds the values above point i-1 and up to point i.
        spread = [by.get((name, i), (0, 0)) for i in range(len(points) + 1)]
        total = tuple(map(sum, zip(*spread)))
        below = (0, 0)
        for i, point in enumerate(points):
            below = (below[0] + spread[i][0], below[1] + spread[i][1])
            met[Condition(name, False, point)] = below
            met[Condition(name, True, point)] = (total[0] - below[0], total[1] - below[1])
    return met


def _gain(met: tuple[int, int], before: tuple[int, int]) -> float:
    """Information gained about the junk rows that still meet the rule."""
    share = lambda junk, good: math.log2((junk + 1) / (junk + good + 2))
    return met[0] * (share(*met) - share(*before))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], values: dict[str, Column]) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        met = _counts(rows.where(covers(rule, values)), cuts)
        if not met:
            break
        some = next(iter(met))
        before = tuple(map(sum, zip(met[some], met[Condition(some.feature, not some.above, some.threshold)])))
        best = max(met, key=lambda c: _gain(met[c], before))
        if before[1] == 0 or _gain(met[best], before) <= 0:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule, values: dict[str, Column]) -> tuple[Rule, int, int]:
    """The beginning of the rule that does best on held-back rows, with what it covers there."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    junk, good = F.col("junk"), ~F.col("junk")
    row = rows.agg(*(
        F.count_if(covers(start, values) & kind).alias(f"{name}{k}")
        for k, start in enumerate(starts) for name, kind in (("junk", junk), ("good", good))
    )).first()
    found = [(start, row[f"junk{k}"], row[f"good{k}"]) for k, start in enumerate(starts)]
    return max(found, key=lambda x: (x[1] - x[2]) / max(x[1] + x[2], 1))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject junk, learned from rows with `stats`, `good` (0/1) and `doc_id`.

    Rows without a label are left out; without any junk or good rows there are no rules.
    """
    values = features(F.col("stats"))
    table = write_and_read(labelled.where("good is not null").select(
        (F.col("good") == 0).alias("junk"), (fold(F.col("doc_id"), 3) == 0).alias("held_back"),
        *(v.cast("double").alias(n) for n, v in values.items()),
    ), "labelled-statistics")
    columns = {n: F.col(n) for n in values}
    cuts, rules = _cut_points(table, list(values)), []
    while len(rules) < MOST_RULES:
        rest = table.where(keeps(rules, columns))
        rule = _grow(rest.where("not held_back"), cuts, columns)
        if not rule:
            break
        rule, junk, good = _prune(rest.where("held_back"), rule, columns)
        if junk < LEAST_COVERED or junk < LEAST_PRECISION * (junk + good):
            break
        rules.append(rule)
    return rules


def base_failed(stats: Column) -> Column:
    """Texts too short to judge, or with more than a fifth of their words in repeated windows."""
    repeated = 100 * stats["n_repeat_words"] > MOST_REPEATED_PERCENT * stats["n_words"]
    return (stats["n_words"] < FEWEST_WORDS) | repeated


def _measure_and_learn(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """The statistics of all documents, written out, and the rules learned from the labelled ones."""
    measured = write_and_read(with_statistics(docs.select("doc_id", "text"), F.col("text")).drop("text"), "text-statistics")
    passed = measured.where(~base_failed(F.col("stats")))
    return measured, learn_rules(passed.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its statistics, base_failed and kept.

    `labels` holds doc_id and quality (1 good, 0 junk); its null or repeated rows are
    harmless.  A null text has no words and fails.
    """
    measured, rules = _measure_and_learn(docs, labels)
    stats = F.col("stats")
    failed = base_failed(stats)
    return measured.select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & keeps(rules, features(stats))).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rule and the learned rules, all columns kept."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    _, rules = _measure_and_learn(docs, labels)
    stats = F.col("stats")
    measured = with_statistics(docs.select(row), F.col("row.text"))
    return measured.where(~base_failed(stats) & keeps(rules, features(stats))).select("row.*")
