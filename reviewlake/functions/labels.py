"""Sentiment labels, their numeric scores and class indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.config import DEFAULT_LABEL, LABELS, SENTIMENT_MAP, SENTIMENT_SCORES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_rating(
    c,
    mapping: Mapping[str, Sequence[int]] = SENTIMENT_MAP,
    default: str = DEFAULT_LABEL,
) -> Column:
    """Label of a rating by the map; ratings outside it, null included, get the default."""
    c = _col(c)
    expr = None
    for label, ratings in mapping.items():
        cond = c.isin(list(ratings))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sentiment_score(c, scores: Mapping[str, int] = SENTIMENT_SCORES) -> Column:
    """-1, 0 or 1 for negative, neutral and positive."""
    c = _col(c)
    expr = None
    for label, score in scores.items():
        expr = F.when(c == label, F.lit(score)) if expr is None else expr.when(c == label, F.lit(score))
    return expr.cast("int")


def label_index(c, labels: Sequence[str] = LABELS) -> Column:
    """Fixed class index of a label: its position in the label order."""
    c = _col(c)
    expr = None
    for i, label in enumerate(labels):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.cast("int")


def index_to_label(c, labels: Sequence[str] = LABELS) -> Column:
    """Inverse of label_index."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), _col(c).cast("int") + 1)
