"""Shared helpers: building delivered lines in tests and comparing result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from reviewlake.config import FILE_NAME, RAW_COLUMNS


def line(**fields) -> dict:
    """A delivered line: every raw field as text, plus file_name.

    The default values are made up for the tests.
    """
    base = {
        "marketplace": "US", "customer_id": "00000000001", "review_id": "R0000000000001",
        "product_id": "PX00000001", "product_parent": "00000000001", "product_title": "A title",
        "product_category": "Books", "star_rating": "5", "helpful_votes": "0", "total_votes": "0",
        "vine": "N", "verified_purchase": "Y", "review_headline": "Fine",
        "review_body": "A perfectly ordinary review body", "review_date": "2015-01-01",
        FILE_NAME: "reviews_test.tsv",
    }
    base.update(fields)
    return base


def lines_frame(spark, rows: list[dict]):
    cols = RAW_COLUMNS + [FILE_NAME]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                 ", ".join(f"{c} string" for c in cols))


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_sorted(rows) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
