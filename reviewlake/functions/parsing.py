"""Strict typing of delivered text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole field of optional sign and decimal digits; \z anchors at the very end so
# a trailing line break does not pass.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Four-digit year, two-digit month and day joined by '-'.
_ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """An empty field is missing: '' becomes null, any other text is kept as is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strict_int(c) -> Column:
    """The int value of a field that is an optional sign and digits within int range.

    ' 5', '4.0', '1,204', 'n/a', '' and out-of-range numbers give null.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def strict_date(c) -> Column:
    """The date of a field written exactly as a valid yyyy-MM-dd calendar date.

    '2014-02-30', '2015-13-40', '15/03/2014' and '' give null.  A column that is
    already a date passes through unchanged.
    """
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def ensure_date(c, data_type: str) -> Column:
    """Strict date parsing for text columns; identity for date columns."""
    c = _col(c)
    if data_type == "date":
        return c
    if data_type == "timestamp":
        return F.to_date(c)
    return strict_date(c)


def flag_to_boolean(c) -> Column:
    """True exactly for the text 'Y'; 'y', 'yes', 'N', 'Y ', '' and null are false."""
    return _col(c).eqNullSafe(F.lit("Y"))
