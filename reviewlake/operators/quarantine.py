"""Delivered lines that silver rejects, set aside whole with the reasons, and the repair of miswritten ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.config import DATE_COLUMNS, FILE_NAME, INT_COLUMNS, RAW_COLUMNS, REQUIRED_FIELDS
from reviewlake.functions.parsing import empty_to_null, strict_date, strict_int

# One digit from 1 to 5, also written with a point and zeros.
RATING_TEXT = r"\A[1-5](\.0+)?\z"
# The ways in which a date may be written, and what each looks like.
DATE_TEXTS = {
    "yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy/MM/dd": r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "dd/MM/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def _fault(field: str) -> Column:
    """'<field> missing' without any text, '<field> invalid' if silver can't use the text, else null."""
    text = empty_to_null(field)
    usable = strict_int(text).between(1, 5) if field in INT_COLUMNS else strict_date(text).isNotNull() if field in DATE_COLUMNS else F.lit(True)
    return F.when(text.isNull(), f"{field} missing").when(~F.coalesce(usable, F.lit(False)), f"{field} invalid")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines that silver's row filters reject, as delivered, with a reason for each failing field.

    Every line is either returned here or passes the filters; one that silver drops only because its
    key was delivered again is no reject.
    """
    reasons = F.filter(F.array(*map(_fault, REQUIRED_FIELDS)), lambda fault: fault.isNotNull())
    return lines.select(*RAW_COLUMNS, FILE_NAME, reasons.alias("reasons")).where(F.size("reasons") > 0)


def _rating_meant(text: Column) -> Column:
    """The digit that a rating stands for, outer spaces ignored; null if it stands for none."""
    return F.when(F.trim(text).rlike(RATING_TEXT), F.left(F.trim(text), F.lit(1)))


def _date_meant(text: Column) -> Column:
    """The yyyy-MM-dd text of a valid date in one of the known ways of writing, outer spaces ignored, else null."""
    dates = (F.when(F.trim(text).rlike(looks), F.try_to_date(F.trim(text), form)) for form, looks in DATE_TEXTS.items())
    return F.date_format(F.coalesce(*dates), "yyyy-MM-dd")


def split_repairable(rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rejected lines whose rating or date is merely miswritten, corrected, and all others as they are.

    A line with any fault that can't be repaired stays whole among the others, with all its reasons.
    """
    meant = {"star_rating": _rating_meant(F.col("star_rating")), "review_date": _date_meant(F.col("review_date"))}
    invalid = {c: F.array_contains("reasons", f"{c} invalid") for c in meant}
    mended = F.struct(*(F.when(invalid[c], meant[c]).otherwise(F.col(c)).alias(c) for c in meant))
    beyond = F.array_except("reasons", F.array(*(F.lit(f"{c} invalid") for c in meant)))
    judged = rejected.withColumn("_mended", mended)
    repairable = (F.size(beyond) == 0) & F.col("_mended.star_rating").isNotNull() & F.col("_mended.review_date").isNotNull()
    repaired = judged.where(repairable).withColumns({c: F.col(f"_mended.{c}") for c in meant})
    return repaired.drop("_mended", "reasons"), judged.where(~repairable).drop("_mended")
