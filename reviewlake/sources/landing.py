"""Delivered review lines: tab-separated files, or a table of lines, and their typing.

A delivery arrives as tab-separated files with one header line.  Columns bind by
position, never by header name, and the schema is fixed.  Fields are first read as
the text delivered and typed afterwards by strict rules (functions.parsing), so a
bad number or date becomes null and never drops its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import DATE_COLUMNS, FILE_NAME, INT_COLUMNS, LINE_SCHEMA, RAW_COLUMNS
from reviewlake.functions.parsing import empty_to_null, strict_date, strict_int


def _tsv_reader(spark: SparkSession, quote: str):
    # Only the header, separator and schema matter; quoting is off by default so a
    # field that starts with '"' keeps its text instead of swallowing later tabs.
    return (
        spark.read.format("csv")
        .option("sep", "\t")
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("quote", quote)
        .option("escape", "\\" if quote else "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def with_delivery_name(df: DataFrame) -> DataFrame:
    """Adds file_name: the delivered file each line came from.

    In a landing folder laid out by delivery (file_name=<name>/ sub-folders, as a
    partitioned writer produces) the folder names the delivery; otherwise the file's
    own name does.  A field of the line never does, however many fields it has.
    """
    folder = F.regexp_extract(F.col("_metadata.file_path"), f"/{FILE_NAME}=([^/]+)/", 1)
    delivery = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return df.withColumn(FILE_NAME, F.when(folder != "", delivery).otherwise(F.col("_metadata.file_name")))


def read_landing_tsv(spark: SparkSession, folder: str, quote: str = "") -> DataFrame:
    """Every delivered line of every file under a folder, fields as delivered text.

    Returns the 15 review columns as strings plus file_name.  Empty fields are null.
    """
    lines = _tsv_reader(spark, quote).schema(LINE_SCHEMA).load(folder)
    lines = with_delivery_name(lines)
    return lines.select(*RAW_COLUMNS, FILE_NAME)


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Delivered lines kept as a table: the 15 review columns as text plus file_name."""
    return spark.read.parquet(path).select(*RAW_COLUMNS, FILE_NAME)


def type_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Types delivered text fields through the fixed raw schema.

    Empty fields become null in every column; ratings and votes are ints only when
    the whole field is a signed integer in range; review_date is a date only when the
    field is a valid yyyy-MM-dd date.  Other text is kept unchanged.  Columns in
    ``keep`` (for example file_name) are carried along after the 15 typed columns.
    """
    typed = []
    for name in RAW_COLUMNS:
        text = empty_to_null(name)
        if name in INT_COLUMNS:
            typed.append(strict_int(text).alias(name))
        elif name in DATE_COLUMNS:
            typed.append(strict_date(text).alias(name))
        else:
            typed.append(text.alias(name))
    return lines.select(*typed, *(keep or []))


def read_raw_reviews(spark: SparkSession, folder: str, quote: str = "") -> DataFrame:
    """Typed raw reviews from a landing folder of tab-separated files."""
    return type_lines(read_landing_tsv(spark, folder, quote))
