"""Typing, lineage, column guards and row filters between the layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import BRONZE_COLUMNS, REQUIRED_FIELDS
from reviewlake.functions.parsing import ensure_date, flag_to_boolean
from reviewlake.functions.text import clean_text
from reviewlake.functions.labels import label_from_rating
from reviewlake.config import DEFAULT_LABEL, GOLD_COLUMNS, SENTIMENT_MAP


def add_lineage(df: DataFrame, source: str, clock: dt.datetime) -> DataFrame:
    """Appends the run's load time and the source folder to every row.

    The clock is taken once per run by the caller, so every row and every action of
    the run sees the same time.
    """
    # nullif(value, null) keeps both columns nullable, like every other bronze column.
    return df.withColumns({
        "ingestion_timestamp": F.nullif(F.lit(clock).cast("timestamp"), F.lit(None).cast("timestamp")),
        "source_file": F.nullif(F.lit(source).cast("string"), F.lit(None).cast("string")),
    })


def cast_rating_votes(df: DataFrame) -> DataFrame:
    """Rating to float and votes to int, as silver stores them."""
    return df.withColumns({
        "star_rating": F.col("star_rating").cast("float"),
        "helpful_votes": F.col("helpful_votes").cast("int"),
        "total_votes": F.col("total_votes").cast("int"),
    })


def truncate_rating(c="star_rating"):
    """Gold's integer rating: the float rating truncated toward zero."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("int")


def flags_to_boolean(df: DataFrame, columns: Sequence[str] = ("vine", "verified_purchase")) -> DataFrame:
    """Flags become booleans, true only for an exact 'Y'."""
    return df.withColumns({c: flag_to_boolean(c) for c in columns})


def parse_dates(df: DataFrame) -> DataFrame:
    """review_date as a date (strict yyyy-MM-dd for text) and the load time as a timestamp."""
    types = dict(df.dtypes)
    out = {"review_date": ensure_date("review_date", types.get("review_date", "string"))}
    if "ingestion_timestamp" in types and types["ingestion_timestamp"] != "timestamp":
        out["ingestion_timestamp"] = F.try_to_timestamp(F.col("ingestion_timestamp"))
    return df.withColumns(out)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lower-cases every column name, keeping order and data."""
    return df.toDF(*[c.lower() for c in df.columns])


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drops rows with a null (or NaN) in any required field."""
    return df.dropna(how="any", subset=list(required))


def filter_rating_range(df: DataFrame, column: str = "star_rating", low: int = 1, high: int = 5) -> DataFrame:
    """Keeps ratings from low to high inclusive; null is dropped."""
    return df.where(F.col(column).between(low, high))


def usable_text(body="review_body", rating="star_rating", min_chars: int = 5):
    """A rating is present and the raw body, trimmed of plain spaces, is longer than min_chars."""
    b = F.col(body) if isinstance(body, str) else body
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & b.isNotNull() & (F.char_length(F.trim(b, F.lit(" "))) > min_chars)


def filter_usable_text(df: DataFrame) -> DataFrame:
    """Keeps rows with a rating and a body longer than five characters after trimming spaces."""
    return df.where(usable_text())


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Projects listed columns in list order, skipping those the table lacks."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def missing_columns(spark: SparkSession, df: DataFrame, expected: Sequence[str] = BRONZE_COLUMNS) -> DataFrame:
    """One row per expected name: (position, column_name, present). Never raises."""
    present = set(df.columns)
    rows = [(i + 1, name, name in present) for i, name in enumerate(expected)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Passes the table through, or raises ValueError naming absent required fields in order."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"Missing required fields: {absent}")
    return df


def required_field_report(spark: SparkSession, df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """After require_columns passes: one row per required field with present true."""
    require_columns(df, required)
    rows = [(i + 1, name, True) for i, name in enumerate(required)]
    return spark.createDataFrame(rows, "position int, field string, present boolean")


def to_silver_columns(bronze: DataFrame) -> DataFrame:
    """Silver typing of bronze columns, names lower-cased, no rows dropped."""
    typed = parse_dates(flags_to_boolean(cast_rating_votes(bronze)))
    return lowercase_column_names(typed)


def gold_rows(silver: DataFrame, mapping=SENTIMENT_MAP, default_label: str = DEFAULT_LABEL,
              also: Sequence[str] = ()) -> DataFrame:
    """Gold from silver: usable text, integer rating 1-5, cleaned text and label.

    One row per kept silver row, columns in gold order, then those named in ``also``.
    """
    require_columns(silver)
    kept = silver.where(usable_text()).withColumn("star_rating", truncate_rating())
    kept = filter_rating_range(kept)
    kept = kept.withColumns({
        "clean_text": clean_text("review_body"),
        "sentiment_label": label_from_rating("star_rating", mapping, default_label),
    })
    return select_available(kept, [*GOLD_COLUMNS, *also])


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema as rows (position, name, data_type, nullable); types in lower-case SQL."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString().lower(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")


def column_name_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """(position, original_name, name) for lowercase_column_names."""
    renamed = lowercase_column_names(df)
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(zip(df.columns, renamed.columns))]
    return spark.createDataFrame(rows, "position int, original_name string, name string")

