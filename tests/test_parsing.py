import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions.labels import label_from_rating
from reviewlake.functions.parsing import flag_to_boolean, strict_date, strict_int
from reviewlake.operators import conform
from reviewlake.sources.landing import type_lines

from helpers import line, lines_frame


def test_strict_int(spark):
    values = ["5", "+5", "-1", "007", " 5", "4.0", "1,204", "n/a", "", "2147483648", "5\n", None, "zz"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_int("s")).collect()]
    assert got == [5, 5, -1, 7, None, None, None, None, None, None, None, None, None]


def test_strict_date(spark):
    values = ["2015-01-31", "2014-02-30", "2015-13-40", "15/03/2014", "2013/07/01", "", None, "2015-1-01"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [dt.date(2015, 1, 31)] + [None] * 7


def test_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["Y", "y", "N", "Y ", "yes", "", None]], "s string")
    assert [r[0] for r in df.select(flag_to_boolean("s")).collect()] == [True] + [False] * 6


def test_labels_default_to_neutral(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 0, None]], "r int")
    got = [r[0] for r in df.select(label_from_rating("r")).collect()]
    assert got == ["negative", "negative", "neutral", "positive", "positive", "neutral", "neutral"]


def test_typing_keeps_bad_rows(spark):
    rows = [
        line(star_rating="zz", review_date="2015-13-40"),
        line(star_rating="", helpful_votes="n/a", review_date="", marketplace=""),
        line(marketplace=" US", review_body=" ok "),
    ]
    typed = type_lines(lines_frame(spark, rows)).collect()
    assert len(typed) == 3
    assert typed[0]["star_rating"] is None and typed[0]["review_date"] is None
    assert typed[1]["helpful_votes"] is None and typed[1]["marketplace"] is None
    assert typed[2]["marketplace"] == " US" and typed[2]["review_body"] == " ok "


def test_rating_range_and_usable_text(spark):
    df = spark.createDataFrame(
        [(0, "123456"), (1, "123456"), (5, "123456"), (6, "123456"), (None, "123456"),
         (3, "12345"), (3, " 12345 "), (3, "\t12345"), (3, "<br /><br />")],
        "star_rating int, review_body string")
    kept = conform.filter_rating_range(df).select("star_rating").collect()
    assert sorted(r[0] for r in kept) == [1, 3, 3, 3, 3, 5]
    usable = conform.filter_usable_text(df.where(F.col("star_rating") == 3)).collect()
    assert sorted(r["review_body"] for r in usable) == ["\t12345", "<br /><br />"]


def test_require_columns(spark):
    df = spark.createDataFrame([("a", "b")], "review_id string, product_id string")
    try:
        conform.require_columns(df)
    except ValueError as e:
        assert "['customer_id', 'star_rating', 'review_date', 'review_body']" in str(e)
    else:
        raise AssertionError("expected a ValueError")


def test_select_available_and_lowercase(spark):
    df = spark.createDataFrame([(1, 2)], "Review_ID int, star_rating int")
    lowered = conform.lowercase_column_names(df)
    assert lowered.columns == ["review_id", "star_rating"]
    assert conform.lowercase_column_names(lowered).columns == lowered.columns
    assert conform.select_available(lowered, ["clean_text", "star_rating", "review_id"]).columns == [
        "star_rating", "review_id"]
