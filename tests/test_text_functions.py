from pyspark.sql import functions as F

from reviewlake.functions import text


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "body string")
    out = df.select(
        text.clean_text("body").alias("c"),
    ).select("c", text.char_count("c").alias("n"), text.word_count("c").alias("w"))
    return [tuple(r) for r in out.collect()]


def test_cleaning_order_and_counts(spark):
    cases = {
        "Great  Product\n<br />Loved IT": ("great product loved it", 22, 4),
        "a <br /> b": ("a  b", 4, 3),
        "end.<br />Next": ("end.next", 8, 1),
        "“Hi” «x»": ('"hi" "x"', 8, 2),
        " pad ": (" pad ", 5, 3),
        "1 < 2 and 3 > 2": ("1  2", 4, 3),
        "A&amp;B": ("a&amp;b", 7, 1),
        "<b></b>": ("", 0, 1),
    }
    got = _clean(spark, list(cases))
    assert got == list(cases.values())


def test_null_body_gives_nulls(spark):
    assert _clean(spark, [None]) == [(None, None, None)]


def test_whitespace_rules(spark):
    # Vertical tab and form feed collapse; no-break and ideographic spaces stay.
    df = spark.createDataFrame([("a\x0b\x0c\r\n\tb c　d",), ("  lead",)], "s string")
    got = [r[0] for r in df.select(text.collapse_whitespace("s")).collect()]
    assert got == ["a b c　d", " lead"]
    twice = df.select(text.collapse_whitespace(text.collapse_whitespace("s"))).collect()
    assert [r[0] for r in twice] == got


def test_strip_tags_leaves_unclosed_and_empty(spark):
    df = spark.createDataFrame([("a<>b",), ("x < y",), ("<i>k</i> &amp;",)], "s string")
    got = [r[0] for r in df.select(text.strip_tags("s")).collect()]
    assert got == ["a<>b", "x < y", "k &amp;"]


def test_quotes_keep_length(spark):
    df = spark.createDataFrame([("“a” «b» „c‟ 'd'",)], "s string")
    r = df.select(text.normalize_quotes("s").alias("q"), F.char_length("s").alias("n")).first()
    assert r["q"] == '"a" "b" "c" \'d\''
    assert len(r["q"]) == r["n"]


def test_strip_special_chars(spark):
    # Emoji, punctuation, tabs and no-break spaces go; letters of any script, digits and spaces stay.
    df = spark.createDataFrame([("héllo, wörld! 😀 ひらがな 42\tx y  z",)], "s string")
    got = df.select(text.strip_special_chars("s")).first()[0]
    assert got == "héllo wörld  ひらがな 42xy  z"
    again = df.select(text.strip_special_chars(text.strip_special_chars("s"))).first()[0]
    assert again == got


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("Good, good a ITEM_x 42 é b",), ("a !",)], "s string")
    rows = df.select(text.word_tokens("s").alias("t")).select("t", text.bigrams("t").alias("b")).collect()
    assert rows[0]["t"] == ["good", "good", "item_x", "42"]
    assert rows[0]["b"] == ["good good", "good item_x", "item_x 42"]
    assert rows[1]["t"] == [] and rows[1]["b"] == []
