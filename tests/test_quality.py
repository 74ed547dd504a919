import datetime as dt

from pyspark.sql import functions as F

from reviewlake.jobs import ingest
from reviewlake.operators import ordering, quality
from reviewlake.operators.dedup import keep_one_per_key
from reviewlake.config import BRONZE_COLUMNS


def test_keys_distinct_and_duplicated(spark):
    df = spark.createDataFrame([(k, "p", None) for k in ["a", "a", "a", "b", None, None]],
                               "review_id string, product_id string, review_date date")
    r = quality.bronze_profile(df, ["review_id", "product_id", "review_date"]).first()
    assert (r["row_count"], r["distinct_reviews"], r["duplicate_reviews"], r["distinct_products"]) == (6, 2, 2, 1)
    assert r["missing_columns"] == []


def test_profile_of_empty_bronze(spark):
    df = spark.createDataFrame([], "review_id string, product_id string, review_date date")
    r = quality.bronze_profile(df, BRONZE_COLUMNS).first()
    assert r["row_count"] == 0 and r["distinct_reviews"] == 0 and r["min_review_date"] is None
    assert r["missing_columns"][:2] == ["marketplace", "customer_id"]


def test_retention(spark):
    r = quality.retention(spark, 3, 2).first()
    assert (r["invalid_rows"], r["retention_ratio"]) == (1, 0.6667)
    assert quality.retention(spark, 0, 0).first()["retention_ratio"] is None


def test_completeness_and_balance(spark):
    rows = [(i, None if i % 2 else "x", *([1] * 8)) for i in range(10)]
    df = spark.createDataFrame(rows, "a int, b string, c1 int, c2 int, c3 int, c4 int, c5 int, c6 int, c7 int, c8 int")
    assert round(quality.completeness_score(df).first()[0], 6) == 0.95
    labels = spark.createDataFrame([(x,) for x in ["n", "n", "u", "p", "p", "p"]], "sentiment_label string")
    assert round(quality.balance_score(labels).first()[0], 6) == 0.833333
    one = spark.createDataFrame([("p",)], "sentiment_label string")
    assert quality.balance_score(one).first()[0] == 1.0
    empty = spark.createDataFrame([], "sentiment_label string")
    assert quality.balance_score(empty).first()[0] is None


def test_class_weights(spark):
    labels = spark.createDataFrame([(x,) for x in ["n", "n", "u", "p", "p", "p"]], "sentiment_label string")
    got = {r[0]: round(r[2], 6) for r in quality.class_weights(labels).collect()}
    assert got == {"n": 1.0, "u": 2.0, "p": 0.666667}


def _gold(spark, rows):
    return spark.createDataFrame(rows, "review_id string, product_id string, customer_id string, "
                                       "review_date date, sentiment_label string, star_rating int")


def test_rank_ties_share_and_skip(spark):
    d = dt.date
    g = _gold(spark, [("r1", "p", "c", d(2015, 1, 3), "positive", 5), ("r2", "p", "c", d(2015, 1, 3), "positive", 5),
                      ("r3", "p", "c", d(2015, 1, 1), "positive", 5), ("r4", "q", "c", d(2015, 1, 1), "negative", 1)])
    got = {r["review_id"]: r["review_rank"] for r in ordering.product_review_rank(g).collect()}
    assert got == {"r1": 1, "r2": 1, "r3": 3, "r4": 1}


def test_rolling_sentiment_example(spark):
    labels = {1: "positive", 0: "neutral", -1: "negative"}
    scores = [1, 1, 0, -1, 1, 1, -1]
    base = dt.date(2015, 3, 1)
    # Newest first: row i is i days older; two rows share a date to exercise the tie order.
    rows = [(f"r{i}", "p", "c", base - dt.timedelta(days=i if i < 5 else 5), labels[s], 3) for i, s in enumerate(scores)]
    got = {r["review_id"]: r["avg_sentiment_product"] for r in ordering.product_rolling_sentiment(_gold(spark, rows)).collect()}
    assert round(got["r5"], 6) == 0.5
    assert round(got["r6"], 6) == 0.166667
    assert got["r0"] == 1.0


def test_customer_sequence_and_profile(spark):
    d = dt.date
    g = _gold(spark, [("r2", "p", "c", d(2015, 1, 2), "negative", 1), ("r1", "p", "c", d(2015, 1, 2), "positive", 5),
                      ("r0", "p", "c", d(2015, 1, 1), "neutral", 3), ("r9", "p", "k", d(2014, 1, 1), "positive", 4)])
    seq = {r["review_id"]: r["review_seq"] for r in ordering.customer_review_sequence(g).collect()}
    assert seq == {"r0": 1, "r1": 2, "r2": 3, "r9": 1}
    prof = ordering.product_sentiment_profile(g).first()
    assert (prof["reviews"], prof["negative"], prof["neutral"], prof["positive"]) == (4, 1, 1, 2)
    assert prof["avg_rating"] == 13 / 4 and prof["first_review_date"] == d(2014, 1, 1)
    assert prof["recent_sentiment"] == 0.25


def test_null_counts_and_missing_ratios(spark):
    df = spark.createDataFrame([("a", None), ("", None), (None, 1.0)], "s string, x double")
    assert [tuple(r) for r in quality.null_counts(df).collect()] == [(1, "s", 1), (2, "x", 2)]
    ratios = [tuple(r) for r in quality.missing_ratios(df).collect()]
    assert [(p, n, round(v, 6)) for p, n, v in ratios] == [(1, "s", 0.333333), (2, "x", 0.666667)]


def test_manifest(spark):
    g = spark.createDataFrame([(x,) for x in ["positive", "negative", "positive"]], "sentiment_label string")
    m = quality.manifest(g, dt.datetime(2024, 1, 2, 3, 4, 5)).first()
    assert m["total_rows"] == 3 and list(m["label_distribution"].items()) == [("negative", 1), ("positive", 2)]
    assert m["manifest_json"] == ('{"created_at":"2024-01-02 03:04:05.000000","total_rows":3,'
                                  '"label_distribution":{"negative":1,"positive":2}}')


def test_stored_manifest_has_quality_scores(spark):
    g = spark.createDataFrame([(x, None) for x in ["positive", "negative", "positive", "negative"]],
                              "sentiment_label string, clean_text string")
    m = quality.scored_manifest(g, dt.datetime(2024, 1, 2)).first()
    assert (m["total_rows"], m["completeness_score"], m["balance_score"]) == (4, 0.5, 1.0)
    empty = quality.scored_manifest(g.limit(0), dt.datetime(2024, 1, 2)).first()
    assert empty["total_rows"] == 0 and empty["balance_score"] is None


def test_expected_columns_of_a_delivery_that_lacks_one(spark, small, scratch):
    spark.read.parquet(f"{small}/raw_reviews.parquet").drop("vine").write.parquet(f"{scratch}/raw_reviews.parquet")
    absent = [r["column_name"] for r in ingest.expected_columns(spark, scratch).collect() if not r["present"]]
    assert absent == ["vine"]


def test_deduplication_carries_each_text_once(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "w"), ("a", 2, None), (None, 1, "n")], "k string, votes int, body string")
    one = keep_one_per_key(df, "k", ["votes"])
    assert {tuple(r) for r in one.collect()} == {("a", 2, "w"), (None, 1, "n")}
    plan = one._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" not in plan and plan.count("max(struct(") == 1


def test_approx_distinct_exact_when_small(spark):
    df = spark.range(0, 5000).select((F.col("id") % 777).cast("string").alias("k"))
    r = quality.approx_distinct_counts(df, ["k"], ["n"]).first()
    assert r["n"] == 777.0
