"""Sentiment at every level and complaint terms, on rows made up for the tests."""

from reviewlake.operators import insights

GOLD = "product_id string, customer_id string, clean_text string, sentiment_label string, marketplace string, product_category string, review_date string"


def _gold(spark, rows):
    return spark.createDataFrame(rows, GOLD).selectExpr("* except (review_date)", "cast(review_date as date) as review_date")


def test_cube_levels_add_up_and_customers_count_once(spark):
    gold = _gold(spark, [
        ("P1", "C1", "a", "positive", "us", "Books\u00a0", "2014-05-01"),
        ("P1", "C1", "a", "negative", "\u3000US", "books", "2015-05-01"),
        ("P2", "C2", "a", "neutral", " ", None, "2015-05-01"),
    ])
    cube = {(r["grouped_by"], r["marketplace"], r["product_category"], r["review_year"]): r for r in insights.sentiment_cube(gold).collect()}
    total = cube["", None, None, None]
    assert (total["reviews"], total["customers"], total["avg_sentiment"]) == (3, 2, 0)
    market = cube["marketplace", "US", None, None]
    assert (market["reviews"], market["negative"], market["positive"], market["customers"]) == (2, 1, 1, 1)
    assert cube["marketplace", None, None, None]["neutral"] == 1  # without a marketplace: a group of its own
    levels = {}
    for (level, *_), r in cube.items():
        levels[level] = levels.get(level, 0) + r["reviews"]
    assert len(levels) == 8 and set(levels.values()) == {3}
    assert insights.sentiment_cube(gold.limit(0)).collect() == []


def test_complaint_terms_by_standardised_log_odds(spark):
    texts = [("leaks leaks badly", "negative")] * 3 + [("fine", "negative")] + [("leaks", "positive")] + [("works", "neutral")] * 9
    rows = [("P1", "C1", t, label, None, None, None) for t, label in texts]
    rows += [("P2", "C1", "once only", "negative", None, None, None), ("P3", "C1", None, "positive", None, None, None)]
    found = insights.complaint_terms(_gold(spark, rows)).orderBy("product_id", "rank").collect()
    assert {r["product_id"] for r in found} == {"P1"}
    leaks = next(r for r in found if r["term"] == "leaks")  # in 3 of 4 negative reviews and 1 of 10 others
    assert (leaks["negative_rows"], leaks["other_rows"], leaks["score"]) == (3, 1, 2.050920)
    # Terms of equal score go by code point.
    assert [(r["rank"], r["term"]) for r in found] == [(1, "badly"), (2, "leaks badly"), (3, "leaks leaks"), (4, "leaks")]
