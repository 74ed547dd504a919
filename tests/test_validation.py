"""Models on reviews they were not fitted on: months, folds and reviews without a rating."""

import datetime as dt

from reviewlake.jobs import tables
from reviewlake.plans import training
from reviewlake.plans.layers import unrated_reviews

from helpers import line, lines_frame


def _variants(spark, small, names):
    return training.read_variants(tables.read_table(spark, small, "model_variants"), names=names)


def test_latest_delivery_of_reviews_without_any_valid_rating(spark):
    # All lines are made up for the test.
    lines = lines_frame(spark, [
        line(review_id="R1", star_rating="zz", review_body="older text", file_name="f1"), line(review_id="R1", star_rating="", review_body="newer text", file_name="f2"),
        line(review_id="R2", star_rating="9"), line(review_id="R2", star_rating="4"), line(review_id="R3", star_rating="0", review_body=" tiny   "),
        line(review_id="R4", star_rating="0", product_id=""), line(review_id="", star_rating="0"), line(review_id="R5", star_rating="5"),
        line(review_id="R6", star_rating="0"), line(review_id="R6", star_rating="5", review_date="2014-02-30"),
    ])
    landing = spark.createDataFrame([("f1", dt.datetime(2015, 1, 1)), ("f2", dt.datetime(2015, 1, 2))], "file_name string, arrived_at timestamp_ntz")
    found = {r["review_id"]: r["review_body"] for r in unrated_reviews(lines, landing).collect()}
    assert found == {"R1": "newer text", "R6": "A perfectly ordinary review body"}
