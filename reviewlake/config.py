"""Fixed names, schemas and defaults shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a delivered review file, in file order.
RAW_COLUMNS = [
    "marketplace", "customer_id", "review_id", "product_id", "product_parent",
    "product_title", "product_category", "star_rating", "helpful_votes",
    "total_votes", "vine", "verified_purchase", "review_headline", "review_body",
    "review_date",
]

INT_COLUMNS = ["star_rating", "helpful_votes", "total_votes"]
DATE_COLUMNS = ["review_date"]

RAW_SCHEMA = T.StructType([
    T.StructField(
        name,
        T.IntegerType() if name in INT_COLUMNS
        else T.DateType() if name in DATE_COLUMNS
        else T.StringType(),
        True,
    )
    for name in RAW_COLUMNS
])

# Every field as delivered text: the files are read this way and typed afterwards,
# so that the typing rules do not depend on a reader's parsing quirks.
LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_COLUMNS])

FILE_NAME = "file_name"
LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file"]

# The 17 columns a bronze layer is expected to have, in order.
BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

# Fields a review needs to reach silver, in the order errors name them.
REQUIRED_FIELDS = [
    "review_id", "product_id", "customer_id", "star_rating", "review_date", "review_body",
]

# Gold columns, in gold order.
GOLD_COLUMNS = [
    "review_id", "product_id", "customer_id", "clean_text", "sentiment_label",
    "star_rating", "review_date", "helpful_votes", "total_votes", "verified_purchase",
]

# Default rating-to-label map; any other rating, null included, is the default label.
SENTIMENT_MAP = {
    "negative": [1, 2],
    "neutral": [3],
    "positive": [4, 5],
}
DEFAULT_LABEL = "neutral"

# Fixed label order: class indices, tie-breaking and output ordering follow it.
LABELS = ["negative", "neutral", "positive"]

# Numeric sentiment used by rolling and recent-sentiment summaries.
SENTIMENT_SCORES = {"negative": -1, "neutral": 0, "positive": 1}

# Names of the four ingestion stages, as recorded in the run log.
STAGE_NAMES = ["bronze_ingest", "bronze_validation", "silver_refine", "gold_build"]

# Text features: unigrams and bigrams, capped vocabulary.
MAX_FEATURES = 50_000
SAMPLE_FRACTION = 0.4
TEST_FRACTION = 0.2
SPLIT_SEED = 42
SAMPLE_SEED = 7
# Splits on which the stability of the classifiers is measured.
STABILITY_SEEDS = (69420, 23485, 70001, 10001)
