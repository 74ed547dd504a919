"""What gold tells about markets and products: sentiment at every level of detail, and typical complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import LABELS
from reviewlake.operators.features import with_terms

#: The columns whose every subset is a level of the sentiment cube.
CUBE_LEVELS = ["marketplace", "product_category", "review_year"]


def _trimmed(name: str) -> Column:
    """A text without outer white space of any kind, no-break spaces included; null if nothing is left."""
    return F.nullif(F.regexp_replace(name, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""), F.lit(""))


def sentiment_cube(gold: DataFrame) -> DataFrame:
    """Reviews per label, mean sentiment and distinct customers for every subset of market, category and year.

    ``gold`` also has marketplace and product_category.  ``grouped_by`` names the level; a column
    outside it is null, and within it null is a group of its own.  Rows are first added up per customer
    and finest group, so the eight levels multiply those sums and not the reviews.
    """
    levels = gold.select("customer_id", "sentiment_label", F.upper(_trimmed("marketplace")).alias("marketplace"),
                         F.lower(_trimmed("product_category")).alias("product_category"), F.year("review_date").alias("review_year"))
    per_label = [F.count_if(F.col("sentiment_label") == label).alias(label) for label in LABELS]
    finest = levels.groupBy(*CUBE_LEVELS, "customer_id").agg(F.count(F.lit(1)).alias("reviews"), *per_label)
    level = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_LEVELS))
    counts = ["reviews", *LABELS]
    cube = finest.cube(*CUBE_LEVELS).agg(
        level.alias("grouped_by"), *(F.sum(c).alias(c) for c in counts), F.count_distinct("customer_id").alias("customers"))
    # The grand total of an empty table is no group.
    return cube.where("reviews > 0").select(
        "grouped_by", *CUBE_LEVELS, *counts, ((F.col("positive") - F.col("negative")) / F.col("reviews")).alias("avg_sentiment"), "customers")


def complaint_terms(gold: DataFrame, top: int = 10, fewest: int = 2) -> DataFrame:
    """For each product the terms that set its negative reviews apart from its others, most telling first.

    A term's score is the logarithm of its odds in negative reviews against the others, over that
    logarithm's standard error, with half a review added to every count.  Terms are unigrams and
    bigrams in at least ``fewest`` negative reviews of the product.  Equal scores go by term.
    """
    negative = F.col("sentiment_label") == "negative"
    split = (F.count_if("_negative").alias("negative_rows"), F.count_if(~F.col("_negative")).alias("other_rows"))
    marked = gold.select("product_id", negative.alias("_negative"), "clean_text")
    sizes = marked.groupBy("product_id").agg(*split).select(
        "product_id", F.col("negative_rows").alias("_negatives"), F.col("other_rows").alias("_others"))
    terms = with_terms(marked).select("product_id", "_negative", F.explode(F.array_distinct("terms")).alias("term"))
    counted = terms.groupBy("product_id", "term").agg(*split).where(F.col("negative_rows") >= fewest)
    a, b = F.col("negative_rows") + 0.5, F.col("other_rows") + 0.5
    n, m = F.col("_negatives") - F.col("negative_rows") + 0.5, F.col("_others") - F.col("other_rows") + 0.5
    score = F.round((F.ln(a / n) - F.ln(b / m)) / F.sqrt(1 / a + 1 / n + 1 / b + 1 / m), 6)
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("score"), "term"))
    scored = counted.join(sizes, "product_id").withColumn("score", score).withColumn("rank", place).where(F.col("rank") <= top)
    return scored.select("product_id", "rank", "term", "negative_rows", "other_rows", "score")
