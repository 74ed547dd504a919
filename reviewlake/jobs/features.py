"""Jobs over text features of gold, and the sampling and splitting of gold rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import MAX_FEATURES, SAMPLE_FRACTION, SAMPLE_SEED, SPLIT_SEED, TEST_FRACTION
from reviewlake.functions.labels import index_to_label, label_index
from reviewlake.jobs import tables
from reviewlake.operators import features, sampling


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.token_rows(tables.gold(spark, tables_dir))


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ngram_rows(tables.gold(spark, tables_dir))


def _gold_vocabulary(spark: SparkSession, tables_dir: str, max_features: int) -> tuple[DataFrame, DataFrame]:
    """Gold rows, persisted for reuse, and their vocabulary."""
    gold = tables.gold(spark, tables_dir).select("review_id", "clean_text").persist(StorageLevel.MEMORY_AND_DISK)
    return gold, features.fit_vocabulary(gold, max_features)


def vocabulary(spark: SparkSession, tables_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """The most frequent unigram and bigram terms of all gold rows."""
    totals = features.term_statistics(tables.gold(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = features.top_terms(totals, max_features).select("term", "total_count")
    return tables.materialize(spark, vocab, "vocabulary", [totals])


def approx_vocabulary(spark: SparkSession, tables_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """Heavy-hitter approximation of the vocabulary in one pass over gold."""
    return features.approx_top_terms(tables.gold(spark, tables_dir), max_features)


def term_counts(spark: SparkSession, tables_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """(review_id, term, count) for vocabulary terms."""
    gold, vocab = _gold_vocabulary(spark, tables_dir, max_features)
    out = features.document_term_counts(gold).join(F.broadcast(vocab.select("term")), on="term", how="inner").select(
        "review_id", "term", F.col("count").cast("bigint"))
    return tables.materialize(spark, out, "term-counts", [gold])


def idf_weights(spark: SparkSession, tables_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """(term, document_count, idf) of the vocabulary over all gold rows."""
    gold, vocab = _gold_vocabulary(spark, tables_dir, max_features)
    return tables.materialize(spark, vocab.select("term", "document_count", "idf"), "idf", [gold])


def tfidf_vectors(spark: SparkSession, tables_dir: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """(review_id, term, weight): unit-length TF-IDF weights of every gold row."""
    gold, vocab = _gold_vocabulary(spark, tables_dir, max_features)
    return tables.materialize(spark, features.tfidf_long(gold, vocab), "tfidf", [gold])


def sampled_reviews(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    return sampling.sample_rows(tables.gold(spark, tables_dir), fraction, seed)


def split_reviews(spark: SparkSession, tables_dir: str, test_fraction: float = TEST_FRACTION,
                  seed: int = SPLIT_SEED) -> DataFrame:
    gold = tables.gold(spark, tables_dir).select("review_id", "sentiment_label")
    return sampling.train_test_split(gold, test_fraction, seed)


def stratified_split(spark: SparkSession, tables_dir: str, test_fraction: float = TEST_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    gold = tables.gold(spark, tables_dir).select("review_id", "sentiment_label")
    return sampling.stratified_split(gold, test_fraction, seed)


def encoded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed class indices: negative 0, neutral 1, positive 2."""
    gold = tables.gold(spark, tables_dir).select("review_id", "sentiment_label")
    encoded = gold.withColumn("label_index", label_index("sentiment_label"))
    return encoded.select("review_id", index_to_label("label_index").alias("sentiment_label"), "label_index")
