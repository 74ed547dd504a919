"""TF-IDF text features: tokens, unigram and bigram terms, vocabulary, counts and weights.

Two equivalent forms are offered.  The long form -- one row per (review, term) --
is plain DataFrame work and is what reports and SQL checks read.  The vector form is
a Spark ML featuriser (a PipelineModel) that maps clean_text to a sparse unit-length
TF-IDF vector and saves together with a classifier.

Settings: lower-cased tokens of 2+ Unicode word characters; unigrams and bigrams of
adjacent kept tokens; the most frequent max_features terms of the fit set (ties at
the cut broken by term text); idf = ln((1 + n) / (1 + df)) + 1 over the n fit rows;
raw count x idf, scaled to unit L2 length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.config import MAX_FEATURES
from reviewlake.functions.text import TERMS_SQL, bigrams, unigrams_and_bigrams, word_tokens
from reviewlake.session import new_work_dir


def with_terms(df: DataFrame, text: str = "clean_text") -> DataFrame:
    """Adds tokens and terms (unigrams then bigrams) arrays."""
    return df.withColumn("tokens", word_tokens(text)).withColumn("terms", unigrams_and_bigrams("tokens"))


def token_rows(df: DataFrame, key: str = "review_id", text: str = "clean_text") -> DataFrame:
    """(key, position, token): one row per token, 0-based positions."""
    return df.select(key, F.posexplode(word_tokens(text)).alias("position", "token")).select(
        key, F.col("position").cast("int"), "token"
    )


def ngram_rows(df: DataFrame, key: str = "review_id", text: str = "clean_text") -> DataFrame:
    """(key, n, position, term) for unigrams (n=1) and bigrams (n=2)."""
    toks = df.select(key, word_tokens(text).alias("tokens"))
    grams = toks.select(
        key,
        F.inline(F.array(
            F.struct(F.lit(1).alias("n"), F.col("tokens").alias("g")),
            F.struct(F.lit(2).alias("n"), bigrams("tokens").alias("g")),
        )),
    )
    return grams.select(key, "n", F.posexplode("g").alias("position", "term")).select(
        key, F.col("n").cast("int"), F.col("position").cast("int"), "term"
    )


def _coded_terms(lists: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For the unigrams and then the bigrams of token lists: the distinct terms, and each occurrence's term and list."""
    tokens = lists.flatten().dictionary_encode()
    words, code = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    yield words, code, row
    follows = row[1:] == row[:-1]
    pairs, pair = np.unique((code[:-1] * len(words) + code[1:])[follows], return_inverse=True)
    left, right = (words.take(pa.array(side)) for side in np.divmod(pairs, max(len(words), 1)))
    yield pc.binary_join_element_wise(left, right, " "), pair, row[1:][follows]


def document_term_counts(df: DataFrame, key: str = "review_id", text: str = "clean_text") -> DataFrame:
    """(key, term, count): occurrences of each term in each row.

    Terms are counted batch by batch where the rows lie, so nothing is shuffled.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, place, row in _coded_terms(batch["tokens"]):
                found, count = np.unique(row * len(terms) + place, return_counts=True)
                rows, places = np.divmod(found, max(len(terms), 1))
                yield pa.RecordBatch.from_arrays([batch[key].take(pa.array(rows)), terms.take(pa.array(places)), pa.array(count)], [key, "term", "count"])

    return df.select(key, word_tokens(text).alias("tokens")).mapInArrow(convert, f"`{key}` {dict(df.dtypes)[key]}, term string, count bigint")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of token lists its distinct terms, how often each occurs and in how many lists."""
    for batch in batches:
        for terms, place, row in _coded_terms(batch["tokens"]):
            size = len(terms)
            rows_of_terms = np.unique(row * size + place) % max(size, 1)
            yield pa.RecordBatch.from_arrays(
                [terms, pa.array(np.bincount(place, minlength=size)), pa.array(np.bincount(rows_of_terms, minlength=size))],
                ["term", "total_count", "document_count"])


def term_statistics(df: DataFrame, text: str = "clean_text") -> DataFrame:
    """(term, total_count, document_count): occurrences of each term over all rows, and the rows that hold it.

    Terms are counted batch by batch where the rows lie, and bigrams are spelled out once a batch;
    only those counts are shuffled.
    """
    counted = df.select(word_tokens(text).alias("tokens")).mapInArrow(
        _counted, "term string, total_count bigint, document_count bigint")
    return counted.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("total_count", "document_count")))


def top_terms(stats: DataFrame, k: int = MAX_FEATURES) -> DataFrame:
    """The k terms with the highest total_count; ties at the cut go to the smaller term.

    The count of the k-th term is found from a histogram of counts (one row per
    distinct count value), so no task ever sorts the whole term table; only the terms
    tied exactly at the cut are ordered, and at most k of them are kept.
    """
    hist = stats.groupBy("total_count").agg(F.count(F.lit(1)).alias("_terms"))
    from_top = Window.orderBy(F.col("total_count").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_at_least", F.sum("_terms").over(from_top))
    cut = hist.where(F.col("_at_least") >= k).orderBy(F.col("total_count").desc()).first()
    if cut is None:
        return stats
    above = int(cut["_at_least"] - cut["_terms"])
    chosen = stats.where(F.col("total_count") > cut["total_count"])
    tied = stats.where(F.col("total_count") == cut["total_count"]).orderBy("term").limit(k - above)
    return chosen.unionByName(tied)


def idf_column(n_rows, document_count):
    """ln((1 + n) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_rows) / (F.lit(1.0) + document_count)) + F.lit(1.0)


def fit_vocabulary(fit: DataFrame, max_features: int = MAX_FEATURES, text: str = "clean_text") -> DataFrame:
    """(term, total_count, document_count, idf) of the chosen vocabulary over the fit rows.

    The per-term statistics are persisted: choosing the cut reads them twice.
    """
    stats = term_statistics(fit, text).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = top_terms(stats, max_features)
    # The vocabulary is at most max_features rows: keep it as a small local table so
    # the statistics can be freed at once.
    vocab = vocab.sparkSession.createDataFrame(vocab.collect(), vocab.schema)
    stats.unpersist()
    return vocab.withColumn("idf", idf_column(F.lit(float(fit.count())), F.col("document_count")))


def _by_term(terms: list[str], keep: Sequence[str]):
    """Feature vectors as one row per term with its weight, beside the kept columns."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(terms, pa.string())
        for batch in batches:
            places, weights = batch["features"].field("indices"), batch["features"].field("values")
            row = pa.array(np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(row) for c in keep), names.take(places.flatten()), weights.flatten()], [*keep, "term", "weight"])

    return convert


def tfidf_long(df: DataFrame, vocab: DataFrame, keep: Sequence[str] = ("review_id",), text: str = "clean_text") -> DataFrame:
    """(kept columns, term, weight): count x idf per vocabulary term, each row scaled to unit length.

    Every row is weighed where it lies, so nothing is shuffled.
    """
    terms, idf = vocabulary_state(vocab)
    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "term string", "weight double"])
    if not terms:
        return df.sparkSession.createDataFrame([], schema)
    return featurizer(terms, idf, text).transform(df.select(*keep, text)).select(*keep, "features").mapInArrow(_by_term(terms, keep), schema)


def vocabulary_state(vocab: DataFrame) -> tuple[list[str], list[float]]:
    """Vocabulary terms and idf values in feature-index order (count desc, then term).

    At most max_features entries reach the driver.
    """
    rows = vocab.orderBy(F.col("total_count").desc(), F.col("term")).select("term", "idf").collect()
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows]


def _term_counter(terms: list[str]) -> CountVectorizerModel:
    """A model that counts these terms.

    The vocabulary goes to the JVM as one text: CountVectorizerModel.from_vocabulary makes a call per term.
    """
    lines = SparkContext.getOrCreate()._jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms))  # no term has a line feed
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", lines)
    return model._set(vocabSize=len(terms)).setInputCol("terms").setOutputCol("_tf")


def featurizer(terms: list[str], idf: list[float], text: str = "clean_text",
               output: str = "features") -> PipelineModel:
    """A fitted Spark ML featuriser: text -> sparse unit-length TF-IDF vector."""
    if not terms:
        raise ValueError("empty vocabulary: no fit row has a term")
    return PipelineModel(stages=[
        SQLTransformer(statement=TERMS_SQL.format(text=text)),
        _term_counter(terms),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol=output),
    ])


def fit_featurizer(fit: DataFrame, max_features: int = MAX_FEATURES, text: str = "clean_text") -> PipelineModel:
    """Vocabulary and idf from the fit rows only, as a featuriser to apply to any rows."""
    vocab = fit_vocabulary(fit, max_features, text).persist(StorageLevel.MEMORY_AND_DISK)
    terms, idf = vocabulary_state(vocab)
    vocab.unpersist()
    return featurizer(terms, idf, text)


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with k counters over arrays of terms.

    Every reduction subtracts the (k+1)-th largest counter from all counters and drops
    those that reach zero, so counts are never over-estimated and each term loses at
    most (terms seen) / (k + 1).
    """
    import itertools
    from collections import Counter

    import numpy as np
    import pandas as pd

    def reduce(counts: Counter) -> Counter:
        if len(counts) <= k:
            return counts
        values = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        delta = int(np.partition(values, -(k + 1))[-(k + 1)])
        return Counter({t: c - delta for t, c in counts.items() if c > delta})

    def summarise(batches):
        counts: Counter = Counter()
        for pdf in batches:
            counts.update(itertools.chain.from_iterable(t for t in pdf["terms"] if t is not None))
            counts = reduce(counts)
        counts = reduce(counts)
        yield pd.DataFrame({"term": list(counts.keys()), "approx_count": list(counts.values())},
                           columns=["term", "approx_count"]).astype({"approx_count": "int64"})

    return summarise


def approx_top_terms(fit: DataFrame, k: int = MAX_FEATURES, text: str = "clean_text") -> DataFrame:
    """At most k (term, approx_count) with c(t) - T/(k+1) <= approx_count <= c(t).

    One pass over the fit rows: each partition keeps a k-counter Misra-Gries summary
    (Python over Arrow batches of term arrays tokenised in the JVM); the summaries are
    summed per term, written to a work table and reduced once more by the (k+1)-th largest
    merged count, which is found from a histogram of counts.  Any term with
    c(t) > T/(k+1) survives.
    """
    terms = with_terms(fit.select(text), text).select("terms")
    partial = terms.mapInPandas(_misra_gries(k), "term string, approx_count bigint")
    # Summaries depend on the order of rows, so the cut must come from the very rows it is applied to.
    summary = new_work_dir(fit.sparkSession, "term-summary")
    partial.groupBy("term").agg(F.sum("approx_count").alias("c")).write.parquet(summary)
    merged = fit.sparkSession.read.parquet(summary)
    hist = merged.groupBy("c").agg(F.count(F.lit(1)).alias("_terms"))
    from_top = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (
        hist.withColumn("_at_least", F.sum("_terms").over(from_top))
        .where(F.col("_at_least") >= k + 1)
        .orderBy(F.col("c").desc())
        .first()
    )
    delta = 0 if cut is None else int(cut["c"])
    return merged.where(F.col("c") > delta).select(
        "term", (F.col("c") - F.lit(delta)).cast("bigint").alias("approx_count"))
