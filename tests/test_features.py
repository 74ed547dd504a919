import re
from collections import Counter

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from reviewlake.functions.text import bigrams, word_tokens
from reviewlake.jobs import tables
from reviewlake.operators import features


def _texts(spark, values):
    return spark.createDataFrame([(f"r{i}", v) for i, v in enumerate(values)], "review_id string, clean_text string")


def test_tfidf_example(spark):
    df = _texts(spark, ["good good item", "bad item", "a !"])
    vocab = features.fit_vocabulary(df, 50)
    idf = {r["term"]: round(r["idf"], 6) for r in vocab.collect()}
    assert idf["item"] == 1.287682 and idf["good"] == 1.693147 and idf["bad item"] == 1.693147
    weights = {(r[0], r[1]): round(r[2], 6) for r in features.tfidf_long(df, vocab).collect()}
    assert weights[("r0", "good")] == 0.779776
    assert weights[("r0", "item")] == 0.29652
    assert weights[("r0", "good good")] == 0.389888
    assert weights[("r1", "bad")] == 0.622766
    assert not any(k[0] == "r2" for k in weights)


def test_vector_form_equals_long_form(spark, small):
    gold = tables.gold(spark, small)
    vocab = features.fit_vocabulary(gold, 300)
    terms, idf = features.vocabulary_state(vocab)
    vectors = features.featurizer(terms, idf).transform(gold.select("review_id", "clean_text"))
    dense = {r[0]: r[1] for r in vectors.select("review_id", vector_to_array("features")).collect()}
    index = {t: i for i, t in enumerate(terms)}
    long = features.tfidf_long(gold, vocab).collect()
    assert long
    for r in long:
        assert abs(dense[r["review_id"]][index[r["term"]]] - r["weight"]) < 1e-9
    # Rows without vocabulary terms are zero vectors; others have unit length.
    for arr in dense.values():
        norm = sum(x * x for x in arr)
        assert abs(norm - 1.0) < 1e-9 or norm == 0.0


def test_top_terms_tie_rule(spark):
    stats = spark.createDataFrame([("b", 2, 1), ("a", 2, 1), ("c", 2, 1), ("z", 5, 1), ("y", 1, 1)],
                                  "term string, total_count bigint, document_count bigint")
    assert sorted(r[0] for r in features.top_terms(stats, 3).collect()) == ["a", "b", "z"]
    assert features.top_terms(stats, 10).count() == 5


def test_approx_vocabulary_bounds(spark, small):
    gold = tables.gold(spark, small)
    rows = gold.select(word_tokens("clean_text").alias("t")).select(
        F.concat("t", bigrams("t")).alias("terms")).collect()
    exact = Counter(term for r in rows for term in r["terms"])
    total = sum(exact.values())
    k = 200
    approx = {r[0]: r[1] for r in features.approx_top_terms(gold.repartition(4), k).collect()}
    assert len(approx) <= k
    for term, c in approx.items():
        assert exact[term] - total / (k + 1) <= c <= exact[term]
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for term, c in exact.items():
        if c > kth + 2 * total / (k + 1):
            assert term in approx


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_vocabulary_reaches_the_featuriser_in_one_piece(spark, monkeypatch):
    def call_per_term(*_):
        raise AssertionError("a call per term")

    monkeypatch.setattr(CountVectorizerModel, "_new_java_array", call_per_term)
    terms = ["bad", "good", "not good", "\u00fcber"]
    made = features.featurizer(terms, [1.0, 2.0, 3.0, 4.0])
    assert made.stages[1].vocabulary == terms
    row = made.transform(spark.createDataFrame([("not good, \u00dcber good",)], "clean_text string")).first()
    assert row["_tf"].toArray().tolist() == [0.0, 2.0, 1.0, 1.0]


def test_term_statistics_equal_plain_counts(spark):
    texts = [None, "", "a b", "good good good bad", "good bad", "bad good good bad good", "Über good"]
    kept = [re.findall(r"\w{2,}", (t or "").lower()) for t in texts]
    terms = [words + [f"{a} {b}" for a, b in zip(words, words[1:])] for words in kept]
    total, rows = Counter(t for found in terms for t in found), Counter(t for found in terms for t in set(found))
    stats = features.term_statistics(spark.createDataFrame([(t,) for t in texts], "clean_text string").coalesce(1))
    assert {r[0]: (r[1], r[2]) for r in stats.collect()} == {t: (total[t], rows[t]) for t in total}
