"""Physical plans: no row-at-a-time Python, pushed filters, and no whole-group windows."""

from reviewlake.jobs import ingest, summaries
from reviewlake.operators import features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_never_windows_a_whole_product(spark, small):
    plan = _plan(summaries.product_review_rank(spark, small))
    # The only window runs over the per-(product, day) aggregate.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(product_id, review_date" not in line


def test_narrow_jobs_read_only_their_columns(spark, small):
    plan = _plan(ingest.review_dates(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<review_id:string,review_date:string>" in scan
    profile = _plan(ingest.bronze_profile(spark, small))
    assert "review_body" not in profile


def test_terms_are_counted_without_a_shuffle(spark):
    texts = spark.createDataFrame([(1, "good book good book"), (2, ""), (3, None), (4, "fine")], "review_id int, clean_text string")
    counts = features.document_term_counts(texts)
    assert "Exchange" not in _plan(counts)
    assert sorted(map(tuple, counts.collect())) == [
        (1, "book", 2), (1, "book good", 1), (1, "good", 2), (1, "good book", 2), (4, "fine", 1)]


def test_terms_are_weighed_without_a_shuffle(spark):
    texts = spark.createDataFrame([("a", "x", "good book good"), ("b", "y", ""), (None, "y", "fine")], "review_id string, label string, clean_text string")
    vocab = features.fit_vocabulary(texts, 10)
    weights = features.tfidf_long(texts, vocab, ["review_id", "label"])
    assert "Exchange" not in _plan(weights)
    assert sorted((r["review_id"] or "", r["label"], r["term"]) for r in weights.collect()) == [
        ("", "y", "fine"), ("a", "x", "book"), ("a", "x", "book good"), ("a", "x", "good"), ("a", "x", "good book")]
    assert {r["term"]: (r["total_count"], r["document_count"]) for r in vocab.collect()}["good"] == (2, 1)


def test_bigrams_are_not_spelled_out_for_each_occurrence(spark):
    stats = features.term_statistics(spark.createDataFrame([("good bad",)], "clean_text string"))
    assert "zip_with" not in _plan(stats)


def test_terms_of_a_row_are_not_sorted_to_be_counted(spark):
    texts = spark.createDataFrame([(None, "good bad good"), (2, "bad")], "review_id int, clean_text string")
    counts = features.document_term_counts(texts)
    assert "array_sort" not in _plan(counts)
    assert {tuple(r) for r in counts.collect()} == {
        (None, "good", 2), (None, "bad", 1), (None, "good bad", 1), (None, "bad good", 1), (2, "bad", 1)}
