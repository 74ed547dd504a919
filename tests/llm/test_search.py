"""Ranked search against a plain scan of all pairs.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import search
from reviewlake.llm.queries import benchmark_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, size):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n_docs // length
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:size])]
    return out


@pytest.fixture()
def corpus():
    rng = random.Random(3)
    words = "River stone ÉTÉ lamp42 green x_y walk's 日本 cloud paper north_east".split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "-- !"), (203, docs[0][1]), (None, docs[0][1]), (204, "river " * 2000)]
    items = [(7, "river RIVER stone"), (8, None), (9, "unheard words"), (10, "日本 lamp42 x y"), (11, "north. East; cloud"), (11, "été ÉTÉ")]
    return docs, items


def ranked(spark, docs, items, size=5):
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other")).repartition(5)
    items = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    return sorted(map(tuple, search.rank_documents(docs, items, size).collect()), key=str)


def test_ranking_equals_a_plain_scan(spark, corpus):
    assert ranked(spark, *corpus) == sorted(plain_ranking(*corpus, 5), key=str)


def test_blocks_and_small_runs_change_nothing(spark, corpus, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 4)
    monkeypatch.setattr(search, "PAIRS_AT_ONCE", 7)
    assert ranked(spark, *corpus) == sorted(plain_ranking(*corpus, 5), key=str)


def test_empty_tables(spark, corpus):
    docs, items = corpus
    assert ranked(spark, [], items) == [] and ranked(spark, docs, []) == [] and ranked(spark, [(1, None)], items) == []


def test_query_ranks_all_documents_for_each_benchmark_item(spark, corpus, tmp_path):
    docs, items = corpus
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = benchmark_matches(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranking(docs, items, 20), key=str)
