"""Token counts against the SentencePiece library.  All texts are made up for the tests."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from reviewlake.llm import token_counts
from reviewlake.llm.queries import piece_vocabulary_path, text_token_counts

ODD = [None, "", " ", "   ", "\n", "a  b ", "<s>one</s><0x0A>", "▁a ▁▁b", "日本 \U0001f600 ①", "\x00\r\n\t", "1234,5", "ab" * 5000, "x" * 70 + " y"]


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.PieceVocabulary.read(piece_vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_vocabulary_path())


def test_counts_equal_the_library(vocabulary, library):
    rng, count = random.Random(5), token_counts.text_counter(vocabulary)
    parts = list("abe th\n.,12  ▁é①日が\x00") + ["the", "  ", "<0x0A>", "</s>", " wor", "ld", "ing"]
    texts = ODD + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(5000)]
    assert [count(t) for t in texts] == [len(library.encode(t or "")) for t in texts]


def test_long_words_and_texts_take_the_same_path(vocabulary, library, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    monkeypatch.setattr(token_counts, "SHORT", 3)
    monkeypatch.setattr(token_counts, "MEMORY", 2)
    text = "unbelievable stories, repeatedly told  by travellers\n" * 3
    assert token_counts.text_counter(vocabulary)(text) == len(library.encode(text))


def test_proven_strings_encode_alone(vocabulary):
    assert "token" in vocabulary.whole or " token" in vocabulary.whole
    # "bc" merges first, after which neither "ab" nor "cd" can form and "abcd" is never reached.
    small = token_counts.PieceVocabulary.of_scores({"a": -9, "b": -9, "c": -9, "d": -9, "bc": 0, "ab": -2, "cd": -2, "abcd": -3})
    assert "ab" in small.whole and "abcd" not in small.whole


def test_strings_across_words_are_refused():
    with pytest.raises(ValueError):
        token_counts.PieceVocabulary.of_scores({"a b": -1.0})


def test_query_counts_every_document(spark, documents, library, tmp_path):
    texts = [*ODD, ODD[5]]
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in text_token_counts(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((text or "").encode()), n, n > 4096)


def test_empty_table(documents, vocabulary):
    assert documents([]).select(token_counts.token_count("text", vocabulary)).collect() == []
