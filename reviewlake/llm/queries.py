"""Ready-made corpus jobs: each runs one operator over the documents of a table folder.

Every job takes (spark, tables_dir) and returns one row per document.  Long results such as
texts, token ids and spans are returned as digests, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, minhash, mixing, neighbours, personal_data, rules, search, shards, simhash, token_counts, toxicity

SHARDS = 16
#: Longest text, in tokens, that fits a training window.
WINDOW = 4096
RANKS = 20
SEED = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every text and decodes it again; digests of the token ids and of the text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, vocabulary_path()).drop("text")
    return bpe.decode_ids(encoded, vocabulary_path()).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, and whether the learned quality rules keep the document."""
    return rules.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and slot for every document; shard sizes differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS, SEED)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is toxic, learned from the labels of other documents."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are."""
    return minhash.fingerprint_edits(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited_text", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, repeats counted."""
    return mixing.plan_mix(_table(spark, tables_dir, "documents"), SEED).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is good, by the labels of its nearest neighbours."""
    return neighbours.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def _written_out(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each text holds personal data: counts of certain spans by kind, and all spans."""
    found = personal_data.find_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(of_kind(k) for k in ("email", "ip", "card", "phone")),
        F.sha2(F.encode(_written_out(F.col("certain_spans")), "UTF-8"), 256).alias("base_sha256"), _written_out(F.col("spans")).alias("spans"),
    )


def piece_vocabulary_path() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and whether it is too long for a training window."""
    text = F.coalesce("text", F.lit(""))
    vocabulary = token_counts.PieceVocabulary.read(piece_vocabulary_path())
    counted = _table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    found = search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), RANKS)
    return found.withColumnRenamed("query_id", "item_id")
