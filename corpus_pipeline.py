"""Prepares a table of documents for language-model training, stage by stage.

Junk is dropped, near copies are reduced to one, personal data is blanked out, sources are
mixed to their weights, and the texts that remain are encoded.  Each stage takes the documents
that the one before kept and is written out before the next begins, so a lost executor or a
stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, mixing, personal_data, rules, simhash
from reviewlake.llm.columns import write_and_read
from reviewlake.llm.queries import SEED, vocabulary_path


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps what the quality rules, learned from the labels table, don't reject."""
    return rules.keep_good(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in brackets wherever a text holds personal data."""
    redacted = personal_data.redact(personal_data.find_spans(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops or repeats documents until every source has its share of the words."""
    return mixing.mixed(docs, SEED)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces texts by their packed token ids."""
    encoded = bpe.encode_texts(docs, vocabulary_path())
    return encoded.drop("text").withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("quality rules", drop_junk),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
