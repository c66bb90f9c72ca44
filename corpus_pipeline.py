"""Prepares a document corpus for training: recognise, deduplicate, cut and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return documents with the columns they came with.  Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regolith.llm import exact_copies, language_id, packing, queries, repeated_passages, simhash
from regolith.llm.tables import stored
from regolith.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those whose language the network does not recognise."""
    return language_id.identified(docs)


def no_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document already has."""
    return repeated_passages.drop_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokenised documents in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("repeated passages", no_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents of ``folder`` and returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus/" + name.replace(" ", "_"))
    return docs
