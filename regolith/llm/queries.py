"""Jobs over the training-data tables of a folder: each takes (spark, folder) and returns a DataFrame.

The tables are documents, embeddings, pages, conversations and benchmark, one
Parquet dataset each.  Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.llm import (byte_bpe, conversations, embedding_copies, exact_copies, language_id, lexical_search, licences,
                          packing, repeated_passages, simhash, warc)
from regolith.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor of every vector: those at cosine 0.9 or more belong together."""
    return embedding_copies.embedding_copies(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a network trained on the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs, ~language_id.held_out())
    return language_id.predict(docs.select("doc_id", language_id.held_out().alias("held_out"), "text"), model).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages give back: size and digest of each payload, stored or revisited."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def exact_text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for their white space."""
    found = exact_copies.exact_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document already stands, 50 bytes or longer, in an earlier one, and a digest of the rest."""
    return repeated_passages.without_repeats(read_table(spark, folder, "documents"), keep_text=False).drop("row", "kept")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(read_table(spark, folder, "documents"),
                                     tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) of every document and the group of near-copies it belongs to."""
    found = simhash.near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with their similarity to the licence's usual wording."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of each logged conversation that is not the beginning of a longer one."""
    return conversations.render_conversations(read_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the words they share."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
