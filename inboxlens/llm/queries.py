"""The operators of this package over a folder of tables (documents, pages, embeddings, conversations)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm import (
    chats, jaccard, language, mixing, packing, phrases, quality, simhash, tokencounts, tokenfiles, vectors, warc)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"), exponent=0.7)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return place_documents(_table(spark, sf_dir, "documents"))


def place_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents and place their pieces in sequences of 2048 tokens."""
    return packing.pack(document_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)


def document_pieces(docs: DataFrame) -> DataFrame:
    """The token ids of documents, in pieces of at most 2048."""
    return packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), capacity=2048, end_id=0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return quality.clean_documents(_table(spark, sf_dir, "documents"), with_text=False)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and describe every record as read back."""
    archives = warc.write_archives(_table(spark, sf_dir, "pages"), least_bytes=0)
    records = warc.read_archives(archives, with_payload=False)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe each as read back."""
    files = tokenfiles.write_token_files(_table(spark, sf_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(spark, files, with_ids=False)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens."""
    return tokencounts.count_tokens(_table(spark, sf_dir, "documents"), _tokenizer("piece_bpe_32k.model"), limit=4096)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vectors.nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text of every logged conversation that is not the beginning of a longer one."""
    return chats.chat_texts(_table(spark, sf_dir, "conversations"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document among those that share 85 % of their four-word shingles."""
    return jaccard.similar_documents(_table(spark, sf_dir, "documents"), size=4, percent=85)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best, of those found 100 times or more."""
    return phrases.collocations(_table(spark, sf_dir, "documents"), least=100, most=2000)
