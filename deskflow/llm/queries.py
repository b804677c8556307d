"""The text operators applied to the tables of a data folder.

Each function takes a session and a folder with the tables documents, pages and benchmark.
Tokenizer files are looked up in the folder that the variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language_id,
    main_text,
    ngram_join,
    piece_sampling,
    prefix_encoding,
    sharding,
    token_counts,
    token_records,
    warc,
)
from deskflow.llm.common import read_table

SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and which exceed 4,096 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, normalise the archives and list what they hold."""
    archives = warc.normalise_archives(warc.write_archives(read_table(spark, folder, "pages")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(archives).select(*columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 3-word shingle sets with a similarity of 0.9 or more."""
    return ngram_join.ngram_components(read_table(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    fold = language_id.held_out("doc_id")
    dictionaries = language_id.learn_dictionaries(docs.filter(~fold))
    found = language_id.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files and check what these hold."""
    docs = read_table(spark, folder, "documents")
    files = token_records.write_token_records(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    found = token_records.read_token_records(files)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def sampled_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled SentencePiece segmentation of every document, checked by decoding it."""
    return piece_sampling.sample_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_dedup(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document in a vocabulary with word ends, and the text they decode to, as digests."""
    file = tokenizer_file("word_bpe_49k.json")
    encoded = prefix_encoding.encode_texts(read_table(spark, folder, "documents"), file)
    return prefix_encoding.with_decoded(encoded, file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of 2 to 5 words of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
