"""From raw documents to sampled training pieces, in five stages.

Each stage takes the session, the documents its predecessor kept and the data folder, and
returns what it keeps. ``run`` stores the result of every stage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.llm import decontamination, exact_dedup, language_id, ngram_join, piece_sampling
from deskflow.llm.common import read_table, stored
from deskflow.llm.queries import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or with no clear language; learns from the labelled ones."""
    return language_id.with_known_language(docs, language_id.learn_dictionaries(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles, similarity 0.8 or more."""
    return ngram_join.without_near_copies(docs, words=5, percent=80)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item, or all of one with 8 or 9.

    Shorter items drop nothing, since ordinary text may hold them by chance.
    """
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"), least_words=8)


def sampled_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of each remaining document."""
    return piece_sampling.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", decontaminated),
    ("SentencePiece encoding", sampled_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
