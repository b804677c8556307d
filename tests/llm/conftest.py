"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, component_id string, shard int"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, wordless, very long and non-Latin texts."""
    chosen = random.Random(5)
    words = ["the", "of", "station", "water", "Überall", "naïve", "a", "12", "x" * 40, "日本語", "🎉", "end.", "\n", "don't"]
    sentences = [" ".join(chosen.choices(words, k=n)) for n in (1, 2, 3, 12, 40, 200)]
    return [
        None, None, "", "", " ", "\n\n \t", "...", "one", "One", "two words", *sentences, *sentences[:3],
        "  two   spaces  ", "tab\tand\r\nline", "▁ literal ▁▁ mark", "<s> <0x0A> <|endoftext|> </s>", "y" * 20_000,
        " ".join(chosen.choices(words, k=60_000)), "\x00 nul \x1f",
    ]  # made up


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with nulls in every column, and columns named like those of results."""
    rows = [(None if i == 7 else i, t, None, None, None, "x", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
