"""Word pairs and longer phrases that occur together more often than their parts suggest.

Every word starts one window: the word and those that follow it, padded to a fixed number of
columns. Only these longest windows are counted. ROLLUP then sums the counts over ever shorter
prefixes, which gives the count of every phrase of any length without listing shorter ones.

Most windows hold phrases too rare for any result. So two passes over the texts first count
phrases in bins, words and pairs in one, then longer ones made of frequent pairs. Windows end
before a phrase whose bin stays below the least count. A bin holds at least the count of each of
its phrases, so no frequent phrase is lost, and the counts of frequent phrases are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.common import stored, text_slices
from deskflow.llm.hashing import mix, text_hashes
from deskflow.llm.words import split_words
from deskflow.operators.joins import bounded_broadcast

BREAKS = b".,;:!?\n\v\f\r"
SEPARATORS = b" \t"
# One bin for so many bytes of text, within bounds. Each task holds a byte for every bin, and the
# bits that tell frequent bins are broadcast: 32 MB at most.
BYTES_PER_BIN = 32
BIN_BITS = (20, 28)
BIN_PARTS = 1024
# Languages are ranked in this many parts first, so that no task sorts one whole language.
RANK_PARTS = 64


class WordBatch:
    """Words of a batch of texts, with hashes of each word and of each pair of neighbours."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        words = split_words(texts, SEPARATORS, BREAKS, lower=True)
        found, names = words.values.dictionary_encode(), langs.dictionary_encode()
        self.dictionary, self.names = found.dictionary, names.dictionary
        self.codes = found.indices.to_numpy()
        self.langs = np.repeat(names.indices.to_numpy(), np.diff(words.bounds))
        self.hashes = text_hashes(self.dictionary)[self.codes] + mix(text_hashes(self.names))[self.langs]
        texts_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        # Pairs of adjacent words in the same piece of the same text, by the place of the first.
        self.joined = np.zeros(self.codes.size, bool)
        self.joined[:-1] = (texts_of[1:] == texts_of[:-1]) & (words.breaks[1:] == words.breaks[:-1])

    def extend(self, starts: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hashes of phrases of ``size`` words from those of one word less."""
        return mix(hashes) + self.hashes[starts + size - 1]


class Bins(NamedTuple):
    """Which bins are frequent, as bits."""

    bits: int
    frequent: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, bits: int) -> np.ndarray:
        return (mix(hashes) >> np.uint64(64 - bits)).astype(np.int64)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each phrase may be frequent; surely not where this is false."""
        bins = self.of(hashes, self.bits)
        return (self.frequent[bins >> 3] >> (7 - (bins & 7)) & 1).astype(bool)


def short_phrases(words: WordBatch) -> Iterator[np.ndarray]:
    """Hashes of all words, then of all pairs."""
    yield words.hashes
    starts = np.flatnonzero(words.joined)
    yield words.extend(starts, words.hashes[starts], 2)


def frequent_pairs(words: WordBatch, short: Bins) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs start that may be frequent, and their hashes."""
    starts = np.flatnonzero(words.joined)
    hashes = words.extend(starts, words.hashes[starts], 2)
    held = short.hold(hashes)
    return starts[held], hashes[held]


def long_phrases(words: WordBatch, short: Bins, max_words: int) -> Iterator[np.ndarray]:
    """Hashes of the phrases of 3 words and more whose pairs may all be frequent."""
    starts, hashes = frequent_pairs(words, short)
    pairs = np.zeros(words.codes.size + 1, bool)
    pairs[starts] = True
    for size in range(3, max_words + 1):
        going = pairs[starts + size - 2]
        starts = starts[going]
        hashes = words.extend(starts, hashes[going], size)
        yield hashes


def frequent_bins(texts: DataFrame, phrases: Callable, min_count: int, bits: int) -> Bins:
    """The bins that at least ``min_count`` phrases fall into.

    Takes columns lang and text; ``phrases`` gives arrays of hashes for a batch of words. Counts stop at
    ``min_count``, so they stay small; a bin reaches it with stopped counts exactly if it does without.
    """
    kind, width = np.min_scalar_type(min_count), (1 << bits) // BIN_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        total = np.zeros(1 << bits, kind)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for hashes in phrases(WordBatch(part.column("lang"), part.column("text"))):
                    bins, counts = np.unique(Bins.of(hashes, bits), return_counts=True)
                    total[bins] = np.minimum(total[bins] + counts, min_count)
        for number, counts in enumerate(total.reshape(BIN_PARTS, width)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": [number], "counts": [zstandard.compress(counts.tobytes(), 1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                total = totals.setdefault(number, np.zeros(width, np.int64))
                np.minimum(total + np.frombuffer(zstandard.decompress(counts.as_py()), kind), min_count, out=total)
        for number, total in totals.items():
            yield pa.RecordBatch.from_pydict({"part": [number], "bits": [np.packbits(total >= min_count).tobytes()]})

    counted = texts.mapInArrow(count, "part long, counts binary")
    frequent = np.zeros((BIN_PARTS, width // 8), np.uint8)
    for row in counted.repartition("part").mapInArrow(add, "part long, bits binary").toLocalIterator():
        frequent[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return Bins(bits, frequent.reshape(-1))


def longest_windows(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """One padded window for each word: lang, w1 to w<max_words> and n, the number of such words.

    Takes columns lang and text. Words that can be in no frequent phrase stand as empty windows.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // BYTES_PER_BIN).bit_length(), BIN_BITS[0]), BIN_BITS[1])
    share = texts.sparkSession.sparkContext.broadcast
    short = share(frequent_bins(texts, short_phrases, min_count, bits))
    long = share(frequent_bins(texts, lambda words: long_phrases(words, short.value, max_words), min_count, bits))
    columns = [f"w{i + 1}" for i in range(max_words)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = WordBatch(part.column("lang"), part.column("text"))
                pad = len(words.dictionary)
                starts, hashes = frequent_pairs(words, short.value)
                lead = np.full((max_words, starts.size), pad)
                lead[:2] = words.codes[starts], words.codes[starts + 1]
                pairs = np.zeros(words.codes.size + 1, bool)
                pairs[starts] = True
                going = np.arange(starts.size)
                for i in range(2, max_words):
                    going = going[pairs[starts[going] + i - 1]]
                    hashes[going] = words.extend(starts[going], hashes[going], i + 1)
                    going = going[long.value.hold(hashes[going])]
                    lead[i, going] = words.codes[starts[going] + i]
                # The other words are counted here; rare ones only add to their language.
                alone = np.flatnonzero(~pairs[:-1])
                codes = np.where(short.value.hold(words.hashes[alone]), words.codes[alone], pad)
                keys, counts = np.unique(words.langs[alone].astype(np.int64) * (pad + 1) + codes, return_counts=True)
                rest = np.full((max_words, keys.size), pad)
                rest[0] = keys % (pad + 1)
                values = pa.concat_arrays([words.dictionary, pa.array([""])])
                yield pa.RecordBatch.from_arrays(
                    [
                        words.names.take(pa.array(np.r_[words.langs[starts], keys // (pad + 1)])),
                        *[values.take(pa.array(c)) for c in np.c_[lead, rest]],
                        pa.array(np.r_[np.ones(starts.size, np.int64), counts]),
                    ],
                    ["lang", *columns, "n"],
                )

    schema = ", ".join(f"{c} string" for c in ["lang", *columns])
    return texts.mapInArrow(windows, f"{schema}, n long")


def phrase_counts(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Exact counts of all phrases of 1 to ``max_words`` words that occur ``min_count`` times.

    Takes columns lang and text; returns lang, size, phrase and n. The row of size 0 of each
    language counts all its words.
    """
    columns = [f"w{i + 1}" for i in range(max_words)]
    windows = longest_windows(texts, min_count, max_words).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    # Summed-out columns are null. Where padding is the last word left, the phrase is a shorter one.
    sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed_out"))
    size = F.lit(max_words) - F.bit_count("summed_out")
    last = F.element_at(F.array(F.lit("-"), *columns), size + 1)
    wanted = (size >= 0) & (last != "") & ((size == 0) | (F.col("n") >= min_count))
    return sums.filter(F.col("summed_out") < (1 << max_words)).filter(wanted).select(
        "lang", size.alias("size"), F.concat_ws(" ", *columns).alias("phrase"), "n"
    )


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    cover_percent: int = 100,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The phrases of each language that are most frequent compared with their parts.

    Texts are lower-cased (A to Z) and cut at sentence marks and line ends. A phrase with a
    occurrences, whose parts before and after a cut occur l and r times among the n words of the
    language, scores floor(1000 * a * n / (l * r)); its weakest cut counts. Phrases are left out if
    a longer one that holds them occurs ``cover_percent`` as often. ``top`` phrases of each
    language are returned: lang, rank, phrase, a, l, r, n and score.

    A null language is called und; null and empty texts have no words; other columns are ignored.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(phrase_counts(texts, min_count, max_words), "phrase-counts")
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("w")),
        lambda k: F.transform(F.sequence(F.lit(1), F.size("w") - k + 1), lambda i: part(i, k)),
    ))
    covers = (
        phrases.select("lang", F.explode(inner).alias("phrase"), "a", F.col("phrase").alias("longer"))
        .filter("phrase != longer")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("covered"))
    )
    open_phrases = phrases.join(covers, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("covered") * 100 < F.col("a") * cover_percent, F.lit(True))
    )
    parts = counts.filter("size > 0")
    cuts = open_phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("w") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.size("w")).alias("tail")
    )
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals hold these products exactly, beyond 64 bits.
    score = F.expr("(cast(a as decimal(18, 0)) * cast(words as decimal(19, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(19, 0)))")
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .join(bounded_broadcast(totals), "lang")
        .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
