"""Benchmark decontamination: Wu-Manber search for word windows of test items in documents.

Every run of ten words of a benchmark item is a pattern. For the last words before a place, a
shift table tells how far the next pattern end is at least, which excludes most places. Where the
shift is zero, the hash of the words picks the pattern, which is then compared word by word. All
of a batch is looked up at once in numpy arrays, so excluded places cost no Python steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import stored, text_slices
from deskflow.llm.hashing import RangeHash, text_hashes
from deskflow.llm.words import Words, split_words

# Words are runs of digits, ASCII letters (lower-cased) and anything beyond ASCII.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
BLOCK = 3
# Items are searched for in blocks of this much text. An index takes about five times its text.
BLOCK_BYTES = 64 << 20


def words_of(texts: pa.Array) -> tuple[Words, RangeHash]:
    words = split_words(texts, SEPARATORS, lower=True)
    found = words.values.dictionary_encode()
    return words, RangeHash(text_hashes(found.dictionary)[found.indices.to_numpy()])


class WindowSearch:
    """Finds windows of one length in texts."""

    def __init__(self, length: int, starts: np.ndarray, items: np.ndarray, hashes: RangeHash) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.bits = np.uint64(64 - max(10, (2 * starts.size).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), length - self.block + 1, np.uint32)
        # Ends come closer with each turn, so the least distance stays.
        for end in range(self.block, length + 1):
            self.shift[hashes.of(starts + end - self.block, starts + end) >> self.bits] = length - end
        keys = hashes.of(starts, starts + length)
        order = np.lexsort((items, keys))
        keys, items, starts = keys[order], items[order], starts[order]
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        new_item = new_key | np.r_[True, items[1:] != items[:-1]]
        # Each different window, a place where it stands, and the items that hold it.
        self.keys, self.places = keys[new_key], starts[new_key].astype(np.int32)
        self.owners = items[new_item].astype(np.int32)
        self.owned = np.r_[np.flatnonzero(new_key[new_item]), self.owners.size].astype(np.int32)

    def find(self, words: Words, hashes: RangeHash, patterns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start in ``words``, and the numbers of these windows."""
        ends = np.arange(self.length, len(words.values) + 1)
        ends = ends[self.shift[hashes.of(ends - self.block, ends) >> self.bits] == 0]
        starts = ends - self.length
        text = np.searchsorted(words.bounds, starts, side="right")
        starts = starts[starts + self.length <= words.bounds[np.minimum(text, words.bounds.size - 1)]]
        keys = hashes.of(starts, starts + self.length)
        numbers = np.minimum(np.searchsorted(self.keys, keys), self.keys.size - 1)
        starts, numbers = starts[self.keys[numbers] == keys], numbers[self.keys[numbers] == keys]
        steps = np.arange(self.length)
        here = words.values.take(pa.array((starts[:, None] + steps).ravel()))
        there = patterns.take(pa.array((self.places[numbers].astype(np.int64)[:, None] + steps).ravel())).cast(pa.string())
        same = pc.equal(here, there).to_numpy(zero_copy_only=False).reshape(-1, self.length).all(axis=1)
        return starts[same], numbers[same]


class BenchmarkIndex:
    """Searches for all windows of the items; items shorter than ``window`` are one window.

    Items of fewer than ``least_words`` words are not searched for.
    """

    def __init__(self, names: list[str | None], texts: list[str | None], window: int, least_words: int = 1) -> None:
        words, hashes = words_of(pa.array(texts, pa.string()))
        self.names, self.patterns = names, words.values.dictionary_encode()
        sizes = np.diff(words.bounds)
        lengths = np.where(sizes >= max(least_words, 1), np.minimum(sizes, window), 0)
        owner = np.repeat(np.arange(sizes.size), sizes)
        places = np.arange(owner.size)
        self.searches = []
        for length in sorted({*lengths.tolist()} - {0}):
            starts = places[(lengths[owner] == length) & (places + length <= words.bounds[1:][owner])]
            self.searches.append(WindowSearch(length, starts, owner[starts], hashes))

    def hits(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of texts, which of them lie in a window, and distinct (text, item) rows."""
        words, hashes = words_of(texts)
        change, found = np.zeros(len(words.values) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for one in self.searches:
            starts, numbers = one.find(words, hashes, self.patterns)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + one.length, -1)
            holders = np.searchsorted(words.bounds, starts, side="right") - 1
            pairs = np.unique(np.stack([holders, numbers], axis=1), axis=0)
            for text, number in pairs.tolist():
                items = one.owners[one.owned[number] : one.owned[number + 1]]
                found.append(np.stack([np.full(items.size, text), items], axis=1))
        return words, np.cumsum(change[:-1]) > 0, np.unique(np.concatenate(found), axis=0)


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The items in blocks of bounded size, each as two lists (ids as text, texts)."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).collect()
        yield [r["item"] for r in rows], [r["text"] for r in rows]


def merged_spans(spans: list[list[int]]) -> list[list[int]]:
    """The spans in order, with overlapping and touching ones made one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where the word windows of benchmark items occur in each document.

    Returns doc_id, n_words, spans (merged [first word, end) pairs covered by any window) and
    items (distinct ids, as text, of items with an occurring window), one row for each row of
    ``docs``, also where ids repeat or are null. Texts that are null or without words have no
    words and no spans, and as items match nothing. Items without an id count for spans only.
    Other columns are ignored. A benchmark of more than 64 MB is searched for in several passes,
    each of which adds to the rows of the one before.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<array<long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.col(text_col).alias("text"),
    )
    schema = f"doc_id {kind}, n_words long, spans array<array<long>>, items array<string>, text string"
    for number, (names, texts) in enumerate(_item_blocks(benchmark, item_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(names, texts, window))
        found = stored(found, "benchmark-passes") if number else found

        def add_hits(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in text_slices(batch, "text"):
                    words, hit, owners = index.hits(part.column("text"))
                    spans, items = part.column("spans").to_pylist(), [set(i) for i in part.column("items").to_pylist()]
                    inside = np.r_[False, hit, False]
                    # Spans end with their text.
                    edges = np.unique(np.r_[np.flatnonzero(inside[1:] != inside[:-1]), words.bounds])
                    first = edges[:-1][hit[edges[:-1]]] if hit.size else edges[:0]
                    last = edges[np.searchsorted(edges, first) + 1]
                    holders = np.searchsorted(words.bounds, first, side="right") - 1
                    base = words.bounds[holders]
                    for text, start, end in zip(holders.tolist(), (first - base).tolist(), (last - base).tolist(), strict=True):
                        spans[text].append([start, end])
                    for text, item in owners.tolist():
                        items[text].add(index.names[item])
                    columns = {
                        "doc_id": part.column("doc_id"),
                        "n_words": pa.array(np.diff(words.bounds)),
                        "spans": pa.array(map(merged_spans, spans), pa.list_(pa.list_(pa.int64()))),
                        "items": pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string())),
                        "text": part.column("text"),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

        found = found.mapInArrow(add_hits, schema)
    return found.drop("text")


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", least_words: int = 1
) -> DataFrame:
    """The documents in which no window of any benchmark item occurs, all columns unchanged.

    An item shorter than ``window`` drops the documents that hold all of it, unless it has fewer
    than ``least_words`` words: such items may be common phrases, and drop nothing.
    Null texts and texts without words stay; so do repeated rows.
    """
    place, kept = docs.columns.index(text_col), docs
    for number, (names, texts) in enumerate(_item_blocks(benchmark, "item_id", "text")):
        shared = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(names, texts, window, least_words))
        kept = stored(kept, "benchmark-passes") if number else kept

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                named = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
                for part in text_slices(named, str(place)):
                    words, hit, _ = shared.value.hits(part.column(place))
                    hits = np.diff(np.r_[0, np.cumsum(hit)][words.bounds])
                    yield pa.RecordBatch.from_arrays(part.filter(pa.array(hits == 0)).columns, batch.schema.names)

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
