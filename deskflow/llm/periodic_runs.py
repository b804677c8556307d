"""Stretches of consecutive words that repeat with a fixed period.

Suffixes of a text are united into classes in order of decreasing common prefix length. Each
class keeps its positions in order. When two classes meet at length n, positions of different
classes that become neighbours at a distance d <= n start a repetition with period d: the n
words at both are equal and overlap or touch. A run's first position and the one a period later
always meet this way, at exactly the run's length less its period, so every run is found once.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import map_text_arrays
from deskflow.llm.words import Words, split_words


class Suffixes:
    """All suffixes of several word sequences, sorted by prefix doubling.

    ``levels[k]`` ranks positions by their first 2**k words. Equal ranks mean equal words, all
    of them inside one text. Only positions that still tie are sorted again.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray) -> None:
        n = codes.size
        texts = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
        self.ends = bounds[1:][texts]
        keys = texts * (int(codes.max(initial=0)) + 1) + codes
        ranks, tied = np.zeros(n, np.int32), np.arange(n)
        bases = np.zeros(n, np.int64)
        self.levels: list[np.ndarray] = []
        while tied.size:
            order = np.argsort(keys, kind="stable")
            keys, tied, bases = keys[order], tied[order], bases[order]
            heads = np.r_[True, keys[1:] != keys[:-1]]
            # A group's rank is the place of its first suffix among all sorted ones.
            old_heads = np.r_[True, bases[1:] != bases[:-1]]
            place = np.arange(tied.size)
            inside = place - np.maximum.accumulate(np.where(old_heads, place, 0))
            first = np.maximum.accumulate(np.where(heads, place, 0))
            bases = bases + inside[first]
            ranks = ranks.copy()
            ranks[tied] = bases
            self.levels.append(ranks)
            alone = heads & np.r_[heads[1:], True]
            tied, bases = tied[~alone], bases[~alone]
            ahead = tied + (1 << len(self.levels) - 1)
            after = np.where(ahead < self.ends[tied], ranks[np.minimum(ahead, n - 1)].astype(np.int64) + 1, 0)
            keys = bases * (n + 1) + after

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words two different positions of one text have in common."""
        total, last = np.zeros(left.size, np.int64), self.ends.size - 1
        for k in reversed(range(len(self.levels))):
            ranks, a, b = self.levels[k], left + total, right + total
            inside = np.maximum(a, b) < self.ends[left]
            total += (inside & (ranks[np.minimum(a, last)] == ranks[np.minimum(b, last)])) << k
        return total

    def neighbours(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Adjacent sorted suffixes with at least ``least`` common words: both, and how many."""
        k = min(least.bit_length() - 1, len(self.levels) - 1)
        if k < 0:
            return (np.zeros(0, np.int64),) * 3
        groups, final = self.levels[k], self.levels[-1]
        # A rank held once at this level can't have a neighbour with as many common words.
        order = np.flatnonzero(np.bincount(groups, minlength=1)[groups] > 1)
        order = order[np.argsort(final[order], kind="stable")]
        left, right = order[:-1], order[1:]
        same = groups[left] == groups[right]
        left, right = left[same], right[same]
        shared = self.common(left, right)
        enough = shared >= least
        return left[enough], right[enough], shared[enough]


def repetition_seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, exponent: int) -> np.ndarray:
    """Rows (position, period, common words) of neighbours that repeat at least ``exponent`` times."""
    order = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    seeds: list[tuple[int, int, int]] = []
    more = exponent - 1
    for a, b, n in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist(), strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        longest = n // more
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            # Neighbours in the joint order that come from different classes are new.
            if at and position - large[at - 1] <= longest and (not i or small[i - 1] < large[at - 1]):
                seeds.append((large[at - 1], position - large[at - 1], n))
            if at < len(large) and large[at] - position <= longest and (i + 1 == len(small) or small[i + 1] > large[at]):
                seeds.append((position, large[at] - position, n))
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        for position in small:
            classes[position] = large
        classes[a] = classes[b] = large
    return np.array(seeds, np.int64).reshape(-1, 3)


def find_runs(codes: np.ndarray, bounds: np.ndarray, exponent: int = 4, min_words: int = 6) -> np.ndarray:
    """All runs of several word sequences as rows (start, length, period), in order.

    A run has a smallest period q, at least ``exponent`` * q and ``min_words`` words, and can't
    be extended to either side. ``codes`` are equal for equal words; text i owns the
    positions bounds[i] to bounds[i + 1].
    """
    least = min(max(min_words - q, (exponent - 1) * q) for q in range(1, min_words + 1))
    suffixes = Suffixes(codes, bounds)
    start, period, shared = repetition_seeds(*suffixes.neighbours(least), exponent).T
    first = np.isin(start, bounds)
    whole = first | (codes[start - 1] != codes[start - 1 + period])
    runs = np.stack([start, shared + period, period], axis=1)[whole & (shared + period >= min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without what runs repeat: only the first period of each run stays."""
    change = np.zeros(len(words.values) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.r_[0, np.cumsum(kept)][words.bounds].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), words.values.filter(pa.array(kept))), " ")


RUN = "struct<start: bigint, length: bigint, period: bigint>"


def periodic_runs(
    docs: DataFrame, exponent: int = 4, min_words: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Runs of repeated words in every whole text, and the text without the repeats.

    Returns doc_id, runs (array of start, length and period in words, by start and period) and
    collapsed (the words left, with one space between them). Words are separated by ASCII white
    space. A null, empty or blank text has no runs and an empty collapsed text. Null and repeated
    ids are passed on as they are; other columns are ignored. The exponent must be 2 or more.
    """
    if exponent < 2:
        raise ValueError("a run needs two periods at least")

    def prepare():
        def work(ids: pa.Array, texts: pa.Array) -> dict:
            words = split_words(texts)
            codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(codes, words.bounds, exponent, min_words)
            owners = np.searchsorted(words.bounds, runs[:, 0], side="right") - 1
            local = [runs[:, 0] - words.bounds[owners], runs[:, 1], runs[:, 2]]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in local], ["start", "length", "period"])
            bounds = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
            return {
                "doc_id": ids,
                "runs": pa.ListArray.from_arrays(pa.array(bounds), fields),
                "collapsed": without_repeats(words, runs),
            }

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_text_arrays(docs, id_col, text_col, f"doc_id {kind}, runs array<{RUN}>, collapsed string", prepare)


def run_summary(found: DataFrame) -> DataFrame:
    """Results of ``periodic_runs`` with the longest run and digests instead of arrays and texts.

    Returns doc_id, n_runs, the run with the greatest length (ties: smallest start, then period;
    nulls without runs), its exponent in thousandths, runs_sha256 (of lines start,length,period)
    and collapsed_sha256.
    """

    def line(run: Column) -> Column:
        return F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
