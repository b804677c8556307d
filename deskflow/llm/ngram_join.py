"""Jaccard self-join on word n-grams with PartEnum signatures.

Two sets with a Jaccard similarity of at least s can differ in a limited number k of elements.
Sets are put into bands of similar size, which fixes k. The domain of n-grams is split into so
many partitions that at least one of them holds no more than ``spread`` of the k differences,
and each partition into ``parts`` parts. Every choice of ``parts - spread`` parts gives a
signature of the elements in them: similar sets share at least one. Documents that share a
signature are compared exactly, so that no link is missed and none is wrong.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.common import map_texts, stored, with_group_ids
from deskflow.llm.components import components
from deskflow.llm.hashing import RangeHash, mix

# Words are runs of anything but white space; A-Z are lower-cased.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP = np.uint64(0xD6E8FEB86659FD93)
# The hash in a signature; chance agreement only costs a comparison.
HASH_BITS = 48
MAX_BROADCAST_IDS = 2_000_000
LEADER_ROUNDS = 2
# Whether a set has an odd number of elements in each of 64 * PARITY_WORDS cells.
PARITY_WORDS = 8


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct hashed word n-grams of each text, sorted.

    A text with fewer words has its whole sequence as the only one, a text without words none.
    """
    encoded = [(t or "").encode().translate(LOWER) for t in texts]
    flat = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    space = IS_SPACE[flat]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    hashes = mix(RangeHash(flat).of(starts, ends))
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))
    sizes = np.diff(bounds)
    grams = np.zeros(max(0, hashes.size - words + 1), np.uint64)
    for i in range(words):
        grams = grams * STEP + hashes[i : i + grams.size]
    grams = mix(grams)
    sets = []
    for start, size in zip(bounds.tolist(), sizes.tolist(), strict=False):
        if size >= words:
            sets.append(np.unique(grams[start : start + size - words + 1]))
        elif size:
            whole = np.uint64(size)
            for one in hashes[start : start + size]:
                whole = np.array([whole]) * STEP + one
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


@dataclass(frozen=True)
class PartEnum:
    """Signatures for sets with a similarity of at least ``percent`` per cent.

    ``slack`` is the share of partitions added to those needed. Similar sets then agree on more
    than one partition, by a number that the upper bits of each signature tell: a set that has
    fewer signatures in common with others can be left out.
    """

    percent: int
    spread: int = 1
    parts: int = 3
    slack: float = 0.25
    growth: float = 1.4

    @cached_property
    def edges(self) -> list[int]:
        """The least size of each band."""
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * self.growth)))
        return edges

    def signatures(self, values: np.ndarray) -> np.ndarray:
        """All signatures of a set of hashes. The band of a pair is that of its larger set."""
        if not values.size:
            return np.zeros(0, np.uint64)
        largest = values.size * 100 // self.percent
        bands = range(bisect_right(self.edges, values.size) - 1, bisect_right(self.edges, largest))
        return np.concatenate([self._in_band(values, band) for band in bands])

    def _in_band(self, values: np.ndarray, band: int) -> np.ndarray:
        differences = (100 - self.percent) * 2 * (self.edges[band + 1] - 1) // (100 + self.percent)
        if not differences:
            # Only equal sets can be similar here.
            return np.zeros(0, np.uint64)
        spread = min(self.spread, differences)
        parts = self.parts - self.spread + spread
        partitions = -(-(differences + 1) // (spread + 1))
        extra = int(partitions * self.slack)
        partitions += extra
        cells = (values % np.uint64(partitions * parts)).astype(np.int64)
        sums = np.zeros(partitions * parts, np.uint64)
        np.add.at(sums, cells, mix(values ^ np.uint64(band)))
        sums = mix(sums + np.arange(sums.size, dtype=np.uint64)).reshape(partitions, parts)
        choices = combinations(range(parts), parts - spread)
        found = np.concatenate([mix(sums[:, c].sum(1) + np.uint64(i)) for i, c in enumerate(choices)])
        return (found >> np.uint64(64 - HASH_BITS)) | np.uint64(min(extra + 1, 1 << 14) << HASH_BITS)


def _described_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest_a, digest_b): equal digests mean equal sets."""

    def prepare():
        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            sets = shingle_sets(texts, words)
            first = np.array([s.sum() for s in sets], np.uint64)
            second = np.array([mix(s ^ STEP).sum() for s in sets], np.uint64)
            return {
                "doc_id": ids,
                "n_shingles": pa.array([s.size for s in sets], pa.int64()),
                "digest_a": pa.array(first.view(np.int64)),
                "digest_b": pa.array(second.view(np.int64)),
            }

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, "doc_id", "text", f"doc_id {kind}, n_shingles long, digest_a long, digest_b long", prepare)


def _signatures(docs: DataFrame, words: int, scheme: PartEnum) -> DataFrame:
    """(signature, doc_id) for one document of each distinct set that a task meets."""

    def prepare():
        seen: set[tuple] = set()

        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            chosen, found = [], []
            for i, values in enumerate(shingle_sets(texts, words)):
                key = (values.size, int(values.sum()), int(mix(values ^ STEP).sum()))
                if key not in seen:
                    seen.add(key)
                    chosen.append(i)
                    found.append(scheme.signatures(values))
            if len(seen) > 1_000_000:
                seen.clear()
            places = np.repeat(np.array(chosen, np.int64), [f.size for f in found])
            every = np.concatenate(found) if found else np.zeros(0, np.uint64)
            return {"signature": pa.array(every.view(np.int64)), "doc_id": ids.take(pa.array(places))}

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.filter("doc_id is not null"), "doc_id", "text", f"signature long, doc_id {kind}", prepare)


def _shared(members: DataFrame, differing: str) -> DataFrame:
    """The rows of signatures under which more than one value of a column occurs."""
    group = Window.partitionBy("signature")
    return (
        members.withColumn("least", F.min(differing).over(group))
        .withColumn("most", F.max(differing).over(group))
        .filter("least != most")
        .drop("least", "most")
    )


def _often_shared(members: DataFrame) -> DataFrame:
    """Leave out sets with fewer shared signatures than similar sets have in common.

    Adds n, the number of shared signatures of the set.
    """
    least = F.shiftright("signature", HASH_BITS).alias("least")
    often = members.groupBy("class_id", least).agg(F.count(F.lit(1)).alias("n")).filter("n >= least")
    return _shared(members.withColumn("least", least).join(often, ["class_id", "least"]).drop("least"), "class_id")


def parities(values: np.ndarray) -> np.ndarray:
    """Bits in which two sets can differ no more often than in elements."""
    odd = np.bincount((values >> np.uint64(7)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles, parity) of the documents in ``ids``."""
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids

    def prepare():
        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            sets = shingle_sets(texts, words)
            return {
                "doc_id": ids,
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                "parity": pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
            }

        return work

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, shingles array<long>, parity array<long>"
    return map_texts(docs.join(ids, "doc_id", "left_semi"), "doc_id", "text", schema, prepare)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared exactly."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both"))
        .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
        .select("a", "b")
    )


def ngram_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    scheme: PartEnum | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` per cent.

    Returns doc_id, n_shingles (distinct word n-grams) and component_id, the smallest id that
    links lead to. Null texts and texts without words have no n-grams and no links. Ids are
    expected to be unique; rows without an id get the component of an equal set, if any. Other
    columns are ignored.

    Equal sets count as one. Within a signature, each set is first compared with one leader
    only, which joins large groups of near copies in linear time. Sets that then still share a
    signature across groups are matched by their rarest elements and compared.
    """
    scheme = scheme or PartEnum(percent)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(_described_sets(docs, words), "shingle-digests")
    key = ["n_shingles", "digest_a", "digest_b"]
    with_words = with_group_ids(described.filter("n_shingles > 0"), key).select("doc_id", "n_shingles", F.col("first_id").alias("class_id"))
    classes = stored(with_words, "equal-sets")

    met = _shared(_signatures(docs, words, scheme), "doc_id")
    members = met.join(classes.select("doc_id", "class_id"), "doc_id").select("signature", "class_id").distinct()
    buckets = stored(_often_shared(_shared(members, "class_id")), "shared-signatures")
    sets = stored(_sets_of(docs, buckets.select(F.col("class_id").alias("doc_id")).distinct(), words), "candidate-sets")

    links = groups = None
    for turn in range(LEADER_ROUNDS + 1):
        grouped = buckets.withColumn("component", F.col("class_id"))
        if groups is not None:
            grouped = buckets.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").withColumn(
                "component", F.coalesce("component", "class_id")
            )
        undecided = _shared(grouped, "component")
        pairs = _leader_pairs(undecided, turn) if turn < LEADER_ROUNDS else _other_pairs(undecided, sets, percent)
        found = stored(_similar(pairs, sets, percent), "similar-pairs")
        links = found if links is None else links.unionByName(found)
        groups = components(links)

    grouped = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    linked = grouped.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def _leader_pairs(undecided: DataFrame, turn: int) -> DataFrame:
    """For each set, the leader it shares most signatures with.

    At first the set with most shared signatures leads, which lies in the middle of its near
    copies; later turns choose by hash.
    """
    first = -F.col("n") if turn == 0 else F.xxhash64("class_id", F.lit(turn))
    order = F.struct(first.alias("order"), "class_id", "component")
    leader = F.min(order).over(Window.partitionBy("signature"))
    led = undecided.withColumn("leader", leader).filter("leader.component != component")
    shared = led.groupBy("class_id", F.col("leader.class_id").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    best = shared.groupBy("class_id").agg(F.max(F.struct("n", "b")).alias("best"))
    return best.select(F.col("class_id").alias("a"), F.col("best.b").alias("b"))


def _other_pairs(undecided: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that can still be similar.

    With the elements of all sets in one order, rarest first, similar sets have an element in
    common near the start of both, and enough elements after it. They also differ in few bits
    of their parities. So near copies that each have words of their own, or lack different
    ones, are told apart without comparing the sets.
    """
    groups = undecided.select(F.col("class_id").alias("doc_id"), "component").distinct()
    sized = sets.join(groups, "doc_id").select("doc_id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("element"))
    shared = sized.groupBy("element").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    ordered = sized.join(shared, "element").groupBy("doc_id", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("common")
    )
    # Elements that no other set has come first and can't match.
    own = F.col("size") - F.size("common")
    start = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - own
    left = F.col("size") - F.col("own") - F.col("place")
    firsts = (
        ordered.filter(start > 0)
        .withColumn("own", own)
        .select("doc_id", "component", "size", "own", F.posexplode(F.slice("common", F.lit(1), start.cast("int"))).alias("place", "one"))
        .select("doc_id", "component", "size", F.col("one.element").alias("element"), left.alias("left"))
    )
    firsts = stored(firsts.join(sets.select("doc_id", "parity"), "doc_id"), "rare-elements")
    a, b = firsts.alias("a"), firsts.alias("b")
    both = F.col("a.size") + F.col("b.size")
    odd = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_WORDS))
    enough = (F.least("a.left", "b.left") * (100 + percent) >= both * percent) & (odd * (100 + percent) <= both * (100 - percent))
    return (
        a.join(b, (F.col("a.element") == F.col("b.element")) & F.expr("a.doc_id < b.doc_id and a.component != b.component") & enough)
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .distinct()
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """The documents with one text of each linked group left, all columns unchanged.

    Rows are told apart by a 64-bit hash of their text, so ids may repeat or be missing. Equal
    texts stay or go together. Documents without words stay.
    """
    key = "text_hash"
    while key in docs.columns:
        key += "_"
    found = ngram_components(docs.select(F.xxhash64(text_col).alias("doc_id"), F.col(text_col).alias("text")), words, percent)
    dropped = found.filter("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64(text_col)).join(dropped, key, "left_anti").select(*docs.columns)
