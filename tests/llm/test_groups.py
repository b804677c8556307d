"""Exact copies, near copies, shards and components against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from deskflow.llm import exact_dedup, ngram_join, queries, sharding
from deskflow.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_components(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    home = {i: i for i in texts}

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    holders = defaultdict(list)
    for i, grams in sets.items():
        for gram in grams:
            holders[gram].append(i)
    pairs = Counter((a, b) for who in holders.values() for a in who for b in who if a < b)
    for (a, b), common in pairs.items():
        if common * 100 >= percent * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((top(a), top(b)))
            home[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, data_root, words, percent):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_components(docs, words, percent).collect()}
    assert found == expected_components(texts, words, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_chains_of_edits_and_short_texts_lose_no_link(spark, percent):
    """Made-up texts, each a few edits away from others, of 1 to 120 words."""
    chosen = random.Random(percent)
    texts = []
    for size in (*range(1, 30), 45, 60, 90, 120):
        words = [f"w{chosen.randrange(400)}" for _ in range(size)]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[chosen.choice((0, -1))] = f"e{chosen.randrange(1000)}"
            if chosen.random() < 0.3:
                words.append(f"t{chosen.randrange(1000)}")
    rows = dict(enumerate(texts))
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    found = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_components(docs, 3, percent).collect()}
    assert found == expected_components(rows, 3, percent)


def test_near_copies_of_odd_rows(odd_docs, odd_texts, no_docs):
    expected = expected_components({i: t for i, t in enumerate(odd_texts) if i != 7}, 5, 80)
    found = {r[0]: (r[1], r[2]) for r in ngram_join.ngram_components(odd_docs).collect()}
    assert found.pop(None) == (1, 8)
    assert found == expected
    assert ngram_join.ngram_components(no_docs).collect() == []
    kept = ngram_join.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = defaultdict(set)
    for i, text in enumerate(odd_texts):
        groups[expected[8 if i == 7 else i][1]].add(text)
    left = [r["text"] for r in kept.collect()]
    # One text of each group, as often as it is there.
    assert all(len(texts.intersection(left)) == 1 for texts in groups.values())
    assert all(left.count(t) == odd_texts.count(t) for t in left)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 300: 200}


def expected_copies(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    result = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            result[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    return result


def test_copies_equal_brute_force(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, queries.document_copies(spark, folder).collect())) == expected_copies(rows)
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert Counter(map(tuple, exact_dedup.exact_dedup(odd_docs).collect())) == expected_copies(rows)
    assert exact_dedup.exact_dedup(no_docs).collect() == []


def test_one_row_of_each_text_is_left(spark):
    """Made-up rows with copies that share an id, have none, or share an id with another text."""
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "b"), (None, "c"), (None, "c"), (3, "d"), (4, None), (5, ""), (3, "d")]
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, text_sha256 int").repartition(3)
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["text"] or "", r["doc_id"]) for r in kept.collect()), key=str) == [("", 5), ("a", 2), ("b", 3), ("c", None), ("d", 3)]


def test_copies_with_a_full_filter_and_one_hot_text(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_BITS", 1 << 8)
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text")
    )
    rows = [tuple(r) for r in docs.collect()]
    assert Counter(map(tuple, exact_dedup.exact_dedup(docs).collect())) == expected_copies(rows)


def test_normalised_texts_are_compared(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    found = {r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_dedup(docs, normalise=F.lower).collect()}
    assert found == {1: 2, 2: 2, 3: 3}


def check_shards(rows: list, texts: dict, shards: int) -> dict[int, int]:
    """Every row is placed once, slots have no gaps, equal texts share a shard; bytes by shard."""
    slots, homes, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
        homes[data].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(rows) == len(texts)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())
    assert set(slots) <= set(range(shards))
    return sizes


def test_shards_are_even(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes = check_shards(queries.document_shards(spark, folder).collect(), texts, 40)
    assert len(sizes) == 40
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_shards_of_odd_rows(odd_docs, odd_texts, no_docs):
    rows = sharding.balanced_shards(odd_docs, 4).collect()
    check_shards(rows, {None if i == 7 else i: t for i, t in enumerate(odd_texts)}, 4)
    assert sharding.balanced_shards(no_docs, 4).collect() == []


def test_fewest_shards_of_a_capacity(spark):
    """Made-up texts of 100 to 2,000 bytes and one large group; small and large shards."""
    chosen = random.Random(3)
    texts = {i: f"{i} ".ljust(chosen.randint(100, 2000), "x") for i in range(2000)} | {i: "copy" * 100 for i in range(2000, 2200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    total = sum(len(t) + 16 for t in texts.values())
    for capacity in (5_000, 200_000, 10 * total):
        sizes = check_shards(sharding.balanced_shards(docs, capacity=capacity).collect(), texts, len(texts))
        group = 200 * 416
        above = [s for s in sizes.values() if s > capacity]
        assert above == ([group] if group > capacity else [])
        rest = total - sum(above)
        assert len(sizes) - len(above) <= -(-rest // capacity) + rest // capacity // 50
    with pytest.raises(ValueError):
        sharding.balanced_shards(docs)


def test_packing_takes_the_tightest_bin():
    assert sharding.pack([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    assert sharding.pack([12, 3], 10) == ([0, 1], 2)
    chosen = random.Random(2)
    sizes = sorted((chosen.randint(1, 1000) for _ in range(3000)), reverse=True)
    capacity = 5000
    room: list[int] = []
    for size, found in zip(sizes, sharding.pack(sizes, capacity)[0], strict=True):
        fitting = [r for r in room if r >= size]
        if found == len(room):
            assert not fitting
            room.append(capacity)
        else:
            assert room[found] == min(fitting)
        room[found] -= size
