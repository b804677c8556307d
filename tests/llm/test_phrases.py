"""Word tokens, periodic runs and collocations against the library and plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from deskflow.llm import collocations, periodic_runs, prefix_encoding
from deskflow.llm.words import split_words


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_words_are_those_of_python(odd_texts):
    words = split_words(pa.array(odd_texts)[3:])
    found = words.values.to_pylist()
    for i, text in enumerate(odd_texts[3:]):
        assert found[words.bounds[i] : words.bounds[i + 1]] == [w.decode() for w in (text or "").encode().split()]


def test_ids_and_decoded_texts_equal_the_library(odd_docs, odd_texts, word_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_tokenizer)
    encoded = prefix_encoding.encode_texts(odd_docs, word_tokenizer)
    found = {r["doc_id"]: r for r in prefix_encoding.with_decoded(encoded, word_tokenizer).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        row, ids = found[None if i == 7 else i], library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_any_word_is_encoded_as_by_the_library(word_tokenizer):
    from tokenizers import Tokenizer

    chosen, library = random.Random(3), Tokenizer.from_file(word_tokenizer)
    texts = [c * n for c in ("a", "ab", "aab", "na", "=", "é", "漢") for n in range(1, 40)]
    texts += ["".join(chosen.choices("aeinrst", k=chosen.randint(1, 25))) for _ in range(5_000)]
    texts += ["".join(chosen.choices("etaoin'sS.,0ABÉéß\x1c\x85́漢 🎉ΣİſK", k=40)) for _ in range(5_000)]
    ids, bounds = prefix_encoding.PrefixEncoder(word_tokenizer).encode(pa.array(texts))
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [ids[bounds[i] : bounds[i + 1]].tolist() for i in range(len(texts))] == [e.ids for e in expected]


def test_other_tokenizers_are_refused(tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        prefix_encoding.PrefixEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def all_runs(words: list, exponent: int, min_words: int) -> list[tuple[int, int, int]]:
    """Every maximal run by comparing words a period apart, for each period."""
    found, n = [], len(words)
    for q in range(1, n // exponent + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smaller = any(all(x == y for x, y in zip(part, part[d:], strict=False)) for d in range(1, q))
            if len(part) >= max(min_words, exponent * q) and not smaller:
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("exponent", "min_words"), [(4, 6), (2, 2), (3, 7)])
def test_runs_equal_a_search_of_every_period(exponent, min_words):
    chosen, texts = random.Random(exponent), [[], [0]]
    for _ in range(1_500):
        words = chosen.choices(range(chosen.choice([1, 2, 3, 5])), k=chosen.randint(0, 50))
        texts.append(words + words[: chosen.randint(0, 7)] * chosen.randint(0, 6))
    bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
    runs = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), bounds, exponent, min_words)
    expected = [(bounds[i] + s, n, q) for i, t in enumerate(texts) for s, n, q in all_runs(t, exponent, min_words)]
    assert [tuple(r) for r in runs] == expected


def test_repeats_collapse_to_one_period(spark):
    texts = [None, "", " \n", "a b c", "ho ho ho ho ho\tho", "x one two one two\none two one two one y", "p q r s " * 4 + "p"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [found[i]["collapsed"] for i in range(7)] == ["", "", "", "a b c", "ho", "x one two y", "p q r s"]
    assert [[tuple(r) for r in found[i]["runs"]] for i in range(3, 7)] == [[], [(0, 6, 1)], [(1, 9, 2)], [(0, 17, 4)]]
    summary = {r["doc_id"]: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).collect()}
    assert (summary[6]["length"], summary[6]["exponent_milli"], summary[0]["start"]) == (17, 4250, None)


def test_runs_of_odd_and_empty_tables(odd_docs, odd_texts, no_docs):
    assert periodic_runs.periodic_runs(odd_docs).count() == len(odd_texts)
    assert periodic_runs.periodic_runs(no_docs).collect() == []


def strongest_phrases(rows, min_count: int, max_words: int, top: int) -> set[tuple]:
    """Counts every phrase of every length by itself."""
    counts, totals = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(
                tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, max_words + 1) if i + k <= len(words)
            )
    found = set()
    for lang, n in totals.items():
        f = counts[lang]
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i:j]
            for p, a in phrases.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= f[p[i:j]]
        }
        ranked = []
        for p in phrases.keys() - covered:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


@pytest.mark.parametrize(("min_count", "max_words", "top"), [(20, 5, 40), (3, 3, 2000)])
def test_collocations_equal_plain_counting(spark, data_root, min_count, max_words, top):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("lang", "text")
    odd = [(None, "New York. new york, NEW York!"), (None, None), ("en", ""), ("und", "new york\nnew\tyork"), ("en", "a a a a a a")]
    docs = docs.union(spark.createDataFrame(odd, "lang string, text string"))
    found = collocations.collocations(docs, min_count=min_count, max_words=max_words, top=top).collect()
    assert {tuple(r) for r in found} == strongest_phrases(docs.collect(), min_count, max_words, top)
    assert len(found) == len({(r["lang"], r["rank"]) for r in found}) > 40


def test_collocations_of_odd_and_empty_tables(odd_docs, no_docs):
    assert collocations.collocations(odd_docs, min_count=2, top=5).count() <= 5
    assert collocations.collocations(no_docs).collect() == []
