"""Language, benchmark passages, archives and main text against plain versions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

import corpus_pipeline
from deskflow.llm import decontamination, language_id, main_text, queries, warc


def expected_hits(text: str | None, items: list[tuple], window: int = 10) -> tuple:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words, hit, found = pattern.findall((text or "").translate(fold)), set(), set()
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[word].append(i)
    for item, content in items:
        parts = pattern.findall((content or "").translate(fold))
        length = min(window, len(parts))
        for start in range(len(parts) - length + 1 if parts else 0):
            for at in places[parts[start]]:
                if words[at : at + length] == parts[start : start + length]:
                    hit.update(range(at, at + length))
                    found.add(item)
    items_text = ",".join(sorted(str(i) for i in found if i is not None))
    return len(words), len(hit), len(found - {None}), hashlib.sha256(items_text.encode()).hexdigest(), bool(hit)


def test_contamination_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r[0]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()}
    assert found == {i: expected_hits(t, items) for i, t in texts.items()}
    assert sum(r[-1] for r in found.values()) > 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_short_null_and_overlapping_items(spark, monkeypatch, block_bytes):
    """Also with a benchmark searched for in several passes. Texts are made up; ids are null or repeat."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    line = "a b c d e f g h i j k l m n"
    items = [
        (1, line), (2, "x Y"), (3, None), (4, "..."), (None, "lone"), (5, "x y"), (5, "z"), (6, "c d e f g h i j k l m n o"),
        (7, "o o o o o o o o o o o o o o o"),
    ]
    texts = [
        None, "", "!?", line.upper(), f"q {line} x-y z {line}", "x x y lone", "a b c d e f g h i", "y x", "x", "y", f"{line} {'o ' * 40}",
        line.upper(), "x x y lone",
    ]
    ids = [i if i < 9 else None if i < 11 else 3 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "7") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [
        (r["doc_id"], r["n_words"], sum(b - a for a, b in r["spans"]), len(r["items"]), bool(r["spans"]))
        for r in decontamination.benchmark_hits(docs, bench).collect()
    ]
    expected = [expected_hits(t, items) for t in texts]
    assert sorted(found, key=str) == sorted([(i, n, hit, k, bad) for i, (n, hit, k, _, bad) in zip(ids, expected, strict=True)], key=str)
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    kept = [(i, t) for i, t, e in zip(ids, texts, expected, strict=True) if not e[-1]]
    assert sorted([(r["doc_id"], r["text"]) for r in clean.collect()], key=str) == sorted(kept, key=str)


def test_an_index_takes_few_times_its_text():
    import pickle
    import random

    chosen = random.Random(2)
    texts = [" ".join(f"w{chosen.randrange(50_000)}" for _ in range(400)) for _ in range(1_000)]
    index = decontamination.BenchmarkIndex([str(i) for i in range(1_000)], texts, 10)
    assert len(pickle.dumps(index)) < 8 * sum(map(len, texts))


def test_short_items_drop_no_documents(spark, tmp_path):
    """Made-up items of 2, 7, 8 and 11 words."""
    items = ["of the", "a b c d e f g", "h i j k l m n o", "p q r s t u v w x y z"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the end of the day", items[1], f"so {items[2]}", items[2][2:], items[3][2:], items[3][4:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.decontaminated(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 3, 5}


def test_empty_benchmark_and_documents(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert not any(r["spans"] for r in decontamination.benchmark_hits(odd_docs, bench).collect())
    assert decontamination.without_benchmark(odd_docs, bench).count() == odd_docs.count()
    assert decontamination.benchmark_hits(no_docs, bench).collect() == []


def test_languages_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held_out = [r for r in rows if r["held_out"]]
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held_out) > 0.985 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_languages_of_odd_rows(odd_docs, odd_texts, no_docs):
    known = {"en": b"the station of the water and the end of it all " * 3, "de": "überall das wasser und der bahnhof ".encode() * 3}
    found = {r["doc_id"]: r for r in language_id.identify_language(odd_docs, known).collect()}
    for i, text in enumerate(odd_texts):
        row = found[None if i == 7 else i]
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert row["accepted"] <= (row["lang_pred"] != "und")
    assert language_id.identify_language(no_docs, {}).collect() == []
    assert language_id.learn_dictionaries(odd_docs) == {}
    kept = language_id.with_known_language(odd_docs, known)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["accepted"]}


def test_unclear_languages_are_rejected(spark, data_root):
    """Held-out texts are accepted, unless the dictionary of their language is missing."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text", "lang")
    fold = language_id.held_out("doc_id")
    known = language_id.learn_dictionaries(docs.filter(~fold))
    held_out = docs.filter(fold).filter("text rlike '[a-zA-Z]'")

    def accepted(texts, dictionaries):
        rows = language_id.identify_language(texts, dictionaries).collect()
        return sum(r["accepted"] for r in rows) / len(rows)

    assert accepted(held_out, known) > 0.985
    for missing in ("de", "en"):
        others = {lang: content for lang, content in known.items() if lang != missing}
        assert accepted(held_out.filter(F.col("lang") == missing), others) < 0.12


def test_copies_take_no_places_in_a_dictionary(spark):
    """Made-up texts of 40 bytes; the one with the lowest hash is there 300 times."""
    names = [f"text {i}".ljust(39) + "." for i in range(50)]
    ordered = [r["text"] for r in spark.createDataFrame([(n,) for n in names], "text string").orderBy(F.xxhash64("text")).collect()]
    rows = [("en", n) for n in names] + [("en", ordered[0])] * 300 + [("en", "long " * 30), ("en", None), ("en", ""), (None, "x")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert language_id.learn_dictionaries(docs, max_bytes=1000) == {"en": "\n".join(ordered[:25]).encode()}


def test_signs_that_are_no_letters_have_no_language():
    classify = language_id.CompressionClassifier({"en": b"the station of the water " * 9}).classify
    assert {classify(t)[0] for t in ("½", "² ³", "Ⅷ", "12 ①", "_", "٣", None)} == {"und"}
    assert {classify(t)[0] for t in ("½ a", "é", "字", "Ⅷ.b")} == {"en"}


def test_the_language_is_the_one_with_the_shortest_code(spark, data_root):
    """Every text compressed anew with every dictionary, by the library's plain interface."""
    import zstandard

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    known = language_id.learn_dictionaries(docs, max_bytes=20_000)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, known).collect()}
    for row in docs.collect():
        data, sizes = (row["text"] or "").lower().encode(), {}
        for lang, content in known.items():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            coder = zstandard.ZstdCompressor(level=language_id.LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
            size = language_id.PIECE_BYTES
            sizes[lang] = sum(len(coder.compress(data[i : i + size])) for i in range(0, len(data), size))
        if any(c.isalpha() for c in row["text"] or ""):
            assert sizes[found[row["doc_id"]]] <= min(sizes.values()) + 2 * len(data) // language_id.PIECE_BYTES


def test_archives_hold_all_pages(spark):
    """Made-up pages with copies, nulls and payloads that look like record headers."""
    htmls = ["<p>é</p>", "<p>é</p>", None, "", "x" * 300_000, "\r\n\r\nWARC/1.1\r\n\r\n", "<p>é</p>", "other"]
    ids = [5, -3, 8, 9, 10, 1 << 62, 6, -(1 << 63)]
    rows = [(i, None if i == 9 else f"http://h/{i} a", h, "x") for i, h in zip(ids, htmls, strict=True)]
    pages = spark.createDataFrame([*rows, (None, "u", "lost", "x")], "page_id long, url string, html string, path string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.normalise_archives(warc.write_archives(pages))).collect()}
    lost = found.pop(None)
    assert (lost["record_type"], lost["payload"], lost["refers_to"]) == ("response", b"lost", None)
    assert set(found) == set(ids)
    for i, html in zip(ids, htmls, strict=True):
        data = (html or "").encode()
        first = min(j for j, h in zip(ids, htmls, strict=True) if (h or "") == (html or ""))
        row = found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == first else ("revisit", first))
        assert row["payload"] == (data if i == first else None)
    unshared = warc.read_archives(warc.normalise_archives(warc.write_archives(pages, min_revisit_bytes=100)))
    assert {r["record_type"] for r in unshared.collect()} == {"response"}


def test_archives_of_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(pages))).collect() == []


def test_each_record_is_a_gzip_member(spark, data_root):
    import gzip
    import json

    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    path = warc.normalise_archives(warc.write_archives(pages)).first()["path"]
    store, inner = fs.FileSystem.from_uri(path)
    archive = store.open_input_file(inner).read()
    entries = [json.loads(line) for line in store.open_input_file(f"{inner}.index").read().splitlines()]
    assert gzip.decompress(archive).count(b"WARC-Record-ID") == len(entries)
    for entry in entries:
        record = gzip.decompress(archive[entry["offset"] : entry["offset"] + entry["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and entry["id"].encode() in record


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1>
<a href=/>Home</a></header><div class="cookie-notice">We use cookies to make this site better for all of you.</div>
<nav><ul><li><a href=a>News</a><li><a href=b>Sport</a></ul></nav>
<article><header><h1>The  title</h1></header><p>First &amp; foremost, a <b>bold<br>word</b> and <a href=x>a link</a>.</p><p>Ok.
<p>Open paragraph<!-- <p>gone</p> --> ends.<script>var a = "<p>no</p>";</script><ul><li>one<li>two</ul>
<div class="ad-banner">Buy now, it is the best offer that you will ever see.</div>
<form><label>Email</label><button>Send</button></form><p>Last one.</p></article>
<aside><p>Some sidebar text that is long enough to look like content.</p></aside>
<section id="comments"><p>Great post! I have read it all and like it very much.</p></section><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_made_up_page():
    lines = ["The title", "First & foremost, a bold word and a link.", "Ok.", "Open paragraph ends.", "one", "two", "Last one."]
    assert main_text.main_text(PAGE) == "\n".join(lines)


@pytest.mark.parametrize("tag", ["svg", "object", "select", "noscript", "template", "iframe", "textarea"])
def test_silent_elements_without_an_end_lose_no_text(tag):
    """A made-up article; later elements of the kind, also nested ones, are still left out."""
    text = "A paragraph with quite a number of words in it, as articles have."
    assert main_text.main_text(f"<article><p>{text}</p><{tag} class=x><p>{text}</p></article>") == f"{text}\n{text}"
    rest = f"<{tag}>gone</{tag}><p>{text}</p>"
    assert main_text.main_text(f"<article><p>{text}</p>{rest}</article>") == f"{text}\n{text}"
    if tag in main_text.NESTING:
        assert main_text.main_text(f"<article><{tag}><p>{text}</p>{rest}</article>") == f"{text}\n{text}"
        inner = f"<article><{tag}><{tag}>gone</{tag}>gone</{tag}><p>{text}</p></article>"
        assert main_text.main_text(inner) == text
    assert main_text.main_text(f"<p>{text}</p><script><p>{text}</p>") == text


def test_formulas_belong_to_their_paragraph():
    formula = '<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding="t">x=2</annotation></semantics></math>'
    page = f"<article><p>In this equation {formula} holds for all of the values.</p></article>"
    assert main_text.main_text(page) == "In this equation x=2 holds for all of the values."


@pytest.mark.parametrize(
    "wrapper",
    ['body class="single has-sidebar"', 'div id="content" class="with-widget"', 'div class="comments-open"', 'form id="page"', 'div class="widget"'],
)
def test_names_of_wrappers_drop_no_article(wrapper):
    """A made-up page inside an element that is named after its sidebar, comments or widgets."""
    text = "A paragraph with quite a number of words in it, as articles have."
    rest = "".join(f'<div class="{c}"><p>{text}</p></div>' for c in ("sidebar", "cookie-notice", "sidebar-left", "post comments", "siteFooter"))
    page = f"<{wrapper}><article><p>{text}</p></article>{rest}<aside><article><p>{text}</p></article></aside></{wrapper.split()[0]}>"
    assert main_text.main_text(page) == text


def test_short_blocks_follow_their_neighbours():
    text = "A paragraph with quite a number of words in it, as articles have."
    assert main_text.main_text(f"<div><p>{text}</p><p>Hm</p><p>{text}</p></div>") == f"{text}\nHm\n{text}"
    assert main_text.main_text("<div><p>Hm</p></div>") == ""


def test_minimum_cut_is_the_cheapest_labelling():
    import itertools
    import random

    chosen = random.Random(4)
    for _ in range(200):
        n = chosen.randint(1, 8)
        ends = [(chosen.randint(0, 20), chosen.randint(0, 20)) for _ in range(n)]
        ties = [(*chosen.sample(range(n), 2), chosen.randint(0, 9)) for _ in range(2 * n)] if n > 1 else []

        def cost(kept, ends=ends, ties=ties):
            return sum(b if k else a for (a, b), k in zip(ends, kept, strict=True)) + sum(c for a, b, c in ties if kept[a] != kept[b])

        best = min(map(cost, itertools.product((True, False), repeat=n)))
        assert cost(main_text.minimum_cut(ends, ties)) == best


def test_pages_of_the_sample(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    htmls = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = queries.page_main_text(spark, folder).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(htmls)
    for row in rows:
        article = re.search(r"<article>(.*?)(?:</article>|$)", htmls[row["page_id"]] or "<article>", re.DOTALL)[1]
        plain = re.sub(r"<[^>]*>", " ", article)
        assert row["text"].split() == main_text.unescape(plain).split()
        assert row["n_chars"] == len(row["text"])


def test_odd_pages(spark):
    htmls = [None, "", "<", "</", "<p", "<!-- open", "<script>never closed", "a < b", "&amp;&#x41;", "<a '" * 3000, "<div>" * 5000 + "x"]
    pages = spark.createDataFrame([(None, None, h, 1) for h in htmls], "page_id long, url string, html string, text int")
    rows = main_text.extract_main_text(pages).collect()
    assert len(rows) == len(htmls)
    assert all(r["text"] is not None for r in rows)
    assert main_text.extract_main_text(pages.limit(0)).collect() == []
