"""Token counts, token records and sampled pieces against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from deskflow.llm import piece_sampling, queries, token_counts, token_records


@pytest.fixture(scope="module")
def piece_model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, odd_docs, odd_texts, piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    found = {r["doc_id"]: r for r in token_counts.token_counts(odd_docs, piece_model, limit=3).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        row = found[None if i == 7 else i]
        n = len(library.encode(text or ""))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), n, n > 3)


def test_repeated_characters_merge_from_the_left(piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    texts = [c * n for c in ("a", "ab", "aab", " ", "=", "-", "e ") for n in range(1, 70)]
    assert token_counts.TokenCounter(piece_model).count(texts) == [len(ids) for ids in library.encode(texts)]


def test_counts_of_an_empty_table(no_docs, piece_model):
    assert token_counts.token_counts(no_docs, piece_model).collect() == []


def test_records_hold_the_library_ids_in_order(spark, odd_docs, odd_texts, byte_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_tokenizer)
    files = token_records.write_token_records(odd_docs, byte_tokenizer, end_id=0, files=4)
    found = sorted(token_records.read_token_records(files).collect(), key=lambda r: r["start"])
    order = [7, *(i for i in range(len(odd_texts)) if i != 7)]
    start = 0
    for i, row in zip(order, found, strict=True):
        ids = [*library.encode(odd_texts[i] or "", add_special_tokens=False).ids, 0]
        assert row["doc_id"] == (None if i == 7 else i)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_records_of_an_empty_table(no_docs, byte_tokenizer):
    files = token_records.write_token_records(no_docs, byte_tokenizer, end_id=0)
    assert token_records.read_token_records(files).collect() == []


def test_records_are_read_in_any_order_and_damage_is_found(odd_docs, byte_tokenizer):
    path = token_records.write_token_records(odd_docs, byte_tokenizer, end_id=0, files=1).first()["path"]
    records = token_records.RecordFile(path)
    assert [records.read(n)[0] for n in (5, 0, 3)] == [4, None, 2]
    good = token_records.frame(b"some data")
    assert token_records.unframe(good) == b"some data"
    for place in (0, 9, 14, len(good) - 1):
        broken = bytearray(good)
        broken[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(broken))


def test_query_crc_is_of_32_bit_ids(spark, data_root, byte_tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(byte_tokenizer)
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r["doc_id"]: r for r in queries.document_token_records(spark, folder).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert tuple(found[doc_id])[1:] == expected
        start += len(ids)


def test_new_words_share_calls_of_the_library(byte_tokenizer, monkeypatch):
    encoder = token_records.CachedEncoder(byte_tokenizer)
    library, sent = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, parts, **options):
            sent.extend(parts)
            return library.encode_batch_fast(parts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counted())
    # Words and white space made up for the test, the last text with an added token among them.
    texts = [" ".join(f"w{i}.\nx{i}" for i in range(5_000)), "a  b \n c ", " a", "ends\n", "", "a <|endoftext|> b"]
    found = encoder.encode(pa.array(["before", *texts]).slice(1))
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert len(sent) < 50


def test_sampled_pieces_are_lossless_and_reproducible(odd_docs, odd_texts, piece_model):
    found = {r["doc_id"]: r for r in piece_sampling.sample_pieces(odd_docs, piece_model).collect()}
    again = {r["doc_id"]: r for r in piece_sampling.sample_pieces(odd_docs.repartition(5), piece_model).collect()}
    assert found == again
    assert all(r["lossless"] and r["n_pieces"] == len(r["piece_ids"]) for r in found.values())
    decoded = piece_sampling.decode_pieces(piece_sampling.sample_pieces(odd_docs, piece_model, seed=1), piece_model)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {
        None if i == 7 else i: t or "" for i, t in enumerate(odd_texts)
    }


def test_samples_follow_the_weights_of_all_segmentations(piece_model):
    sampler = piece_sampling.PieceSampler(piece_model)
    weights = {sampler.bytes_of[i].decode(): w for i, w in zip(sampler.piece_ids[:-1], sampler.weights, strict=False)}

    def paths(rest: str):
        if not rest:
            yield (), 1.0
        for cut in range(1, len(rest) + 1):
            if rest[:cut] in weights:
                for tail, weight in paths(rest[cut:]):
                    yield (rest[:cut], *tail), weight * weights[rest[:cut]]

    every = dict(paths(" then"))
    n = 20_000
    keys = np.random.default_rng(1).integers(0, 1 << 62, n).tolist()
    drawn = [tuple(sampler.bytes_of[i].decode() for i in ids) for ids in sampler.encode(["then"] * n, keys)]
    for path, weight in every.items():
        assert abs(drawn.count(path) / n - weight / sum(every.values())) < 0.015


def test_pieces_of_an_empty_table(no_docs, piece_model):
    assert piece_sampling.sample_pieces(no_docs, piece_model).collect() == []
