"""Byte-pair encoding by dynamic programming over the prefixes of a word.

Every prefix of a word has one encoding, and that encoding is the one of a shorter prefix plus
one last token. So it is enough to store the last token of each prefix. An automaton that
follows suffix links reports all tokens ending at a character; the right one is the only one
that stays apart from the last token of the prefix before it. Following the stored tokens back
from the end of the word gives its ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import map_text_arrays, text_slices
from deskflow.llm.words import split_words

NEVER = 1 << 60
# Added to the last character of a word, whose symbol differs from the same character elsewhere.
WORD_END = 0x1000
# Known words are forgotten beyond this number, which bounds a worker's memory.
MAX_KNOWN = 600_000
KNOWN_PAIRS = 1 << 18


class PrefixEncoder:
    """Encodes as the tokenizers library does for a BPE model with word ends and no spaces."""

    def __init__(self, tokenizer_file: str) -> None:
        import ahocorasick
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(library.to_str())
        model, suffix = settings["model"], settings["model"]["end_of_word_suffix"]
        if not suffix or settings["decoder"] or not library.normalizer or not library.pre_tokenizer:
            raise ValueError("only BPE models with word ends, a normalizer and no decoder are supported")
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        if [word for word, _ in self.cut(self.normalize(" a\n b "))] != ["a", "b"]:
            raise ValueError("only models whose words hold no white space are supported")
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")").split

        vocabulary = model["vocab"]
        self.token_texts = [""] * (1 + max([*vocabulary.values(), *special.values()]))
        for text, number in (vocabulary | special).items():
            self.token_texts[number] = text
        # When each token is made by a merge, and from which two.
        self.made = [-1] * len(self.token_texts)
        self.halves: list[tuple[int, int]] = [(-1, -1)] * len(self.token_texts)
        self.ranks: dict[tuple[int, int], int] = {}
        self.compatible = lru_cache(KNOWN_PAIRS)(self.stay_apart)
        whole = {n for text, n in vocabulary.items() if len(text.removesuffix(suffix)) == 1}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, number = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self.made[number] >= 0 or rank <= max(self.made[pair[0]], self.made[pair[1]]):
                raise ValueError("only models with one merge for each token, in the order of making, are supported")
            self.ranks[pair] = rank
            self.made[number], self.halves[number] = rank, pair
            # A token whose text merges otherwise on its own never occurs.
            if whole.issuperset(pair) and self.stay_apart(*pair, before=rank):
                whole.add(number)
        self.matches = ahocorasick.Automaton()
        for text, number in vocabulary.items():
            if number in whole:
                ended = text.endswith(suffix)
                symbols = self.with_end(text.removesuffix(suffix)) if ended else text
                self.matches.add_word(symbols, (len(symbols), number))
        self.matches.make_automaton()
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    @staticmethod
    def with_end(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + WORD_END)

    def stay_apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge reaches across the border of two adjacent tokens.

        Goes back in time through the parts of both that touched at the border. A part could
        merge across it only until it merged into its own token; of equal pairs the left goes first.
        """
        left_until = right_until = before
        while True:
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_until and rank <= right_until and rank < NEVER:
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] >= self.made[right]:
                left_until, left = self.made[left], self.halves[left][1]
            else:
                right_until, right = self.made[right], self.halves[right][0]

    def encode_word(self, word: str) -> bytes:
        """The ids of one word, given in the model's own symbols."""
        last = [-1] * len(word)
        sizes = [0] * len(word)
        for end, (size, token) in self.matches.iter(self.with_end(word)):
            if last[end] < 0 and (end < size or self.compatible(last[end - size], token)):
                last[end], sizes[end] = token, size
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= sizes[end]
        return pack(f"<{len(ids)}I", *reversed(ids))

    def encode_part(self, part: str) -> bytes:
        """The ids of text without ASCII white space, special tokens included."""
        ids = b""
        for piece in self.split_special(part):
            if piece in self.special:
                ids += pack("<I", self.special[piece])
            elif piece:
                # Plain letters are one word; anything else is for the library to cut.
                plain = piece.isascii() and piece.isalpha()
                for word in [piece.lower()] if plain else [word for word, _ in self.cut(self.normalize(piece))]:
                    found = self.known_words.get(word)
                    if found is None:
                        found = self.known_words[word] = self.encode_word(word)
                    ids += found
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
            self.known_words.clear()
        words = split_words(texts)
        parts = words.values.dictionary_encode()
        found = []
        for part in parts.dictionary.to_pylist():
            ids = self.known.get(part)
            if ids is None:
                ids = self.known[part] = self.encode_part(part)
            found.append(ids)
        places = parts.indices.to_numpy()
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        flat = np.frombuffer(b"".join(found), "<u4")
        counts = sizes[places]
        ends = np.r_[0, np.cumsum(counts)]
        shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
        return flat[np.arange(ends[-1]) + np.repeat(shift, counts)], ends[words.bounds]


@lru_cache(maxsize=2)
def prefix_encoder(tokenizer_file: str) -> PrefixEncoder:
    """The encoder of a file, kept with its known words for a worker's later tasks."""
    return PrefixEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without added begin or end tokens.

    Returns doc_id, n_tokens and ids (little-endian unsigned 32-bit integers). Strings of
    special tokens inside a text become those tokens. A null or blank text has no tokens. Null
    and repeated ids are passed on as they are; other columns are ignored. The tokenizer file
    must be readable on every machine.
    """

    def prepare():
        encoder = prefix_encoder(tokenizer_file)

        def work(ids: pa.Array, texts: pa.Array) -> dict:
            tokens, bounds = encoder.encode(texts)
            data = pa.py_buffer(tokens.tobytes())
            offsets = pa.py_buffer((bounds * 4).astype(np.int32).tobytes())
            return {
                "doc_id": ids,
                "n_tokens": pa.array(np.diff(bounds)),
                "ids": pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, data]),
            }

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_text_arrays(docs, id_col, text_col, f"doc_id {kind}, n_tokens long, ids binary", prepare)


def with_decoded(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text its ids decode to: all tokens, special ones too, joined by spaces.

    Null ids decode to null. ``name`` must not be a column yet.
    """
    if name in encoded.columns:
        raise ValueError(f"there is a column {name} already")
    place = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(prefix_encoder(tokenizer_file).token_texts)
        for batch in batches:
            numbered = pa.RecordBatch.from_arrays(batch.columns, [str(i) for i in range(batch.num_columns)])
            for part in text_slices(numbered, str(place)):
                ids = part.column(place)
                sizes = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4
                tokens = np.frombuffer(b"".join(pc.drop_null(ids).to_pylist()), "<u4")
                bounds = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), texts.take(pa.array(tokens)))
                decoded = pc.if_else(pc.is_valid(ids), pc.binary_join(lists, " "), pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*batch.schema.names, name])

    schema = encoded.withColumn(name, F.lit(None).cast("string")).schema
    return encoded.mapInArrow(run, schema)
