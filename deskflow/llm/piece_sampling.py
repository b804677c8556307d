"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

All ways to write a word as pieces form a lattice. A forward pass sums the weight of all paths
to each character; a backward pass then draws one path in proportion to its weight. Random
numbers come from the row's key and the place in the text, so a row always gets the same
segmentation, on any machine and in any order. Decoding the pieces gives back the exact text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from deskflow.llm.common import map_texts
from deskflow.llm.hashing import HashIndex, RangeHash, mix

SPACE = 0x2581
# Stands for the space symbol where a text itself contains it; no piece matches.
LITERAL_SPACE = 0x110000
NEWLINE = 10
UNKNOWN_WEIGHT = 1e-9


class PieceSampler:
    """Pieces of a BPE model carry ranks, not likelihoods: rank r weighs 1 / (r + 1) ** sharpness."""

    def __init__(self, model_file: str, sharpness: float = 1.0) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        self.bytes_of: list[bytes] = [b""] * size
        numbers = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                numbers.append(i)
                self.bytes_of[i] = piece.replace(chr(SPACE), " ").encode()
        if len(numbers) + 256 > size:
            raise ValueError("the model must have byte pieces")
        texts = [model.id_to_piece(i) for i in numbers]
        if any(chr(SPACE) in t.lstrip(chr(SPACE)) or "\n" in t and len(t) > 1 for t in texts):
            raise ValueError("pieces that reach across words or lines are not supported")
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        hashes = RangeHash(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)).of(ends - lengths, ends)
        self.index = HashIndex(hashes ^ lengths.astype(np.uint64))
        self.longest = int(lengths.max())
        # The last entries answer for characters without a piece.
        self.piece_ids = np.array([*numbers, -1], np.int32)
        self.weights = np.array([*((i + 1.0) ** -sharpness for i in range(len(numbers))), 0.0], np.float32)

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """A segmentation of each text, drawn with the randomness of its key."""
        flat = "".join(f" {t}" if t else "" for t in texts)
        if not flat:
            return [np.zeros(0, np.int32) for _ in texts]
        chars = np.frombuffer(flat.encode("utf-32-le"), np.uint32)
        codes = np.where(chars == SPACE, LITERAL_SPACE, np.where(chars == 32, SPACE, chars)).astype(np.uint32)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts])
        begins = np.cumsum(sizes) - sizes

        # Words: a run of spaces and what follows; a line end stands alone.
        space, line = codes == SPACE, codes == NEWLINE
        first = np.r_[True, (space[1:] & ~space[:-1]) | line[1:] | line[:-1]]
        first[begins[sizes > 0]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.r_[starts, codes.size])
        hashes = RangeHash(codes)
        _, example, word = np.unique(
            mix(hashes.of(starts, starts + lengths)) ^ lengths.astype(np.uint64), return_index=True, return_inverse=True
        )
        order = np.argsort(-lengths[example], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(order.size)
        chances, found, offsets = self._filter(codes, starts[example][order], lengths[example][order])

        # A character's random number depends on the key and its place in its own text.
        places = np.arange(codes.size) - np.repeat(begins, sizes)
        seeds = np.repeat(np.array(keys, np.uint64), sizes) + places.astype(np.uint64)
        out = np.full(codes.size, -2, np.int32)
        word, at, begin = rank[word], lengths - 1, starts
        while word.size:
            draws = (mix(mix(seeds[begin + at])) >> np.uint64(11)) * 2.0**-53
            entries = offsets[at] + word
            # Cumulated chances end at 1, above any draw.
            steps = np.argmax(chances[entries] > draws[:, None], axis=1)
            out[begin + at] = self.piece_ids[found[entries, steps]]
            at = at - steps - 1
            going = at >= 0
            word, at, begin = word[going], at[going], begin[going]

        # A character without a piece is spelled out in the pieces of its UTF-8 bytes.
        counts = (out != -2).astype(np.int64)
        bare = np.flatnonzero(out == -1)
        counts[bare] += sum((chars[bare] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
        ids = np.repeat(out, counts)
        spelled = chars[bare].tobytes().decode("utf-32-le").encode()
        ids[ids == -1] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        ends = np.r_[0, np.cumsum(counts)][begins + sizes]
        return np.split(ids, ends[:-1])

    def _filter(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """The forward pass over distinct words, longest first.

        Entry ``offsets[t] + w`` stands for character t of word w. It holds the cumulated
        chances that the piece ending there has 1, 2, ... characters, and the numbers of those pieces.
        """
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        offsets = np.cumsum(alive) - alive
        total = int(alive.sum())
        place = np.repeat(np.arange(alive.size), alive)

        # Look pieces up with the words end to end: those of n characters or more come first.
        stops = np.cumsum(lengths)
        begins = stops - lengths
        within = np.arange(total) - np.repeat(begins, lengths)
        words = RangeHash(codes[np.repeat(starts, lengths) + within])
        found = np.full((total, self.longest), -1, np.int32)
        for n in range(1, min(self.longest, alive.size) + 1):
            stop = stops[alive[n - 1] - 1]
            pieces = self.index.find(words.windows(n, stop) ^ np.uint64(n))
            found[n - 1 : stop, n - 1] = np.where(within[n - 1 : stop] >= n - 1, pieces, -1)
        found = found[begins[np.arange(total) - offsets[place]] + place]
        chances = self.weights[found]
        alone = chances[:, 0] == 0
        chances[alone, 0] = UNKNOWN_WEIGHT

        # Weights of the paths to the last characters, relative to the newest.
        recent = np.zeros((lengths.size, self.longest))
        recent[:, 0] = 1
        for offset, n in zip(offsets.tolist(), alive.tolist(), strict=True):
            recent = recent[:n]
            part = recent * chances[offset : offset + n]
            reached = part.sum(1, keepdims=True)
            chances[offset : offset + n] = np.cumsum(part / reached, axis=1)
            recent[:, 1:] = recent[:, :-1] / reached
            recent[:, 0] = 1
        return chances, found, offsets

    def decode(self, ids: list[int]) -> str:
        """The text that any segmentation of it decodes to."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def piece_sampler(model_file: str, sharpness: float) -> PieceSampler:
    return PieceSampler(model_file, sharpness)


def sample_pieces(
    docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One sampled segmentation of every whole text, seeded by the row's id.

    Returns doc_id, n_pieces, piece_ids, and lossless: whether decoding gives back the text. A
    higher ``sharpness`` favours frequent and longer pieces more. A null or empty text has no
    pieces. Rows with equal ids and texts get equal pieces, rows without an id share one seed;
    other columns are ignored.
    """

    def prepare():
        sampler = piece_sampler(model_file, sharpness)

        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            texts = [t or "" for t in texts]
            found = sampler.encode(texts, [xxhash.xxh64_intdigest(str(i), seed) for i in ids.to_pylist()])
            lengths = np.array([f.size for f in found], np.int32)
            offsets = np.r_[np.int32(0), np.cumsum(lengths, dtype=np.int32)]
            return {
                "doc_id": ids,
                "n_pieces": pa.array(lengths, pa.int64()),
                "piece_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found), pa.int32())),
                "lossless": pa.array([sampler.decode(f.tolist()) == t for f, t in zip(found, texts, strict=True)]),
            }

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_pieces long, piece_ids array<int>, lossless boolean"
    return map_texts(docs, id_col, text_col, schema, prepare)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", pieces_col: str = "piece_ids") -> DataFrame:
    """The texts (doc_id, text) that rows of piece ids stand for; null pieces give null."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def run(batches):
        decode = piece_sampler(model_file, 1.0).decode
        for batch in batches:
            texts = [None if ids is None else decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(id_col, pieces_col).mapInArrow(run, f"doc_id {kind}, text string")
