"""Token counts of a SentencePiece BPE model by rank-synchronous merging in numpy arrays.

Texts are cut where no piece of the model can reach across. The distinct parts of a batch lie
side by side in one array of symbols; in each round every part merges its lowest-rank pair at
the same time, until none is left. The surviving symbols are the tokens. Parts seen before
are looked up, so common words cost one dictionary access.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskflow.llm.common import map_texts
from deskflow.llm.hashing import HashIndex

SPACE = "▁"
NO_RANK = np.iinfo(np.int64).max
# Known parts are forgotten beyond this number, which bounds a worker's memory.
MAX_KNOWN = 1_000_000


class PairTable:
    """Which symbol two adjacent symbols merge into, and with which rank."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]) -> None:
        self.index = HashIndex(np.array([a << 32 | b for a, b in pairs], np.uint64))
        # The last entry answers for pairs that don't merge.
        self.merged = np.array([m for m, _ in pairs.values()] + [0], np.int64)
        self.ranks = np.array([r for _, r in pairs.values()] + [NO_RANK], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks (NO_RANK where nothing merges) and merged symbols of many pairs."""
        places = self.index.find((left.astype(np.int64) << 32 | right.astype(np.int64)).view(np.uint64))
        return self.ranks[places], self.merged[places]


class KnownParts(dict):
    """Token counts by part; a part not known yet counts 0 and is noted down."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        return 0


class TokenCounter:
    """Counts tokens as the sentencepiece library does for a BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" A  b\nﬁ ") != f"{SPACE}{SPACE}A{SPACE}{SPACE}b\nﬁ{SPACE}":
            raise ValueError("only models that leave texts as they are, with a leading space, are supported")
        special = (model.is_byte, model.is_control, model.is_unknown)
        ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        pieces = {model.id_to_piece(i): i for i in ids}
        ranks = {i: -model.get_score(i) for i in ids}
        # Pieces of equal score share a rank: the leftmost pair goes first.
        order = {score: n for n, score in enumerate(sorted(set(ranks.values())))}
        symbols = dict(pieces)
        for char in sorted({c for piece in pieces for c in piece}):
            symbols.setdefault(char, len(symbols) + model.get_piece_size())
        pairs = {
            (symbols[piece[:cut]], symbols[piece[cut:]]): (number, order[ranks[number]])
            for piece, number in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        }
        self.pairs = PairTable(pairs)
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.cost_of = np.ones(len(symbols) + model.get_piece_size() + 1, np.int64)
        for char, number in symbols.items():
            if len(char) == 1:
                self.symbol_of[ord(char)] = number
                if char not in pieces:
                    self.cost_of[number] = len(char.encode())
        # Characters found in no longer piece stand alone; cutting at line ends keeps parts short.
        longer = {c for piece in pieces if len(piece) > 1 for c in piece}
        alone = "".join(c for c in "\n\t" if c not in longer)
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that reach across words are not supported")
        self.parts = re.compile(f" +[^ {alone}]*|[^ {alone}]+" + (f"|[{alone}]" if alone else "")).findall
        self.known = KnownParts()

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        known = self.known.__getitem__
        new, ends, counts = self.known.new, [], []
        for text in texts:
            counts.append(sum(map(known, self.parts(f" {text.replace(SPACE, ' ')}"))) if text else 0)
            ends.append(len(new))
        if new:
            distinct = list(set(new))
            self.known.update(zip(distinct, self.merge(distinct).tolist(), strict=True))
            start = 0
            for i, end in enumerate(ends):
                counts[i] += sum(map(known, new[start:end]))
                start = end
            new.clear()
        return counts

    def merge(self, parts: list[str]) -> np.ndarray:
        """Token counts of non-empty parts, by merging all of them in step."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        chars = np.frombuffer("".join(parts).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol_of[chars].astype(np.int64)
        owner = np.repeat(np.arange(len(parts)), lengths)
        counts = np.zeros(len(parts), np.int64)
        # Characters the model has no piece for become one token for each UTF-8 byte.
        unknown = symbols < 0
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        np.add.at(counts, owner[unknown], width[unknown] - 1)

        ranks, merged = self._ranks(symbols, owner)
        while symbols.size:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.r_[starts, symbols.size])
            going = np.repeat(lowest < NO_RANK, sizes)
            if not going.all():
                done = ~going
                np.add.at(counts, owner[done], np.where(symbols[done] < 0, 1, self.cost_of[symbols[done]]))
                symbols, owner, ranks, merged = symbols[going], owner[going], ranks[going], merged[going]
                sizes, lowest = sizes[lowest < NO_RANK], lowest[lowest < NO_RANK]
                if not symbols.size:
                    break
            at = self._merges(symbols, owner, ranks, merged, np.repeat(lowest, sizes))
            symbols[at] = merged[at]
            keep = np.ones(symbols.size, bool)
            keep[at + 1] = False
            places = np.cumsum(keep) - 1
            symbols, owner, ranks, merged = symbols[keep], owner[keep], ranks[keep], merged[keep]
            fresh = np.unique(np.r_[places[at], np.maximum(places[at] - 1, 0)])
            ranks[fresh], merged[fresh] = self._ranks(symbols, owner, fresh)
        return counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> tuple:
        """Rank and result of merging each symbol (or those at ``at``) with the next one."""
        at = np.arange(symbols.size) if at is None else at
        after = np.minimum(at + 1, symbols.size - 1)
        ranks, merged = self.pairs.find(np.maximum(symbols[at], 0), np.maximum(symbols[after], 0))
        apart = (after == at) | (owner[at] != owner[after]) | (symbols[at] < 0) | (symbols[after] < 0)
        return np.where(apart, NO_RANK, ranks), merged

    def _merges(self, symbols, owner, ranks, merged, lowest) -> np.ndarray:
        """Where to merge in this round: every lowest-rank pair whose turn is certain.

        Pairs of one rank merge from left to right. If merging one of them makes a pair that
        ranks at least as low, that pair comes before the rest, which then wait for later rounds.
        """
        at = np.flatnonzero(ranks == lowest)
        if at.size == np.count_nonzero(np.r_[True, owner[at][1:] != owner[at][:-1]]):
            return at
        # Of overlapping pairs (a a a), every other one merges.
        run = np.r_[True, (at[1:] != at[:-1] + 1)]
        first = np.maximum.accumulate(np.where(run, np.arange(at.size), 0))
        at = at[(np.arange(at.size) - first) % 2 == 0]
        own, result = owner[at], merged[at].astype(np.int64)
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, symbols.size - 1)
        left = symbols[before]
        joined = np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(joined, np.r_[0, result[:-1]], left)
        rank_left = self.pairs.find(np.maximum(left, 0), result)[0]
        rank_left[(left < 0) | (owner[before] != own) | (at == 0)] = NO_RANK
        rank_right = self.pairs.find(result, np.maximum(symbols[after], 0))[0]
        rank_right[(symbols[after] < 0) | (owner[after] != own) | (at + 2 >= symbols.size)] = NO_RANK
        sooner = np.minimum(rank_left, rank_right) <= lowest[at]
        # Earlier ones of the same part that bring such a pair forward.
        heads = np.r_[True, own[1:] != own[:-1]]
        total = np.cumsum(sooner) - sooner
        return at[total == np.maximum.accumulate(np.where(heads, total, 0))]


@lru_cache(maxsize=2)
def token_counter(model_file: str) -> TokenCounter:
    """The counter of a model file, kept with its known parts for a worker's later tasks."""
    return TokenCounter(model_file)


def token_counts(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, without begin or end tokens.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). A
    null text counts as empty: no bytes, no tokens. Null and repeated ids are passed on as
    they are; other columns are ignored. The model file must be readable on every machine.
    """

    def prepare():
        counter = token_counter(model_file)

        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            texts = [t or "" for t in texts]
            counts = np.array(counter.count(texts), np.int64)
            return {
                "doc_id": ids,
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(counts),
                "over_limit": pa.array(counts > limit),
            }

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean", prepare)
