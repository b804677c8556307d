"""Words of many texts at once, as flat Arrow and numpy arrays instead of Python strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    values: pa.Array  # every word
    bounds: np.ndarray  # text i owns the words bounds[i] to bounds[i + 1]
    breaks: np.ndarray  # how many break characters lie before each word


def byte_set(chars: bytes) -> np.ndarray:
    """Which of the 256 byte values belong to ``chars``."""
    member = np.zeros(256, bool)
    member[list(chars)] = True
    return member


def lower_ascii() -> np.ndarray:
    """The table that turns A to Z into a to z and leaves all other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, breaks: bytes = b"", lower: bool = False) -> Words:
    """Cut texts at ASCII ``separators`` and ``breaks``. Null texts have no words."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    chars = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    ends -= ends[0]
    inside = ~byte_set(separators + breaks)[chars]
    edges = ends[ends < chars.size]
    # A word starts after a separator or at the start of a text.
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    starting[edges] = inside[edges]
    starts = np.flatnonzero(starting)
    kept = np.flatnonzero(inside)
    word_ends = np.r_[np.searchsorted(kept, starts), kept.size].astype(np.int32)
    letters = chars[inside]
    if lower:
        letters = lower_ascii()[letters]
    values = pa.Array.from_buffers(
        pa.string(), starts.size, [None, pa.py_buffer(word_ends.tobytes()), pa.py_buffer(letters.tobytes())]
    )
    passed = np.cumsum(byte_set(breaks)[chars])[starts] if breaks else np.zeros(starts.size, np.int64)
    return Words(values, np.searchsorted(starts, ends), passed)
