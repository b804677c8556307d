"""Token ids of a corpus in length-delimited binary record files with an offset index.

A record is framed as: data length (8 bytes), masked checksum of the length (4), the data, and
masked checksum of the data (4), all little-endian. The data hold one document: a flag and its
id, then its token ids, 2 bytes each if the vocabulary allows, else 4. Beside each file lies an
index of 8-byte record offsets, ending with the file's length, so that readers can fetch
records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.common import new_folder, stored, text_slices

HEAD = struct.Struct("<QI")
CHECK = struct.Struct("<I")
OWNER = struct.Struct("<?q")
MAX_KNOWN = 1_000_000
# A space between two other characters always starts a token, so texts may be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
# So many new words are encoded by one call.
JOINED = 1_000
# Text split at once: the more, the fewer words are looked up again.
SPLIT_BYTES = 8 << 20


def masked(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that checksums of checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + CHECK.pack(masked(length)) + data + CHECK.pack(masked(data))


def unframe(record: bytes) -> bytes:
    """The data of one framed record; raises ValueError if it was damaged."""
    length, check = HEAD.unpack_from(record)
    if check != masked(record[:8]) or len(record) != length + 16:
        raise ValueError("damaged record length")
    data = record[12:-4]
    if CHECK.unpack(record[-4:])[0] != masked(data):
        raise ValueError("damaged record data")
    return data


def pack_document(doc_id: int | None, ids: bytes) -> bytes:
    """A framed record of one document."""
    return frame(OWNER.pack(doc_id is not None, doc_id or 0) + ids)


class CachedEncoder:
    """Ids of whole texts from the tokenizers library, which sees each distinct word once."""

    def __init__(self, tokenizer_file: str) -> None:
        # A task has one core; the library's own threads would only take it from other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        probe = "One, two  three\n four's ♞ 12"
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if self._ids(CUT.sub("\0 ", probe).split("\0")) != [self.dtype.type(i) for i in whole]:
            raise ValueError("only tokenizers that start a token at each single space are supported")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # Whether a token starts with a space, which byte-level vocabularies write as "Ġ".
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        # Packed ids of parts that follow a space.
        self.known: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[int]:
        return [i for e in self.tokenizer.encode_batch(parts, add_special_tokens=False) for i in e.ids]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as packed little-endian integers."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        split = pc.split_pattern(texts, " ")
        offsets = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        parts, codes = coded.dictionary, coded.indices.to_numpy()
        offsets = offsets - offsets[0]
        starts, stops = offsets[:-1], offsets[1:]
        packed = pa.array(self._following(parts.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(coded.indices)
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset :][: len(packed) + 1]
        data = packed.buffers()[2]
        firsts = self._packed(parts.take(coded.indices.take(pa.array(starts))).to_pylist())
        places = zip(ends[starts + 1].tolist(), ends[stops].tolist(), strict=True)
        found = [first + data[start:stop].to_pybytes() for first, (start, stop) in zip(firsts, places, strict=True)]
        wide = self._beside_wide_spaces(parts, codes, starts, stops)
        for i, ids in zip(wide, self._encode_wide(texts.take(pa.array(wide, pa.int64())).to_pylist()), strict=True):
            found[i] = ids
        return found

    @staticmethod
    def _beside_wide_spaces(parts: pa.Array, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[int]:
        """The texts in which a space lies next to other white space or at an end."""
        empty = pc.equal(pc.binary_length(parts), 0)
        leading = pc.or_(empty, pc.not_equal(pc.utf8_ltrim_whitespace(parts), parts)).to_numpy(zero_copy_only=False)
        trailing = pc.or_(empty, pc.not_equal(pc.utf8_rtrim_whitespace(parts), parts)).to_numpy(zero_copy_only=False)
        if not leading.any() and not trailing.any():
            return []
        after, before = leading[codes], trailing[codes]
        after[starts] = False
        before[stops - 1] = False
        return np.unique(np.searchsorted(stops, np.flatnonzero(after | before), side="right")).tolist()

    def _encode_wide(self, texts: list[str]) -> list[bytes]:
        """As ``encode``, cutting only at spaces between two other characters."""
        split = [CUT.split(text) for text in texts]
        following = iter(self._following([part for _, *rest in split for part in rest]))
        firsts = self._packed([first for first, *_ in split])
        return [first + b"".join(islice(following, len(rest))) for first, (_, *rest) in zip(firsts, split, strict=True)]

    def _following(self, parts: list[str]) -> list[bytes]:
        """Packed ids of parts that follow a space."""
        new = [part for part in parts if part not in self.known]
        plain = [part for part in new if part and " " not in part and part.strip() == part]
        for start in range(0, len(plain), JOINED):
            joined = plain[start : start + JOINED]
            self.known.update(zip(joined, self._packed_together(joined), strict=True))
        if len(plain) < len(new):
            other = [part for part in new if part not in self.known]
            self.known.update(zip(other, self._packed([f" {part}" for part in other]), strict=True))
        return list(map(self.known.__getitem__, parts))

    def _packed_together(self, words: list[str]) -> list[bytes]:
        """Packed ids of words that follow a space, from one call of the library for all of them."""
        (encoded,) = self.tokenizer.encode_batch_fast([f" {' '.join(words)}"], add_special_tokens=False)
        ids = np.array(encoded.ids, self.dtype)
        starts = np.flatnonzero(self.spaced[ids])
        # Each space starts a token of its own, unless an added token takes it in.
        if len(starts) != len(words) or starts[0] != 0:
            return self._packed([f" {word}" for word in words])
        data, cuts = ids.tobytes(), [*(starts * ids.itemsize).tolist(), ids.nbytes]
        return [data[start:stop] for start, stop in pairwise(cuts)]

    def _packed(self, parts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}{code}", *ids) for ids in (e.ids for e in encoded)]


@lru_cache(maxsize=2)
def cached_encoder(tokenizer_file: str) -> CachedEncoder:
    return CachedEncoder(tokenizer_file)


def write_token_records(
    docs: DataFrame, tokenizer_file: str, end_id: int, files: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every text's ids and ``end_id`` to record files in ascending order of document id.

    Returns the written files: file (their order), path, width (bytes of an id), n_records and
    n_tokens. Null texts count as empty; rows without an id come first; rows with equal ids
    lie next to each other. Other columns are ignored. A task that runs again writes under
    another name, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-records")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = cached_encoder(tokenizer_file)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{task.partitionId():06d}-{task.taskAttemptId()}.records"
        offsets, tokens = [0], 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for part in text_slices(batch, "text", SPLIT_BYTES):
                    ids = part.column("id").to_pylist()
                    for number, data in zip(ids, encoder.encode(part.column("text")), strict=True):
                        record = pack_document(number, data + end)
                        out.write(record)
                        offsets.append(offsets[-1] + len(record))
                        tokens += len(data) // encoder.dtype.itemsize + 1
        with store.open_output_stream(f"{path}.index", compression=None) as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "file": pa.array([task.partitionId()], pa.int32()),
                "path": [path.removeprefix(base)],
                "width": pa.array([encoder.dtype.itemsize], pa.int32()),
                "n_records": pa.array([len(offsets) - 1], pa.int64()),
                "n_tokens": pa.array([tokens], pa.int64()),
            }
        )

    schema = "file int, path string, width int, n_records long, n_tokens long"
    ordered = rows.repartitionByRange(files, "id").sortWithinPartitions("id")
    written = stored(ordered.mapInArrow(write, schema), "token-files")
    return written.withColumn("path", F.concat(F.lit(folder), "path"))


class RecordFile:
    """Random access to the records of one file through its index."""

    def __init__(self, path: str) -> None:
        store, inner = fs.FileSystem.from_uri(path)
        with store.open_input_stream(f"{inner}.index", compression=None) as index:
            self.offsets = np.frombuffer(index.read(), "<u8").tolist()
        self.file = store.open_input_file(inner)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def read(self, number: int) -> tuple[int | None, bytes]:
        """The document id and the packed token ids of a record."""
        start, stop = self.offsets[number : number + 2]
        data = unframe(self.file.read_at(stop - start, start))
        known, doc_id = OWNER.unpack_from(data)
        return (doc_id if known else None), data[OWNER.size :]


def read_token_records(files: DataFrame) -> DataFrame:
    """One row per record of the files that ``write_token_records`` returns.

    Returns doc_id, start (ids of all records before it), n_tokens and ids (packed
    little-endian 32-bit integers).
    """
    # One row per file: small enough for running totals in one task.
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records, start, rows, held = RecordFile(row["path"]), row["start"], [], 0
                for number in range(len(records)):
                    doc_id, data = records.read(number)
                    ids = np.frombuffer(data, f"<u{row['width']}").astype("<u4")
                    rows.append((doc_id, start, ids.size, ids.tobytes()))
                    start, held = start + ids.size, held + ids.nbytes
                    if held > 8 << 20:
                        yield as_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    spread = placed.select("path", "width", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
