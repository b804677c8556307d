"""Web archives (WARC): writing, normalising and reading record files.

Many tools compress an archive as one gzip stream, in which no record can be reached without
inflating all before it. The normaliser inflates such a stream once, writes every record again
as a gzip member of its own, and puts an index of offsets beside the new file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.common import new_folder, stored, text_slices

GZIP = 16 + zlib.MAX_WBITS
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, n_records long"


def record_id(page_id: int | None) -> str:
    """A record's UUID: version 8, which holds the page id, or a random one for a page without an id."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=(bits >> 62) << 80 | 8 << 76 | 2 << 62 | bits & (1 << 62) - 1)}>"


def page_of(record: str) -> int | None:
    """The page id in a record's UUID, if it holds one."""
    found = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:"))
    if found.version != 8:
        return None
    value = found.int
    bits = (value >> 80) << 62 | value & (1 << 62) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a full HTTP response, or a revisit that has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_head(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.split(":", 1) for line in lines[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def records_in(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Cut an inflated archive into whole records, holding one record at a time."""
    held = bytearray()
    chunks = iter(chunks)

    def more() -> bool:
        chunk = next(chunks, None)
        if chunk is not None:
            held.extend(chunk)
        return chunk is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record's header")
                return
        total = end + 4 + int(parse_head(bytes(held[:end]))["content-length"]) + 4
        while len(held) < total:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield bytes(held[:total])
        del held[:total]


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file in bounded chunks, however many members it has."""
    inflate = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(GZIP)
    yield inflate.flush()


def write_archives(
    pages: DataFrame, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write one record per page to archives compressed as a single gzip stream each.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is a full response and the others are revisits that refer to it. A null page
    has an empty payload. A row without an id gets a record with a random one, whose page_id is
    null when it is read; it is always a response. Returns the files: path and n_records.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("text")
    )
    hashed = stored(rows.filter("id is not null").select("id", F.unhex(F.sha1("text")).alias("digest"), F.octet_length("text").alias("size")), "page-digests")
    groups = hashed.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("id").alias("n"))
    # Stored first, so that Spark knows its size when it plans the join with the pages.
    repeated = stored(groups.filter("n > 1").drop("n"), "repeated-payloads")
    revisits = stored(
        hashed.join(repeated, "digest").filter("id != refers_to").select("id", "refers_to").distinct(), "revisits"
    )
    folder = new_folder(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get(), 0
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    for row in part.to_pylist():
                        record = make_record(row["id"], row["url"], row["text"].encode(), row["refers_to"], date)
                        out.write(deflate.compress(record))
                        n += 1
            out.write(deflate.flush())
        yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(base)], "n_records": pa.array([n], pa.int64())})

    written = stored(rows.join(revisits, "id", "left").mapInArrow(write, FILES), "archive-files")
    return written.withColumn("path", F.concat(F.lit(folder), "path"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Write the records of each archive as gzip members of their own, with an offset index.

    ``archives`` has a column path. Returns the new files: path and n_records. The index of a
    file is ``<path>.index``, with one JSON line for each record: offset, length, id, type.
    """
    spark = archives.sparkSession
    folder = new_folder(spark, "normalised-archives")

    def normalise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                name = source.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".warc")
                path = f"{base}/{name}-{TaskContext.get().taskAttemptId()}.warc.gz"
                offset, lines = 0, []
                origin, inner = fs.FileSystem.from_uri(source)
                with origin.open_input_stream(inner, compression=None) as stream, store.open_output_stream(path, compression=None) as out:
                    for record in records_in(inflated(stream)):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        member = deflate.compress(record) + deflate.flush()
                        out.write(member)
                        fields = parse_head(record[: record.index(b"\r\n\r\n")])
                        entry = {"offset": offset, "length": len(member), "id": fields["warc-record-id"], "type": fields["warc-type"]}
                        lines.append(json.dumps(entry) + "\n")
                        offset += len(member)
                with store.open_output_stream(f"{path}.index", compression=None) as out:
                    out.write("".join(lines).encode())
                yield pa.RecordBatch.from_pydict({"path": [path.removeprefix(base)], "n_records": pa.array([len(lines)], pa.int64())})

    spread = archives.select("path").repartition(max(1, archives.count()))
    written = stored(spread.mapInArrow(normalise, FILES), "normalised-files")
    return written.withColumn("path", F.concat(F.lit(folder), "path"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each read at its offset from the index.

    Returns page_id, url, payload_bytes, payload_digest and refers_to of the whole payload, also
    for revisits, record_type, and payload (null for revisits). A payload that doesn't match its
    digest raises an error.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_stream(f"{inner}.index", compression=None) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                rows, held = [], 0
                with store.open_input_file(inner) as archive:
                    for entry in entries:
                        rows.append(row := as_row(zlib.decompress(archive.read_at(entry["length"], entry["offset"]), GZIP)))
                        held += len(row["payload"] or b"")
                        if held > 8 * CHUNK or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    def as_row(record: bytes) -> dict:
        head, block = record[:-4].split(b"\r\n\r\n", 1)
        fields = parse_head(head)
        http, payload = block.split(b"\r\n\r\n", 1)
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        response = fields["warc-type"] == "response"
        if response and digest_of(payload) != digest:
            raise ValueError(f"damaged payload of {fields['warc-record-id']}")
        refers_to = fields.get("warc-refers-to")
        return {
            "page_id": page_of(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "payload_bytes": int(parse_head(http)["content-length"]),
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": page_of(refers_to) if refers_to else None,
            "payload": payload if response else None,
        }

    kinds = {
        "page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    }
    schema = pa.schema(list(kinds.items()))
    names = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, names)
