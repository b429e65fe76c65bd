"""WARC archives with one Zstandard frame per record and a shared dictionary."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.held import held, sized
from rill.sources.tables import read_table
from rill.streaming.jobs import Run

#: Skippable frame that holds an archive's dictionary, as the WARC-in-Zstandard specification numbers it.
DICTIONARY_FRAME = 0x184D2A5D
#: Payloads under this many bytes are stored again rather than referred to.
LEAST_REVISIT = 100
#: Bytes of payloads after which a task starts a new archive, and bytes that a dictionary is trained on and holds.
ARCHIVE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 256 << 20, 2 << 20, 32 << 10

_READ = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record of an archive in ``folder``.

    The payload is the html in UTF-8; null is empty. Of records with equal
    payloads of at least ``least_revisit`` bytes the one with the smallest id
    is a response, the others refer to it. Each task writes its own archives
    (``*.warc.zst``), any number of rows long. Returns the ``path`` of every
    archive written; files of failed attempts are not among them. A null id
    is allowed and never referred to. Rows with an equal id and payload are
    all written, the same way. Other columns are left out. ``folder`` must be
    one that every executor reaches.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest"))
    firsts = held(rows.where(F.octet_length("payload") >= least_revisit).groupBy("digest")
                  .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    marked = rows.join(sized(firsts), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.lit(True)),
                                                      F.col("first")).alias("refers_to"))
    return held(marked.mapInArrow(lambda batches: _write(batches, folder), "path string"))


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, checked against their headers.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest`` and ``payload``; that of a revisit is null, while its
    length and digest are those of the full payload. A file that is not such
    an archive, is cut short, or holds a record whose length or digest is
    wrong stops the job with an error that names the file.
    """
    return paths.select("path").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)),
               ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"),
               ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        headers.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        headers += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", _name(refers_to))]
    headers.append(("Content-Length", str(len(block))))
    return "WARC/1.1\r\n{}\r\n\r\n".format("\r\n".join(f"{k}: {v}" for k, v in headers)).encode() + block + b"\r\n\r\n"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, root = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    records = (_record(row["page_id"].as_py(), row["url"].as_py(), row["payload"].as_py(), row["digest"].as_py().hex(),
                       row["refers_to"].as_py()) for batch in batches for row in _rows(batch))
    for first in records:
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            _write_archive(out, first, records)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"]})


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (dict(zip(batch.schema.names, row, strict=True)) for row in zip(*batch.columns, strict=True))


def _write_archive(out: BinaryIO, first: bytes, more: Iterator[bytes]) -> None:
    """Write ``first`` and then records of ``more``, up to an archive's size."""
    start, size = [first], len(first)
    while size < SAMPLE_BYTES and (record := next(more, None)) is not None:
        start.append(record)
        size += len(record)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:_READ] for r in start]).as_bytes()
    except zstandard.ZstdError:  # too few or too similar records: do without
        dictionary = b""
    if dictionary:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for record in start:
        out.write(compressor.compress(record))
    while size < ARCHIVE_BYTES and (record := next(more, None)) is not None:
        out.write(compressor.compress(record))
        size += len(record)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            files, name = pa.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(name, compression=None) as source:
                for record in frames(source, path):
                    rows.append(_parsed(record, path))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]))


def frames(source: BinaryIO, path: str) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of its leading frame if it has one."""
    data = source.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:])[0]
        content = source.read(size)
        if len(content) < size:
            raise ValueError(f"{path}: the dictionary is cut short")
        if content[:4] == zstandard.FRAME_HEADER:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(_READ):
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path}: the last record is cut short")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(_READ)
        except zstandard.ZstdError as error:
            raise ValueError(f"{path}: not a frame of the archive: {error}") from error
        yield b"".join(parts)


def _parsed(record: bytes, path: str) -> dict:
    """Headers and payload of one record, after checking its version, lengths and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    name = headers.get("warc-record-id", "record without an id")

    def check(right: bool, what: str) -> None:
        if not right:
            raise ValueError(f"{path}, {name}: {what}")

    check(version in ("WARC/1.0", "WARC/1.1"), "no WARC version line")
    check(headers.get("content-length", "").isdigit(), "no content length")
    check(len(rest) == int(headers["content-length"]) + 4 and rest.endswith(b"\r\n\r\n"), "wrong content length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in http.decode("latin-1").split("\r\n"))}
    size, digest = int(fields.get("content-length", -1)), headers.get("warc-payload-digest", "").removeprefix("sha256:")
    kind = headers.get("warc-type")
    check(kind in ("response", "revisit"), f"unexpected type {kind}")
    if kind == "response":
        check(len(payload) == size, "wrong payload length")
        check(hashlib.sha256(payload).hexdigest() == digest, "wrong payload digest")
    refers_to = headers.get("warc-refers-to")
    return {"page_id": _page(name), "url": headers.get("warc-target-uri"), "record_type": kind,
            "refers_to": _page(refers_to) if refers_to else None, "payload_bytes": size, "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives in the shared folder and list the records read back from them."""
    paths = write_archives(read_table(spark, folder, "pages"), Run(spark, "page_archives").output())
    return read_archives(paths.repartition(max(1, paths.count()))).select(  # a task for each archive
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
