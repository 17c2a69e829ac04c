"""Web pages as compressed WARC archives.

Each archive begins with a Zstandard dictionary in a skippable frame.  It is built from the
archive's own records, which then are compressed one by one with it, so that any record can
be read alone and small pages still compress well.  Pages with equal content are stored
once; the others are revisit records that refer to the first.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled, small_side

#: Starts a skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Uncompressed bytes after which an archive is closed, its dictionary's size at most, and
#: how many times that size the records hold that the dictionary is built from.
ARCHIVE_BYTES, DICTIONARY_BYTES, SAMPLE_TIMES = 32 << 20, 64 << 10, 50
LEVEL = 3
#: Bytes read at a time, and bytes of payloads in one batch of records.
BLOCK, BATCH_BYTES = 64 << 10, 8 << 20
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "archive string, record_type string, id string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def make_record(name: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP header alone.
    Blanks and control characters of the URL are percent-encoded, so it can't add fields."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    target = PAGE + name if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c.group()), url)
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{PAGE}{name}>", "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE}{refers_to}>", "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    return head + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread evenly over the list; None if they are too few to learn from."""
    total = sum(map(len, records))
    size = min(DICTIONARY_BYTES, total // 10)
    step = max(1, total // (SAMPLE_TIMES * max(size, 1)))
    try:
        return zstandard.train_dictionary(size, records[::step], k=200, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


def write_archive(file: BinaryIO, records: list[bytes]) -> Iterator[tuple[int, int]]:
    """Write the records and give the place and length of each."""
    learned = build_dictionary(records)
    at = 0
    if learned:
        content = learned.as_bytes()
        at += file.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
        learned.precompute_compress(level=LEVEL)  # once, not for every record
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=learned)
    for record in records:
        length = file.write(compressor.compress(record))
        yield at, length
        at += length


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one after another."""
    rest, learned = file.read(8), None
    if len(rest) == 8 and struct.unpack("<II", rest)[0] == DICTIONARY_MAGIC:
        learned, rest = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", rest)[1])), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=learned)
    while rest := rest or file.read(BLOCK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := file.read(BLOCK)):
                raise EOFError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple:
    """(type, id, refers_to, url, digest, payload's length, payload or None)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    name, other = (unquote(fields[f].strip("<>").removeprefix(PAGE)) if f in fields else None
                   for f in ("WARC-Record-ID", "WARC-Refers-To"))
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http).group(1))
    revisit = fields["WARC-Type"] == "revisit"
    return (fields["WARC-Type"], name or None, other, fields["WARC-Target-URI"], fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            length, None if revisit else payload)


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder`` and return their index: ``archive``
    (path), ``at`` and ``length`` (of the compressed record) and ``id``.

    Of pages with equal payloads of ``least_bytes`` bytes or more, the one with the smallest
    id holds the payload and the others revisit it.  A null payload is empty.  Rows that
    repeat the smallest id hold the payload each, and so do pages whose copies all have null
    ids.  Every attempt of a task writes files of its own; those that the index names are
    complete, and files of lost attempts are named nowhere.  ``folder`` must be one that all
    executors can write to.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.sha2(payload, 256).alias("digest"),
                        payload.cast("binary").alias("payload"))
    firsts = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(small_side(settled(firsts)), "digest", "left").select(
        F.col("id").cast("string"), "url", "digest", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def close(pending: list[tuple[str | None, bytes]]) -> pd.DataFrame:
        path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        store, place = _place(path)
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        # The file's ending would make Arrow compress it once more, as a whole.
        with store.open_output_stream(place, compression=None) as file:
            places = list(write_archive(file, [record for _, record in pending]))
        return pd.DataFrame({"archive": path, "at": [a for a, _ in places], "length": [n for _, n in places], "id": [i for i, _ in pending]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                name = None if row.id is None else str(row.id)
                record = make_record(quote(name or "", safe=""), row.url, row.payload, row.digest,
                                     None if row.refers_to is None else quote(row.refers_to, safe=""), date)
                pending.append((name, record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield close(pending)
                    pending, size = [], 0
        if pending:
            yield close(pending)

    return settled(rows.mapInPandas(write, "archive string, at long, length long, id string"))


def read_pages(archives: DataFrame) -> DataFrame:
    """All records of the archives that the column ``archive`` names, each archive once:
    ``archive``, ``record_type``, ``id``, ``refers_to``, ``url``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null for a revisit).  Digest and length are those that
    the record states."""
    files = settled(archives.select("archive").distinct())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for path in (path for batch in batches for path in batch["archive"]):
            store, place = _place(path)
            rows, size = [], 0
            with store.open_input_stream(place, compression=None) as file:
                for record in read_archive(file):
                    kind, name, other, *rest = parse_record(record)
                    rows.append((path, kind, name, other, *rest))
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    # One small row stands for a whole archive, so the rows are dealt out by number.
    return files.repartition(max(1, files.count())).mapInPandas(read, RECORD)
