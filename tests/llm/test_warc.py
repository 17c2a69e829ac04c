"""Web archives: what is written can be read back, record by record."""

from __future__ import annotations

import hashlib
import io
import os
import random
from collections import Counter

import pytest
import zstandard

from tickermood.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, archive string"


def pages(n: int = 300) -> list[tuple]:
    """Made-up pages with copies, nulls, line breaks inside URLs and one very long page."""
    rng = random.Random(4)
    words = ["river", "stone", "été", "<p>", "</p>", "日本", "\r\n\r\n", "\x00"]
    body = lambda k: "<html><head><title>News of the day</title></head>" + " ".join(rng.choices(words, k=k))
    rows = [(k, f"https://a.example/{k}", body(rng.randint(1, 200))) for k in range(n)]
    rows += [(1000 + k, None, rows[k % 3][2]) for k in range(50)] + [(-5, "x", rows[0][2])]
    rows += [(2000, "u", None), (2001, "u", ""), (2002, "a b\r\nWARC-Type: evil\tü", "tiny"), (2003, "u", "tiny"), (2004, "long", body(400_000))]
    rows += [(None, "no id", rows[5][2]), (None, "no id", "only here " * 20), (None, "no id", "only here " * 20)]
    return [(*r, "kept", "kept") for r in rows]


@pytest.mark.parametrize("archive_bytes", [20_000, 32 << 20])
def test_pages_come_back_whole(spark, tmp_path, monkeypatch, archive_bytes):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", archive_bytes)
    rows = pages()
    index = warc.write_pages(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/new/archives")
    got = warc.read_pages(index).collect()
    first = {}
    for key, _, html, *_ in rows:
        if key is not None:
            first[html or ""] = min(key, first.get(html or "", key))
    want = Counter()
    for key, _, html, *_ in rows:
        payload = (html or "").encode()
        other = first.get(html or "") if len(payload) >= 100 else key
        revisits = other is not None and other != key
        want[None if key is None else str(key), "revisit" if revisits else "response", str(other) if revisits else None,
             hashlib.sha256(payload).hexdigest(), len(payload), None if revisits else payload] += 1
    assert Counter((r["id"], r["record_type"], r["refers_to"], r["payload_digest"], r["payload_bytes"],
                    None if r["payload"] is None else bytes(r["payload"])) for r in got) == want
    urls = {r["id"]: r["url"] for r in got}
    assert urls["3"] == "https://a.example/3" and urls["2002"] == "a%20b%0D%0AWARC-Type:%20evil%09ü" and urls["1000"] == "urn:page:1000"


def test_every_record_can_be_read_alone(spark, tmp_path):
    index = warc.write_pages(spark.createDataFrame(pages(), SCHEMA).coalesce(1), str(tmp_path)).collect()
    assert len({r["archive"] for r in index}) == 1
    data = open(index[0]["archive"], "rb").read()
    magic, size = int.from_bytes(data[:4], "little"), int.from_bytes(data[4:8], "little")
    assert magic == warc.DICTIONARY_MAGIC and size <= warc.DICTIONARY_BYTES
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    assert index[0]["at"] == 8 + size and sum(r["length"] for r in index) + 8 + size == len(data) == os.path.getsize(index[0]["archive"])
    for r in index[::40]:
        record = reader.decompressobj().decompress(data[r["at"]:r["at"] + r["length"]])
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") and warc.parse_record(record)[1] == r["id"]


def test_a_dictionary_makes_small_records_smaller():
    records = [warc.make_record(str(k), f"https://a.example/{k}", b"<html><body>page %d</body></html>" % k, hashlib.sha256(b"%d" % k).hexdigest(),
                                None, "2020-01-01T00:00:00Z") for k in range(2_000)]
    file = io.BytesIO()
    list(warc.write_archive(file, records))
    alone = sum(len(zstandard.ZstdCompressor().compress(r)) for r in records)
    assert len(file.getvalue()) < 0.6 * alone
    file.seek(0)
    assert list(warc.read_archive(file)) == records


def test_few_records_need_no_dictionary_and_a_cut_archive_is_an_error():
    file = io.BytesIO()
    list(warc.write_archive(file, [b"one", b""]))
    assert list(warc.read_archive(io.BytesIO(file.getvalue()))) == [b"one", b""]
    with pytest.raises(EOFError):
        list(warc.read_archive(io.BytesIO(file.getvalue()[:-1])))


def test_no_pages_make_no_archive(spark, tmp_path):
    index = warc.write_pages(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.read_pages(index).count() == 0 and not list(tmp_path.iterdir())
