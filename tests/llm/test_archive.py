import base64
import hashlib
import io
import os
import zlib

from slicestat.config import run_folder
from slicestat.llm.archive import members, read_archives, with_originals, write_archives


def gzip(data, level=6):
    pack = zlib.compressobj(level, wbits=31)
    return pack.compress(data) + pack.flush()


def test_every_record_has_one_owner():
    """Stored (level 0) members hold gzip magic and whole archives inside their payload."""
    inner = gzip(b"WARC/1.1\r\n\r\ninner")
    records = [b"WARC/1.1\r\n\r\n" + bytes([i]) * (i * 700) + b"\x1f\x8b\x08junk" for i in range(40)]
    records.append(b"WARC/1.1\r\n\r\n" + gzip(b"no header"))
    data = b"noise\x1f\x8b" + b"".join(gzip(r, i % 2 * 6) for i, r in enumerate(records)) + inner
    for step in (len(data), 40_000, 5_001):
        found = [m for s in range(0, len(data), step) for m in members(io.BufferedReader(io.BytesIO(data)), s, s + step)]
        assert found == [*records, b"WARC/1.1\r\n\r\ninner"]


def test_round_trip(spark):
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: "x\r\n\r\ny" * 50_000, 6: "<p>é</p>", 7: "WARC/1.1"}
    rows = [(i, None if i == 3 else f"http://a.example/é {i}\r\n", h, 0) for i, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    folder = run_folder(spark, "archives")
    archives = write_archives(with_originals(pages).repartition(2), folder)
    for size in (1 << 20, 500):
        got = {r.page_id: r for r in read_archives(archives, folder, size).collect()}
        assert len(got) == read_archives(archives, folder, size).count() == len(html)
        for i, h in html.items():
            data = (h or "").encode()
            original = max(k for k, v in html.items() if (v or "") == (h or ""))
            assert got[i].payload_bytes == len(data)
            assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert got[i].refers_to == (None if original == i else original)
            assert got[i].record_type == ("response" if original == i else "revisit")
            assert original != i or bytes(got[i].payload) == data


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = run_folder(spark, "archives")
    assert read_archives(write_archives(with_originals(pages), folder), folder).count() == 0


def test_archive_of_another_writer(spark, tmp_path):
    """Made up by hand: other record types, foreign ids, folded and lower-case header names, no digest, a name look-up."""
    uuid = "urn:uuid:00000000-0000-4000-8000-00000000000"

    def record(kind, number, body, *fields):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{uuid}{number}>", "WARC-Date: 2026-03-02T00:00:00Z", f"Content-Length: {len(body)}", *fields]
        return gzip("\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n<p>\r\n\r\n</p>"
    data = b"".join([
        record("warcinfo", 0, b"software: made up\r\n", "WARC-Filename: a.warc.gz"),
        record("request", 1, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        record("response", 2, page, "warc-target-uri: http://a.example/\r\n  long"),
        record("metadata", 3, b"outlink: http://b.example/"),
        record("revisit", 4, b"HTTP/1.1 304 Not Modified\r\n\r\n", f"WARC-Refers-To: <{uuid}2>", "WARC-Payload-Digest: sha1:ABC"),
        record("response", 5, b"20260302 a.example 192.0.2.1", "WARC-Target-URI: dns:a.example", "Content-Type: text/dns")])
    (tmp_path / "a.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([("a.warc.gz", len(data))], "path string, bytes long")
    for size in (1 << 20, 100):
        rows = sorted(read_archives(archives, str(tmp_path), size).collect(), key=lambda r: r.record_id)
        assert [r.record_id[-1] for r in rows] == ["2", "4", "5"] and {(r.page_id, r.refers_to) for r in rows} == {(None, None)}
        response, revisit, lookup = rows
        assert (bytes(response.payload), response.payload_bytes, response.url) == (b"<p>\r\n\r\n</p>", 11, "http://a.example/ long")
        assert response.payload_digest == base64.b32encode(hashlib.sha1(b"<p>\r\n\r\n</p>").digest()).decode()
        assert (revisit.payload, revisit.payload_bytes, revisit.payload_digest, revisit.refers_to_id) == (None, None, "ABC", uuid + "2")
        assert bytes(lookup.payload) == b"20260302 a.example 192.0.2.1"


def test_written_records_are_dated_and_repeat(spark):
    """Rows without a page_id, and rows that occur twice, have a record each."""
    pages = spark.createDataFrame([(None, "u", "a"), (-3, "u", "b"), (-3, "u", "b")], "page_id long, url string, html string")
    folder = run_folder(spark, "archives")
    archives = write_archives(with_originals(pages).coalesce(1), folder)
    assert sorted((r.page_id or 0, r.record_type) for r in read_archives(archives, folder).collect()) == [(-3, "response")] * 2 + [(0, "response")]
    (path,) = [r.path for r in archives.collect()]
    with open(os.path.join(folder, path), "rb") as f:
        found = list(members(io.BufferedReader(f), 0, 1 << 20))
    assert len(found) == 3 and all(b"\r\nWARC-Date: 20" in r for r in found)
