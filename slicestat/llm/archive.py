"""Web archives in WARC form, written and read in parallel.

Each record is a gzip member of its own, so an archive can be read from any byte: a task scans
its range for the gzip magic, accepts a candidate when it inflates to a WARC header, and owns
every record that starts inside its range, even if it ends beyond.

Archives of other writers can be read too. Responses and revisits give rows; all other records
(warcinfo, request, metadata, resource, conversion, continuation) hold no fetched page and are
passed over.

Archives lie in a folder that all executors share; paths are URIs that pyarrow can open.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs as stores
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicestat.plans.tables import materialise

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
_STEP = 1 << 14
_ID = "urn:page:"
PAGE_TYPES = ("response", "revisit")
RECORD_SCHEMA = (
    "page_id long, record_type string, url string, payload_digest string, refers_to long, payload_bytes long, payload binary, "
    "record_id string, refers_to_id string")


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with digest (hex SHA-1 of the payload) and original_id: who holds the same payload.

    The largest page_id of equal payloads is the original; it and payloads that occur once have
    none. Only payloads that recur are joined back, and that table is written first, so Spark can
    split a payload that very many pages share.
    """
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    recurring = materialise(
        digested.groupBy("digest").agg(F.max("page_id").alias("original_id"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "original_id"))
    original = F.when(F.col("original_id") != F.col("page_id"), F.col("original_id"))
    return digested.join(recurring, "digest", "left").withColumn("original_id", original)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    kind = "response" if original is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if original is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]')}")
    if original is not None:
        head.append(f"WARC-Refers-To: <{_ID}{original}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _whole(value: object) -> int | None:
    return None if pd.isna(value) else int(value)


def write_archives(pages: DataFrame, folder: str, fetched: dt.datetime | None = None) -> DataFrame:
    """Write one archive per partition of ``pages`` into ``folder``: (path, bytes), one row each.

    ``pages`` has page_id, url, html (null: empty), digest and original_id, as from
    ``with_originals``. A task writes under a name of its own and renames at the end, so a
    repeated task replaces its archive by the same records. Their date is ``fetched``, in UTC, by
    default the time of this call. Every row gives a record: one that repeats a page_id too, and one
    without a page_id, which is read back without it.
    """
    date = f"{fetched or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = stores.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/part-{TaskContext.get().partitionId():05d}"
        partial, size = f"{name}-{uuid.uuid4().hex}", 0
        with store.open_output_stream(partial, compression=None) as out:
            for batch in batches:
                for page_id, url, html, digest, original in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "original_id"))):
                    pack = zlib.compressobj(wbits=31)
                    record = _record(_whole(page_id), url, html.encode("utf-8", "replace"), digest, _whole(original), date)
                    member = pack.compress(record) + pack.flush()
                    out.write(member)
                    size += len(member)
        store.move(partial, f"{name}.warc.gz")
        yield pd.DataFrame({"path": [f"part-{TaskContext.get().partitionId():05d}.warc.gz"], "bytes": [size]})

    return materialise(pages.select("page_id", "url", "html", "digest", "original_id").mapInPandas(write, "path string, bytes long"))


def _inflate(file: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record whose gzip member starts at ``at``, and where the member ends; or nothing."""
    file.seek(at)
    member, parts = zlib.decompressobj(wbits=31), []
    while not member.eof:
        block = file.read(_STEP)
        if not block:
            return None
        try:
            parts.append(member.decompress(block))
        except zlib.error:
            return None
        if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/"[: len(parts[0])]):
            return None
    content = b"".join(parts)
    return (content, file.tell() - len(member.unused_data)) if content.startswith(b"WARC/") else None


def members(file: io.BufferedReader, start: int, end: int) -> Iterator[bytes]:
    """Records that start in [start, end); bytes that are no record are passed over."""
    at = start
    while at < end:
        file.seek(at)
        block = file.read(_STEP)
        found = block.find(MAGIC)
        if found < 0:
            if len(block) < len(MAGIC):
                return
            at += len(block) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        record = _inflate(file, at)
        if record is None:
            at += 1
        else:
            yield record[0]
            at = record[1]


def _fields(head: bytes) -> dict[str, str]:
    """Header fields after the first line, by lower-case name. Lines that begin with a blank go on with the last."""
    lines = re.sub("\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _page_number(record_id: str | None) -> int | None:
    """The page_id in an id that ``write_archives`` made; none in ids of other writers."""
    number = (record_id or "").removeprefix(_ID)
    return int(number) if record_id != number and number.removeprefix("-").isdecimal() else None


def parse_record(record: bytes) -> tuple | None:
    """One row of RECORD_SCHEMA, or nothing for a record of another type.

    A revisit has the length and digest of the payload it stands for, as far as its headers give them. The
    payload of an HTTP response is what follows its header; any other response is payload as a whole. A
    response without a stated digest gets that of its payload.
    """
    head, _, body = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type", "").lower()
    if kind not in PAGE_TYPES:
        return None
    length = fields.get("content-length", "")
    payload = body[: int(length)] if length.isdecimal() else body
    http = {}
    if payload.startswith(b"HTTP/"):
        header, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(header)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response":
        size, digest = len(payload), digest or base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        stated = http.get("content-length", "")
        size, payload = int(stated) if stated.isdecimal() else None, None
    own, other = (fields[name].strip("<>") if name in fields else None for name in ("warc-record-id", "warc-refers-to"))
    return _page_number(own), kind, fields.get("warc-target-uri"), digest, _page_number(other), size, payload, own, other


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives (path, bytes) in ``folder``, read in ranges of ``range_bytes``."""
    ranges = archives.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = stores.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with store.open_input_file(f"{root}/{path}") as raw:
                    rows, size = [], 0
                    for record in members(io.BufferedReader(raw, 1 << 20), start, start + range_bytes):
                        row = parse_record(record)
                        if row is None:
                            continue
                        rows.append(row)
                        size += len(record)
                        if size > 8 << 20:
                            yield _frame(rows, names)
                            rows, size = [], 0
                    yield _frame(rows, names)

    return ranges.repartition(ranges.sparkSession.sparkContext.defaultParallelism * 2).mapInPandas(read, RECORD_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})
