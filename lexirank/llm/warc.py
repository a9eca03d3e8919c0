"""Web archives with a two-level capture index.

Pages are written as WARC records in the order of their keys: the host name
backwards, then the rest of the address. Index entries lie in compressed blocks
in the same order, and a sparse directory has one row per block. A lookup picks
blocks by the directory, searches them by halving, and reads only the records'
byte ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexirank.llm.storage import stage
from lexirank.session import scratch_path

LEAST_REVISIT = 100
_DIRECTORY = "first_key string, last_key string, records long, archive string, archive_start long, archive_bytes long, index string, index_start long, index_bytes long"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, key string, payload binary"


def url_key(url: Column) -> Column:
    """``http://a.example.com/x`` as ``com,example,a)/x``; null counts as empty."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z]+://([^/:?#]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(url, r"^[A-Za-z]+://[^/?#]*", ""))


def _record(page: dict, date: str) -> bytes:
    """A compressed response, or a revisit that has only the response's headers."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
            "WARC-Target-URI": " ".join((page["url"] or "").split()), "WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http;msgtype=response"}
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in (head | {"Content-Length": len(block)}).items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def _parse(data: bytes) -> dict:
    """A record's page, payload and digest; a payload that doesn't match its digest raises an error."""
    head, rest = gzip.decompress(data).split(b"\r\n\r\n", 1)
    head = _headers(head)
    http, payload = rest[:int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, number = head["WARC-Payload-Digest"].removeprefix("sha256:"), lambda name: int(head[name][10:-1])
    if head["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest, "record_type": head["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if "WARC-Refers-To" in head else None, "payload": payload if head["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str | None = None, block_records: int = 500) -> DataFrame:
    """Writes the pages (page_id, url, html) below ``folder`` and returns the stored directory.

    Of equal payloads of at least 100 bytes, the smallest page_id is the
    response and the others revisit it. Null counts as empty. Only files that
    the directory names count, so a repeated task does no harm. ``folder`` is
    an address that all machines reach; by default it is a new shared one. All
    records are dated with the time of this call.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder or scratch_path(pages.sparkSession, "archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"), url_key(F.col("url")).alias("key"))
    firsts = read.filter(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copies = stage(read.select("page_id", "digest").join(firsts, "digest").filter("page_id != first").select("page_id", F.col("first").alias("refers_to")), "revisits")
    ordered = read.join(copies, "page_id", "left").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{root}/{uuid.uuid4().hex}"
        rows, entries, at, index_at, start = [], [], 0, 0, 0
        with store.open_output_stream(f"{name}.warc.gz", compression=None) as archive, store.open_output_stream(f"{name}.idx", compression=None) as index:
            def close_block():
                nonlocal entries, index_at, start
                block = zlib.compress(json.dumps(entries).encode())
                index.write(block)
                rows.append((entries[0][0], entries[-1][0], len(entries), f"{name}.warc.gz", start, at - start, f"{name}.idx", index_at, len(block)))
                entries, index_at, start = [], index_at + len(block), at

            for batch in batches:
                for page in (x for some in range(0, len(batch), 64) for x in batch.slice(some, 64).to_pylist()):
                    record = _record(page, date)
                    archive.write(record)
                    entries.append((page["key"], page["page_id"], at - start, len(record)))
                    at += len(record)
                    if len(entries) == block_records or at - start > 1 << 26:
                        close_block()
            if entries:
                close_block()
        yield pa.RecordBatch.from_pylist([dict(zip((x.split()[0] for x in _DIRECTORY.split(", ")), row)) for row in rows], schema=_schema(_DIRECTORY))

    return stage(ordered.mapInArrow(run, _DIRECTORY), "directory").withColumn("folder", F.lit(folder))


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in text.split(", "))])


def read_archives(directory: DataFrame, keys: list[str] | None = None, payloads: bool = True, task_bytes: int = 1 << 24) -> DataFrame:
    """The records of all blocks, or those with one of the ``keys`` (see ``url_key``).

    Blocks are dealt to one task for about every ``task_bytes`` of archives: the
    directory itself is so small that Spark would read them all in one.
    """
    wanted = sorted(set(keys)) if keys is not None else None
    if wanted is not None:
        some = F.array(*map(F.lit, wanted)).cast("array<string>")
        directory = directory.filter(F.exists(some, lambda key: key.between(F.col("first_key"), F.col("last_key"))))

    def run(batches):
        for block in (row for batch in batches for row in batch.to_pylist()):
            store, _ = fs.FileSystem.from_uri(block["folder"])
            with store.open_input_file(block["index"]) as file:
                file.seek(block["index_start"])
                entries = json.loads(zlib.decompress(file.read(block["index_bytes"])))
            if wanted is not None:
                found = []
                for key in wanted:
                    at = bisect_left(entries, [key])
                    while at < len(entries) and entries[at][0] == key:
                        found.append(entries[at])
                        at += 1
                entries = found
            rows = []
            with store.open_input_file(block["archive"]) as file:
                for key, _, start, size in entries:
                    file.seek(block["archive_start"] + start)
                    row = _parse(file.read(size)) | {"key": key}
                    rows.append(row if payloads else row | {"payload": None})
            yield pa.RecordBatch.from_pylist(rows, schema=_schema(_RECORDS))

    tasks = 1 + (directory.agg(F.sum("archive_bytes")).first()[0] or 0) // task_bytes
    return directory.repartition(tasks, "archive", "archive_start").mapInArrow(run, _RECORDS)
