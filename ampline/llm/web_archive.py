"""WARC archives with a two-level capture index.

Captures are ordered by a key that starts with the reversed host name, so pages
of a site lie next to each other. Each Spark partition writes one archive file
in this order, with an index beside it: capture lines in compressed blocks, and
a sparse directory with the first key of each block. A reader finds the file of
a key, then the block, by binary search, and reads only the bytes of the block's
records that it wants.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.session import materialize, scratch_path

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
BLOCK = 512  # captures in a block of the index
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """A URL with its host name reversed (``com,example,www)/path``); other strings stay as they are."""
    host = F.lower(F.regexp_extract(url, "^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, "^[^:/?#]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(host != "", key).otherwise(url), F.lit(""))


def _capture_key() -> Column:
    return F.concat_ws(" ", url_key(F.col("url")), F.col("page_id").cast("string"))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the capture ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:capture:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": "" if refers_to is None else PROFILE,
        "WARC-Refers-To": "" if refers_to is None else f"<urn:capture:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _capture_id(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:capture:") : -1]
    return int(number) if number else None


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row ``(page_id, url, html)`` and returns ``(first_key, file)`` of each archive file.

    Of equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it. ``folder`` must be one that
    all executors share. A task that is repeated writes files of its own; only
    the files of finished tasks are returned.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        _capture_key().alias("key"), F.sha2(payload, 256).alias("digest"), "page_id", "url", payload.alias("html")
    )
    facts = rows.where(F.octet_length("html") >= LEAST_SHARED).select("key", "digest", "page_id")
    first = facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = facts.join(first, "digest").where("page_id != refers_to").select("key", "digest", "refers_to").distinct()
    # A revisit's note sorts right before its page, so the pages need no join.
    noted = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        start = next(captures, None)
        if start is None:
            return
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"captures-{uuid.uuid4().hex}"
        lines, noted_key, refers_to, at = [], None, None, 0
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as out:
            for key, digest, page_id, url, html, reference in chain([start], captures):
                if html is None:
                    noted_key, refers_to = (key, digest), reference
                    continue
                known = refers_to if noted_key == (key, digest) else None
                member = _member(record(page_id, url, html.encode(), digest, known, date))
                out.write(member)
                lines.append((key, at, len(member)))
                at += len(member)
        directory, at = [], 0
        with store.open_output_stream(f"{path}/{name}.index", compression=None) as out:
            for i in range(0, len(lines), BLOCK):
                block = _member(json.dumps(lines[i : i + BLOCK]).encode())
                out.write(block)
                directory.append((lines[i][0], at, len(block)))
                at += len(block)
        with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
            out.write(_member(json.dumps(directory).encode()))
        yield pa.RecordBatch.from_pydict({"first_key": [lines[0][0]], "file": [f"{path}/{name}"]})

    written = (
        noted.select("key", "digest", "page_id", "url", "html", "refers_to")
        .repartitionByRange("key")
        .sortWithinPartitions("key", "digest", F.col("html").isNotNull())
        .mapInArrow(write, "first_key string, file string")
    )
    return materialize(written, "archive-files")


class ArchiveFile:
    """Random access to one archive file through its index."""

    def __init__(self, store: pyarrow.fs.FileSystem, name: str):
        self.records = store.open_input_file(f"{name}.warc.gz")
        self.blocks = store.open_input_file(f"{name}.index")
        with store.open_input_stream(f"{name}.directory", compression=None) as file:
            self.directory = json.loads(zlib.decompress(file.read(), 31))
        self.first_keys = [key for key, _, _ in self.directory]

    def _part(self, file: pa.NativeFile, at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    def find(self, keys: list[str]) -> Iterator[bytes]:
        """All records of the given keys, which must be sorted and different."""
        places = []
        # A key that starts a block may also end the block before it.
        wanted = []
        for key in keys:
            first = max(0, bisect_left(self.first_keys, key) - 1)
            wanted += [(block, key) for block in range(first, bisect_right(self.first_keys, key))]
        for block, group in groupby(sorted(wanted), key=lambda pair: pair[0]):
            _, at, size = self.directory[block]
            lines = json.loads(zlib.decompress(self._part(self.blocks, at, size), 31))
            own = [key for key, _, _ in lines]
            for _, key in group:
                places += [line[1:] for line in lines[bisect_left(own, key) : bisect_right(own, key)]]
        # Neighbouring records are read in one go, a megabyte at a time.
        begin = 0
        while begin < len(places):
            end = begin + 1
            while (
                end < len(places)
                and places[end][0] == sum(places[end - 1])
                and sum(places[end]) - places[begin][0] <= 1 << 20
            ):
                end += 1
            data = self._part(self.records, places[begin][0], sum(places[end - 1]) - places[begin][0])
            for at, size in places[begin:end]:
                yield zlib.decompress(data[at - places[begin][0] :][:size], 31)
            begin = end


def read_captures(pages: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Looks up the capture of each row ``(page_id, url)`` and returns what its record says.

    The driver gets one row for each archive file. Result: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``; rows
    that were written several times come back as often.
    """
    index = sorted((r.first_key, r.file) for r in files.collect())
    shared = pages.sparkSession.sparkContext.broadcast(index)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = [key for key, _ in shared.value]
        for batch in batches:
            keys = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([bisect_right(starts, k) - 1 for k in keys], pa.int32()), batch.column(0)], ["number", "key"]
            )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for batch in batches:
            rows = []
            for number, group in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
                if number != opened:
                    opened, file = number, ArchiveFile(store, shared.value[number][1])
                for data in file.find([key for _, key in group]):
                    fields, http, payload = parse(data)
                    revisit = fields["WARC-Type"] == "revisit"
                    stored = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    digest = stored if revisit else hashlib.sha256(payload).hexdigest()
                    if digest != stored:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    rows.append(
                        {
                            "page_id": _capture_id(fields["WARC-Record-ID"]),
                            "payload_bytes": int(http["Content-Length"]),
                            "payload_digest": digest,
                            "record_type": fields["WARC-Type"],
                            "refers_to": _capture_id(fields.get("WARC-Refers-To")),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    return (
        pages.select(_capture_key().alias("key"))
        .distinct()
        .mapInArrow(locate, "number int, key string")
        .repartitionByRange("number", "key")
        .sortWithinPartitions("number", "key")
        .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    )


RESULT = pa.schema(
    [
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()),
    ]
)


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archives all pages in ``folder`` (by default a new one on shared storage) and reads every capture back."""
    folder = folder or scratch_path(pages.sparkSession, "archive")
    # A path without a scheme, or with Java's short form of one, is a local file's.
    folder = re.sub("^(file:)?/(?!/)", "file:///", folder)
    return read_captures(pages, write_archive(pages, folder), folder)
