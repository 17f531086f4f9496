"""Web archives: WARC files with a two-level capture index.

Pages become WARC records in gzip members, so each can be read alone.  Of
records with equal payloads one is the response, and the others are revisits
that refer to it.  The capture index has a line for every record, sorted by
the URL with its host reversed.  Lines are packed into compressed blocks; a
sparse directory holds each block's first key and place.  A lookup searches
the directory, reads one block's range and then the record's range.

Files are written by the tasks into the given folder, which all executors must
reach, under names that no other attempt uses; a lost task's files are never
referred to.

Defined cases: null pages have an empty payload; null URLs count as empty; null ids stay null;
payloads under ``LEAST_SHARED`` bytes are always responses; repeated rows each
get a record; pages of any length are stored whole; an empty table gives an
archive without records; other columns are ignored.
"""

from __future__ import annotations

import bisect
import gzip
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.session import run_folder
from tillroll.sources.tables import read_table

LEAST_SHARED = 1_000
BLOCK_LINES = 1_000
DATE = "2024-01-01T00:00:00Z"

PLACE = "file string, offset long, length long"
# Compressed records that one task reads back.
BYTES_PER_TASK = 16 << 20


def url_key(url: str | None) -> str:
    """A sort key that keeps a site's pages together: the host's labels reversed, then the rest."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return f"){url}"
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest.lower()


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record; a revisit has no payload but the id of the record that has it."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        "WARC-Target-URI: " + "".join(url.split()),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode("utf-8", "replace") + payload + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


class PackedFile:
    """A new file of gzip members in the archive's folder."""

    def __init__(self, folder: str, name: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        self.name = f"{name}-{uuid.uuid4().hex}.gz"
        self.stream = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.size = 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        member = gzip.compress(data, 6, mtime=0)
        self.stream.write(member)
        self.size += len(member)
        return self.name, self.size - len(member), len(member)


def read_range(folder: str, file: str, offset: int, length: int) -> bytes:
    """One gzip member of a file in the archive's folder, unpacked."""
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{path}/{file}") as source:
        return zlib.decompress(source.read_at(length, offset), 31)


def write_records(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files and return a capture line for each record."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    heads = (
        rows.filter(F.length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("page_id").alias("head"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers_to = F.when(F.col("page_id") != F.col("head"), F.col("head"))
    dealt = rows.join(heads, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = None
        for batch in batches:
            if target is None:
                target = PackedFile(folder, "pages.warc")
            lines = []
            for row in batch.to_pylist():
                lines.append((url_key(row["url"]), row["page_id"], *target.add(record(**row))))
            names = ["key", "page_id", "file", "offset", "length"]
            kinds = [pa.string(), batch.schema.field("page_id").type, pa.string(), pa.int64(), pa.int64()]
            columns = zip(*lines) if lines else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if target is not None:
            target.stream.close()

    return stored(dealt.mapInArrow(write, f"key string, page_id long, {PLACE}"), "capture-lines")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort capture lines by key into compressed blocks; returns the directory: ``first_key`` and each block's place."""
    names = ["key", "page_id", "file", "offset", "length"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, held = None, []

        def block(lines: list) -> tuple:
            return lines[0][0], *target.add("\n".join(map(json.dumps, lines)).encode())

        for batch in batches:
            target = target or PackedFile(folder, "captures.cdx")
            held += batch[names].astype(object).to_numpy().tolist()
            full = [block(held[n : n + BLOCK_LINES]) for n in range(0, len(held) - BLOCK_LINES + 1, BLOCK_LINES)]
            held = held[len(full) * BLOCK_LINES :]
            yield pd.DataFrame(full, columns=["first_key", "file", "offset", "length"])
        if held:
            yield pd.DataFrame([block(held)], columns=["first_key", "file", "offset", "length"])
        if target is not None:
            target.stream.close()

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(pack, f"first_key string, {PLACE}"), "capture-directory")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages and their capture index into ``folder``; returns the index's directory."""
    return write_index(write_records(pages, folder), folder)


def block_lines(folder: str, file: str, offset: int, length: int) -> list[list]:
    """The capture lines of one index block."""
    return [json.loads(line) for line in read_range(folder, file, offset, length).decode().split("\n")]


def captures_of(url: str, directory: list[tuple[str, str, int, int]], folder: str) -> list[tuple[dict[str, str], bytes]]:
    """All records of one URL; ``directory`` is the sorted directory, or the part of it around the key."""
    key = url_key(url)
    at = max(0, bisect.bisect_left(directory, (key,)) - 1)
    found = []
    while at < len(directory) and directory[at][0] <= key:
        lines = block_lines(folder, *directory[at][1:])
        start = bisect.bisect_left(lines, [key])
        found += [line for line in lines[start:] if line[0] == key]
        at += 1
    return [parsed(read_range(folder, *line[2:])) for line in found]


def read_archive(directory: DataFrame, folder: str) -> DataFrame:
    """Read every record back through the index: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Index blocks are spread over the tasks; their lines are then sorted by file
    and offset, so that each task reads its part of the archives front to back.
    The number of tasks follows the size of the records, not that of their places.
    """

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place in batch.itertuples(index=False):
                yield pd.DataFrame([line[2:] for line in block_lines(folder, *place)], columns=["file", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            found = []
            for file, offset, length in batch.itertuples(index=False):
                if file != name:
                    name, source = file, system.open_input_file(f"{path}/{file}")
                headers, payload = parsed(zlib.decompress(source.read_at(length, offset), 31))
                found.append(
                    (
                        headers["WARC-Record-ID"][len("<urn:page:") : -1] or None,
                        int(headers["X-Payload-Length"]),
                        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                        headers["WARC-Type"],
                        headers.get("WARC-Refers-To", "<urn:page:>")[len("<urn:page:") : -1] or None,
                        headers["WARC-Target-URI"],
                        payload,
                    )
                )
            yield pd.DataFrame(found, columns=[c.split()[0] for c in columns.split(", ")])

    columns = (
        "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, "
        "payload binary"
    )
    lines = directory.select("file", "offset", "length").repartition("file", "offset").mapInPandas(unpack, PLACE)
    lines = stored(lines, "record-places")
    size = lines.agg(F.sum("length")).first()[0] or 0
    tasks = max(directory.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BYTES_PER_TASK))
    ordered = lines.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    ids = {c: F.col(c).cast("long") for c in ("page_id", "refers_to")}
    return ordered.mapInPandas(read, columns).withColumns(ids)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record; responses' payloads are digested anew."""
    folder = run_folder(spark, "web-archive")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_archive(write_archive(read_table(spark, data_dir, "pages"), folder), folder)
    response = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(response, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
d AS (SELECT page_id, octet_length(payload) AS payload_bytes, sha1(payload) AS payload_digest FROM p),
h AS (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS head FROM d)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> head THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> head THEN head END AS refers_to
FROM h
"""
