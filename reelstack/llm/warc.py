"""Write pages to WARC archives, and find them again through a two-level capture index.

Each task appends gzip members, one per record, to an archive of its own. A payload that several
pages share is stored once, as the response of the largest page id; the others revisit it. The
captures are sorted by reversed-host URL key and stored in compressed blocks; a sparse directory
names each block's first key. A lookup searches the directory, reads one block and then the
record's byte range.

Archives live under the cluster's shared folder and are reached through Arrow file systems, so
tasks see each other's files on any store that Arrow supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.wordhash import map_batches
from reelstack.session import cut_lineage, new_run_dir

BLOCK = 1000  # captures in an index block
ARCHIVE = 1 << 30  # bytes after which a task starts another archive
DATE = "2025-01-01T00:00:00Z"  # pages carry no crawl time


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's parts in reverse, then path and query, without a fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a URL: sorted as it is
        return (url or "").strip().lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + port + ")" + path.lower()


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    response = refers_to is None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if response else b"")
    target = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if not response:
        head[6:6] = [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parse_record(member: bytes) -> dict:
    """Fields of a record read back. A response's payload is hashed again; a revisit has no payload,
    and its headers give the length and digest of the payload that it refers to."""
    head, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = fields["WARC-Type"] == "revisit"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(http.rsplit(b"Content-Length: ", 1)[1]) if revisit else len(payload)
    digest = stated if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda field: int(field.strip("<>").rsplit(":", 1)[1])
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload": None if revisit else payload.decode(),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
    }


RECORD = (
    "page_id bigint, url string, payload string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint"
)
RECORD_TYPES = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
)


def _open(folder: str):
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    return fs, root


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write all pages under ``folder``; return the captures (url key, page id, file, byte range).

    Of pages with equal payloads of at least ``least`` bytes the largest id is the response. A NULL
    html is an empty payload. Rows with a NULL page id are left out. A task that runs again writes a
    new archive, and only the captures of the run that counted point anywhere.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("body"))
    pages = pages.where("page_id IS NOT NULL")
    digests = pages.select("page_id", F.sha1("body").alias("sha"), F.octet_length("body").alias("size"))
    firsts = digests.where(F.col("size") >= least).groupBy("sha").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")
    )
    repeats = digests.join(firsts.where("n > 1"), "sha").where("page_id != response AND size >= " + str(int(least)))
    rows = pages.join(repeats.select("page_id", "response"), "page_id", "left")

    def run(batches):
        fs, root = _open(folder)
        out, name, at = None, "", 0
        for batch in batches:
            captures = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{root}/{name}", compression=None)
                    at += out.write(gzip.compress(_info(name), mtime=0))
                body = row["body"]
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                member = _record(row["page_id"], row["url"], body, digest, row["response"])
                out.write(member)
                captures.append((url_key(row["url"]), row["page_id"], name, at, len(member)))
                at += len(member)
            if captures:
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*captures), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "page_id", "file", "at", "size"])
        if out is not None:
            out.close()

    return cut_lineage(map_batches(rows, run, "key string, page_id bigint, file string, at bigint, size bigint"))


def _info(name: str) -> bytes:
    text = b"software: reelstack\r\nformat: WARC File Format 1.1\r\n"
    head = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\nWARC-Date: {DATE}\r\n"
    head += f"WARC-Filename: {name}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(text)}\r\n\r\n"
    return head.encode() + text + b"\r\n\r\n"


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into compressed blocks; return the directory, one row per block."""

    def run(batches):
        fs, root = _open(folder)
        out, name, at, waiting = None, f"captures-{uuid.uuid4().hex}.cdx", 0, []
        for last, batch in _and_last(batches):
            waiting += [] if batch is None else [list(row.values()) for row in batch.to_pylist()]
            while len(waiting) >= BLOCK or (last and waiting):
                lines, waiting = waiting[:BLOCK], waiting[BLOCK:]
                data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
                out = out or fs.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                columns = [[lines[0][0]], [lines[0][1]], [name], [at], [len(data)]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "page_id", "file", "at", "size"])
                at += len(data)
        if out is not None:
            out.close()

    ordered = captures.select("key", "page_id", "file", "at", "size").orderBy("key", "page_id")
    return cut_lineage(map_batches(ordered, run, "key string, page_id bigint, file string, at bigint, size bigint"))


def _and_last(batches):
    for batch in batches:
        yield False, batch
    yield True, None


class _Reader:
    """Byte ranges of files in a folder; keeps the files that it used last open."""

    def __init__(self, folder: str, most: int = 64):
        self.fs, self.root = _open(folder)
        self.files, self.most = {}, most

    def __call__(self, name: str, at: int, size: int) -> bytes:
        if name not in self.files:
            if len(self.files) >= self.most:
                self.files.pop(next(iter(self.files))).close()
            self.files[name] = self.fs.open_input_file(f"{self.root}/{name}")
        return self.files[name].read_at(size, at)

    def block(self, row) -> list[list]:
        return [json.loads(line) for line in zlib.decompress(self(row["file"], row["at"], row["size"])).split(b"\n")]


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """All records of the archives, block by block of the index."""

    def run(batches):
        read = _Reader(folder)
        for batch in batches:
            for block in batch.to_pylist():
                captures = sorted(read.block(block), key=lambda c: (c[2], c[3]))
                records = [parse_record(read(name, at, size)) for _, _, name, at, size in captures]
                yield pa.RecordBatch.from_pylist(records, RECORD_TYPES)

    # One task reads a few blocks; a block is at most ``BLOCK`` records.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(directory.repartition(tasks), run, RECORD)


def look_up(urls: DataFrame, directory: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """The records of each wanted URL. Each task searches the sparse directory, then reads one block
    (or the few that share the key) and the byte ranges of the records found.

    The directory has a row per ``BLOCK`` captures; it is read once per task from the driver's copy.
    """
    rows = sorted((tuple(r) for r in directory.select("key", "page_id", "file", "at", "size").toLocalIterator()))
    keys = [r[0] for r in rows]

    def run(batches):
        read = _Reader(folder)
        for batch in batches:
            records = []
            for wanted in batch.column(0).to_pylist():
                key = url_key(wanted)
                for n in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                    block = read.block(dict(zip(("file", "at", "size"), rows[n][2:])))
                    a = bisect_left(block, key, key=lambda c: c[0])
                    b = bisect_right(block, key, key=lambda c: c[0])
                    records += [parse_record(read(*capture[2:])) | {"wanted": wanted} for capture in block[a:b]]
            yield pa.RecordBatch.from_pylist(records, pa.schema([("wanted", pa.string()), *RECORD_TYPES]))

    return map_batches(urls.select(F.col(url)), run, "wanted string, " + RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to an archive, index the captures, and read all records back.

    Every fiftieth page is also looked up by its URL; ``found_by_url`` says whether it was found.
    """
    folder = new_run_dir(spark, "warc")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    directory = write_index(write_archives(pages, folder), folder)
    wanted = pages.where("page_id % 50 = 0")
    captures = look_up(wanted.select("url").distinct(), directory, folder).select("page_id").distinct()
    found = wanted.select("page_id").join(captures.withColumn("found", F.lit(True)), "page_id", "left")
    found = found.select("page_id", F.coalesce("found", F.lit(False)).alias("found_by_url"))
    return read_archives(directory, folder).drop("payload", "url").join(found, "page_id", "left")
