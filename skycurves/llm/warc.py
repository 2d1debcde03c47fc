"""Web pages as WARC archives: a deterministic sharded writer and its reader.

Pages are sorted by id within ranges of similar size, one range to a task, and written as one
gzip member per record.  A file is closed once its compressed size reaches a limit.  Ids, dates,
headers and digests follow from the pages alone, so the same pages give the same bytes; a repeated
task replaces its files with equal ones.  Files are written under temporary names and renamed when
complete, and only those that the manifest lists belong to the archive.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.llm.ranges import NO_KEY, key_ranges
from skycurves.sources import workspace

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record as a gzip member; a revisit carries the headers of the page but not its payload."""
    revisit = refers_to is not None
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class ArchiveFiles:
    """The files of one shard, rolled by compressed size."""

    def __init__(self, folder: str, limit: int):
        self.files, self.path = arrow_fs.FileSystem.from_uri(folder)
        self.limit, self.out, self.number = limit, None, 0

    def add(self, shard: int, data: bytes) -> Iterator[tuple[str, int, int, str]]:
        if self.out is None:
            self.name = f"pages-{shard:06d}-{self.number:05d}.warc.gz"
            self.hidden = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records = self.files.open_output_stream(self.hidden, compression=None), 0, 0
            self.digest = hashlib.sha256()
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)
        self.records += 1
        if self.size >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int, int, str]]:
        """Give the open file its name; yields its line of the manifest."""
        if self.out is not None:
            self.out.close()
            self.files.move(self.hidden, f"{self.path}/{self.name}")
            self.out, self.number = None, self.number + 1
            yield self.name, self.records, self.size, self.digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, date: str = DATE, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` rows to WARC files in ``folder`` and return the manifest.

    Null pages are empty payloads.  Of records with equal payloads of ``REVISIT_BYTES`` or more, the one
    with the largest id is a response and the others revisit it; rows that repeat the id of a response are
    responses too, and so is every row without id.  Different pages may share an id: a revisit's payload
    digest tells which record of the id it refers to.  An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    files, path = arrow_fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    heavy = workspace.materialize(
        pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= REVISIT_BYTES))
        .select("page_id", F.sha1(payload).alias("digest")), f"{folder}/digests")
    first = workspace.materialize(
        heavy.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
        .drop("n"), f"{folder}/originals")
    revisits = heavy.join(first, "digest").where("page_id != refers_to").select(
        "page_id", "digest", "refers_to").distinct()

    key = F.coalesce(F.col("page_id").cast("long"), F.lit(NO_KEY))
    ranges = key_ranges(pages, key, F.coalesce(F.octet_length("html"), F.lit(0)) + 300, SHARD_BYTES)
    notes = revisits.select(F.col("page_id").cast("long").alias("key"), "page_id",
                            "digest", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    rows = pages.select(key.alias("key"), "page_id",
                        F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"), "url", payload.alias("payload"))
    parts = max(len(ranges.firsts), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = ranges.numbered(rows.unionByName(notes), "key", "shard").repartition(parts, "shard").sortWithinPartitions(
        "shard", "key", F.col("payload").isNotNull(), "url", "payload")

    def write(batches):
        shard, files, noted, originals, done = None, None, None, {}, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.shard != shard:
                    done += files.close() if files else ()
                    shard, files = row.shard, ArchiveFiles(folder, file_bytes)
                if row.payload is None:
                    if noted != row.key:
                        noted, originals = row.key, {}
                    originals[row.digest] = int(row.refers_to)
                    continue
                repeats = noted == row.key and len(row.payload) >= REVISIT_BYTES
                refers_to = originals.get(hashlib.sha1(row.payload).hexdigest()) if repeats else None
                page_id = None if row.key == NO_KEY else int(row.key)
                done += files.add(int(shard), record(page_id, row.url, row.payload, refers_to, date))
        done += files.close() if files else ()
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])

    return workspace.materialize(
        dealt.mapInPandas(write, "file string, records long, bytes long, sha256 string"), f"{folder}/manifest")


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file, one record in memory at a time."""
    member, parts = zlib.decompressobj(31), []
    for chunk in chunks:
        while chunk:
            parts.append(member.decompress(chunk))
            chunk = member.unused_data
            if not member.eof:
                break
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archive files that the manifest in ``folder`` lists.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest`` (hexadecimal) and
    ``payload`` (null for revisits).  A payload that does not match its digest fails the job.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").rstrip(">")
        return int(digits) if digits else None

    def read(batches):
        for batch in batches:
            for name in batch["file"]:
                files, path = arrow_fs.FileSystem.from_uri(folder)
                out, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in records(iter(lambda: stream.read(1 << 20), b"")):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"]
                        if not revisit and _sha1(payload) != digest:
                            raise ValueError(f"{name}: damaged payload of {headers['WARC-Record-ID']}")
                        out.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
                                    number(headers.get("WARC-Refers-To")), int(http.rpartition(b": ")[2]),
                                    base64.b32decode(digest.removeprefix("sha1:")).hex(), None if revisit else payload))
                        held += len(payload)
                        if held > 8 << 20:
                            yield _frame(out)
                            out, held = [], 0
                yield _frame(out)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest",
                                            "payload"], dtype=object)
        return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    manifest = spark.read.schema("file string").parquet(f"{folder}/manifest")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(parts, "file").mapInPandas(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")
