"""Web pages as WARC archives: written in shards, committed through a manifest, and read back.

Pages are sorted by page_id over the shards; a shard starts a new file when the compressed size
passes a limit. Every record is its own gzip member. A task writes under a temporary name that no
other attempt shares; only files that finished tasks report are renamed and listed. The same pages
give the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxcast.llm.tables import saved
from paxcast.session import work_dir
from paxcast.sources.tables import read_table

LEAST_SHARED_BYTES = 1000  # shorter payloads are always stored
ROLL_BYTES = 64 << 20
MANIFEST = "file string, temporary string, bytes long, records long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+|^/", "file:///", path))


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.UUID(bytes=hashlib.sha256(f'{page_id} '.encode() + digest).digest()[:16], version=4).urn}>"


def _record(page: dict, refers_to: int | None, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    digest = hashlib.sha1(payload).digest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response", "WARC-Record-ID": _record_id(page["page_id"], digest), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        head["Page-ID"] = page["page_id"]
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": refers_to}
    head |= {"WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a page with a larger id has too."""
    large = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    heads = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(heads, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write a record per page into ``folder`` and return the manifest of the files.

    Of pages with equal payloads of 1000 bytes or more, that with the largest page_id is stored as a
    response, the others as revisits that refer to it. Null html is an empty payload. Pages without
    an id are stored as responses. Other columns than page_id, url and html are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    revisits = saved(_revisits(pages), "revisits")
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    notes = revisits.select("page_id", F.lit(0), F.lit(None).cast("string"), F.lit(None).cast("string"), "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        store.create_dir(f"{root}/temporary")
        shard, attempt, number, out = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, None
        size = count = 0
        notes_of: tuple[int | None, dict[str, int]] = (None, {})

        def close() -> pa.RecordBatch:
            out.close()
            name = f"pages-{shard:06d}-{number:04d}"
            return pa.RecordBatch.from_pylist([{"file": f"{name}.warc.gz", "temporary": f"temporary/{name}-{attempt}", "bytes": size, "records": count}])

        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    if notes_of[0] != row["page_id"]:
                        notes_of = (row["page_id"], {})
                    if row["kind"] == 0:
                        notes_of[1][row["digest"]] = row["refers_to"]
                        continue
                    refers_to = notes_of[1] and notes_of[1].get(hashlib.sha1((row["html"] or "").encode()).hexdigest())
                    record = _record(row, refers_to if notes_of[1] else None, date)
                    if out is None:
                        out = store.open_output_stream(f"{root}/temporary/pages-{shard:06d}-{number:04d}-{attempt}", compression=None)
                    out.write(record)
                    size, count = size + len(record), count + 1
                    if size >= roll_bytes:
                        yield close()
                        out, size, count, number = None, 0, 0, number + 1
        if out is not None:
            yield close()

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{root}/{row['temporary']}").type == fs.FileType.File:  # else an earlier attempt renamed it
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['file']}")
            yield batch

    written = saved(rows.union(notes).repartitionByRange("page_id").sortWithinPartitions("page_id", "kind", "url", "html")
                    .mapInArrow(write, MANIFEST), "archives-written")
    return saved(written.mapInArrow(commit, MANIFEST).drop("temporary"), "archives")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """A row per record of the listed files: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A stored payload that doesn't match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _place(folder)
        for name in (n for batch in batches for n in batch["file"].to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                rows = []
                while file.readline():
                    head = dict(line.split(": ", 1) for line in iter(lambda: file.readline().decode().rstrip("\r\n"), ""))
                    http, _, payload = file.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
                    file.read(4)
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
                    if head["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} is damaged")
                    rows.append((int(head["Page-ID"]) if "Page-ID" in head else None, int(http.rpartition(b" ")[2]), digest.hex(), head["WARC-Type"],
                                 int(head["Refers-To-Page-ID"]) if "Refers-To-Page-ID" in head else None))
                    if len(rows) == 10_000:
                        yield _page_rows(rows)
                        rows = []
                yield _page_rows(rows)

    files = manifest.select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, PAGES)


def _page_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in PAGES.split(", ")])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives hold."""
    path = work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, folder, "pages"), path), path)
