"""Web pages written to WARC archives and read back.

Pages are sorted by id and payload over all files; a page may come in several
versions.  Every record is a gzip member of its
own.  A file ends when its compressed size passes a limit, is written under a
temporary name and gets its final name when complete.  A manifest lists the
complete files; readers trust only that.  Names, headers and record ids follow
from the pages, so writing the same pages again gives the same bytes, also
after a task was repeated.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.session import work_folder
from llm.common import read_table

FILE_BYTES = 256 << 20
MANIFEST = "file string, first_page long, last_page long, records long, bytes long"
_RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def record(page_id: int | None, url: str | None, html: str | None, original: int | None, date: str) -> bytes:
    """One WARC record; ``original`` names the page whose equal payload is kept.

    Record ids hold the payload's digest, so versions of a page have ids of their
    own.  A page without id gets one that follows from its url and payload."""
    payload = (html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or (f"urn:page:{page_id}" if page_id is not None else f"urn:payload:{digest}"))
    name = f"urn:page:{page_id}:{digest}" if page_id is not None else f"urn:unnumbered:{hashlib.sha1(f'{url}|{digest}'.encode('utf-8', 'replace')).hexdigest()}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}:{digest}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + body + b"\r\n\r\n"


def read_records(stream: io.BufferedIOBase):
    """(headers, block) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record ends early")
        yield headers, block


def _page_of(record_id: str) -> int | None:
    """The page a record id belongs to; None for pages without id."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]+):.*>", record_id)
    return int(found[1]) if found else None


def _writer(folder: str, file_bytes: int, date: str):
    def run(batches):
        store, root = open_folder(folder)
        task = TaskContext.get()
        temporary = f"{root}/_temporary/{task.partitionId()}-{task.taskAttemptId()}"
        store.create_dir(temporary)
        out, state, files = None, None, 0

        def close():
            out.close()
            # versions of a page may lie in several files, so its id can't name them
            name = f"pages-{task.partitionId():06d}-{files:06d}.warc.gz"
            store.move(f"{temporary}/part", f"{root}/{name}")
            return pa.record_batch([[x] for x in (name, *state)], schema=pa.schema(
                [("file", pa.string()), *((n, pa.int64()) for n in ("first_page", "last_page", "records", "bytes"))]))

        # The original of a page's payload comes as a row of its own, just before the page.
        before = None
        for b in batches:
            for page, sha, is_page, url, html, original in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if not is_page:
                    before = page, sha, original
                    continue
                if out is None:
                    out, state = store.open_output_stream(f"{temporary}/part", compression=None), [page, page, 0, 0]
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(page, url, html, before[2] if before and before[:2] == (page, sha) else None, date)) + packer.flush()
                out.write(data)
                state = [page if state[0] is None else state[0], page, state[2] + 1, state[3] + len(data)]
                if state[3] >= file_bytes:
                    yield close()
                    out, files = None, files + 1
        if out is not None:
            yield close()
        store.delete_dir(temporary)

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC files in ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id keeps the payload and the others refer to it.  Rows that share an
    id but not the payload are versions of a page, and each is treated by its own
    payload.  Null html is an empty payload; a page without url gets a name made
    from its id as target.  Rows with a null page_id always keep their payload.
    ``folder`` must be new, on storage that all executors reach."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.sha1(payload).alias("sha"), F.length(payload).alias("n")).filter((F.col("n") >= least_bytes) & F.col("page_id").isNotNull())
    copied = keys.groupBy("sha", "n").agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    revisits = keys.join(copied, ["sha", "n"]).filter("page_id < original").select("page_id", "sha", "original").distinct()
    none = F.lit(None).cast("string")
    rows = (revisits.select("page_id", "sha", F.lit(False).alias("is_page"), none.alias("url"), none.alias("html"), "original")
            .union(pages.select("page_id", F.sha1(payload), F.lit(True), "url", "html", F.lit(None).cast("long"))))
    # rows without id are dealt out by url too, as many may share a payload
    written = (rows.repartitionByRange("page_id", "sha", F.when(F.col("page_id").isNull(), F.col("url")))
               .sortWithinPartitions("page_id", "sha", "is_page", "url").mapInArrow(_writer(folder, file_bytes, date), MANIFEST))
    store, root = open_folder(folder)
    store.create_dir(root)
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of ``folder`` hold, one row per record; payloads whose
    digest doesn't match their header raise an error."""
    def run(batches):
        store, root = open_folder(folder)
        for b in batches:
            for name in b.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for head, block in read_records(io.BufferedReader(stream, 1 << 20)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"the payload of {head['WARC-Record-ID']} in {name} is damaged")
                        original = head.get("WARC-Refers-To")
                        rows.append((_page_of(head["WARC-Record-ID"]), int(http.rpartition(b"Content-Length: ")[2]), digest, head["WARC-Type"],
                                     _page_of(original) if original else None))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(spark.sparkContext.defaultParallelism, 1 + files.count() // 4), "file").mapInArrow(run, _RESULT)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what reading the archives back finds."""
    target = work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target)
