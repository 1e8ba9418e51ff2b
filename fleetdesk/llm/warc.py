"""Web pages as WARC archives, written in shards and read back.

Shards are ranges of page ids, cut by a histogram of the data, so the same pages
always give the same files. Each task sorts one shard, writes each record as a gzip
member and starts a new file when the compressed size reaches its limit. Files are
written under temporary names; Spark keeps the manifest rows of one attempt per task,
and only the files it names get their final names. Readers go by the manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.llm.common import int_array, stored
from fleetdesk.sources.tables import write_table

#: Payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100

SHARD_BYTES = 32 << 20
FILE_BYTES = 256 << 20
BINS = 4096

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"


def _record(page: dict, date: str) -> bytes:
    """One record with fresh headers and digests. A revisit has the HTTP headers only."""
    body = _HTTP.format(page["n"]).encode() + (page["payload"] or b"")
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or f"urn:page:{page['page_id']}")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if page['first'] is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(body).hexdigest()}",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
    ]
    if page["first"] is not None:
        headers += [f"WARC-Refers-To: <urn:page:{page['first']}>", f"WARC-Profile: {_PROFILE}"]
    headers.append(f"Content-Length: {len(body)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _shards(records: DataFrame, shard_bytes: int) -> tuple[int, int, list[int]]:
    """First id, ids per bin, and the shard of each bin, each about ``shard_bytes`` large."""
    low, high = records.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return 0, 1, [0] * BINS
    width = (high - low) // BINS + 1
    sizes = records.groupBy(F.floor((F.col("page_id") - low) / width).alias("bin")).agg(F.sum(F.col("n") + 500).alias("n"))
    found = {r["bin"]: r["n"] for r in sizes.collect()}
    shards, before = [], 0
    for k in range(BINS):
        shards.append(before // shard_bytes)
        before += found.get(k, 0)
    return low, width, shards


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write (page_id, url, html) to new archives under ``folder`` and return the manifest:
    file, records, bytes, sha256.

    Of equal payloads of ``REVISIT_BYTES`` or more the page with the smallest id holds the
    text and the others refer to it. A null html is an empty payload, a null url becomes
    the page's own name, rows without page_id are left out. A repeated page_id gives a
    record each. ``date`` goes into every record, so that equal input gives equal files."""
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), "url", html.alias("payload"), F.sha2(html, 256).alias("digest"), F.length(html).alias("n")
    )
    repeated = stored(
        records.filter(F.col("n") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_pages"))
        .filter("_pages > 1")
        .select("digest", "_first"),
        "repeated-payloads",
    )
    low, width, shards = _shards(records, shard_bytes)
    bins = F.floor((F.col("page_id") - low) / width).cast("int")
    first = F.when(F.col("_first") < F.col("page_id"), F.col("_first"))
    ranged = (
        records.join(repeated, "digest", "left")
        .withColumn("first", first)
        .withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))
        .withColumn("shard", F.get(int_array(shards), bins))
        .select("shard", "page_id", "url", "payload", "digest", "n", "first")
        .repartitionById(shards[-1] + 1, "shard")
        .sortWithinPartitions("page_id", "url", "digest")
    )
    root = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, files = uuid.uuid4().hex, []
        out, name = None, None

        def close() -> None:
            out.close()
            files[-1]["sha256"] = files[-1]["sha256"].hexdigest()

        for batch in batches:
            for page in batch.to_pylist():
                if out is None or files[-1]["bytes"] >= file_bytes:
                    if out is not None:
                        close()
                    name = f"pages-{page['shard']:06d}-{len(files):04d}.warc.gz"
                    store, path = fs.FileSystem.from_uri(f"{root}/temporary/{name}.{attempt}")
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    files.append(
                        {"file": name, "temporary": f"{name}.{attempt}", "records": 0, "bytes": 0, "sha256": hashlib.sha256()}
                    )
                member = gzip.compress(_record(page, date), 6, mtime=0)
                out.write(member)
                files[-1]["sha256"].update(member)
                files[-1]["records"] += 1
                files[-1]["bytes"] += len(member)
        if out is not None:
            close()
            yield pa.RecordBatch.from_pylist(files)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, source = fs.FileSystem.from_uri(f"{root}/temporary/{row['temporary']}")
                _, target = fs.FileSystem.from_uri(f"{root}/{row['file']}")
                if store.get_file_info(source).type != fs.FileType.NotFound:
                    store.move(source, target)
            yield batch

    written = stored(ranged.mapInArrow(write, _MANIFEST), "warc-files")
    write_table(written.mapInArrow(commit, _MANIFEST).drop("temporary"), f"{root}/manifest")
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def _read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive."""
    while line := stream.readline():
        if line.strip():
            headers = {}
            while header := stream.readline().strip():
                name, _, value = header.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, stream.read(int(headers["content-length"]))


def read_warc(manifest: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Records of the archives that ``manifest`` names: page_id, payload_bytes,
    payload_digest, record_type, refers_to, url, and with ``payloads`` the payload
    (null for revisits). A digest or record count that doesn't hold stops the job."""
    root = folder.rstrip("/")
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
        + ", payload binary" * payloads
    )

    def page(urn: str) -> int:
        return int(urn.strip("<>").rpartition(":")[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(f"{root}/{file['file']}")
            rows, size, count = [], 0, 0
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in _read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    whole = headers["warc-type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{file['file']}: {headers['warc-record-id']} has another payload digest")
                    row = {
                        "page_id": page(headers["warc-record-id"]),
                        "payload_bytes": int(http.lower().rpartition(b"content-length:")[2]),
                        "payload_digest": digest,
                        "record_type": headers["warc-type"],
                        "refers_to": None if whole else page(headers["warc-refers-to"]),
                        "url": headers["warc-target-uri"],
                    }
                    rows.append(row | ({"payload": payload if whole else None} if payloads else {}))
                    size, count = size + len(payload) * payloads + 200, count + 1
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
            if count != file["records"]:
                raise ValueError(f"{file['file']} has {count} records, not {file['records']}")
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("url", pa.string()),
            *([("payload", pa.binary())] if payloads else []),
        ]
    )
    files = manifest.select("file", "records")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)
