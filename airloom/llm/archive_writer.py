"""Write web pages as WARC records in indexed ZIP packages (WACZ), one package per task."""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when

from airloom.llm.archive_reader import PAGE_ID_HEADER
from airloom.llm.staging import stage_to_parquet
from airloom.llm.task_files import new_file
from airloom.sources.files import Directory

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Bounds memory use: each task buffers the index of one archive member.
_RECORDS_PER_MEMBER = 100_000


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Append one record per (`page_id`, `url`, `html`) row and return the new `package` paths.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the smallest page id is written as the response and
    larger ids as revisits. Pages with a null id are always responses, and duplicate rows produce
    duplicate records. A missing URL becomes `about:blank`; spaces and control characters in URLs
    are percent-encoded.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = stage_to_parquet(
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    original_id = when(col("first_id") < col("page_id"), col("first_id"))
    records = captures.join(duplicate_digests, "digest", "left").select(
        "page_id",
        "url",
        "size",
        "digest",
        original_id.alias("original_id"),
        when(original_id.isNull(), col("payload")).alias("payload"),
    )

    output_path = Directory(pages.sparkSession, output_dir).absolute_path()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            name = f"{run_id}-{TaskContext.get().partitionId():06d}.wacz"
            with new_file(output_path, name) as stream, zipfile.ZipFile(
                stream, "w"
            ) as package:
                _write_package_contents(package, chain([first_row], rows), capture_time)
            yield pa.record_batch({"package": [f"{output_path}/{name}"]})

    return stage_to_parquet(records.mapInArrow(write_partition, "package string"))


def _write_package_contents(
    package: zipfile.ZipFile, rows: Iterator[dict], capture_time: datetime
) -> None:
    resources = []
    for member_num, first_row in enumerate(rows):
        name = f"data-{member_num}.warc.gz"
        index_lines = []
        records = _serialize_and_index_records(
            chain([first_row], islice(rows, _RECORDS_PER_MEMBER - 1)),
            name,
            capture_time,
            index_lines,
        )
        resources.append(_add_member(package, f"archive/{name}", records))
        resources.append(
            _add_member(
                package, f"indexes/index-{member_num}.cdxj", sorted(index_lines)
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its manifest entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_and_index_records(
    rows: Iterable[dict],
    filename: str,
    capture_time: datetime,
    index_lines: list[bytes],
) -> Iterator[bytes]:
    """Yield an archive member's gzipped records, appending their CDXJ lines to `index_lines`."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    offset = 0
    for row in rows:
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            row["url"] or "about:blank",
        )
        record = gzip.compress(
            _serialize_record(row, url, date), compresslevel=3, mtime=0
        )
        entry = {
            "url": url,
            "mime": "text/html" if row["original_id"] is None else "warc/revisit",
            "status": "200",
            "digest": f"sha256:{row['digest']}",
            "length": len(record),
            "offset": offset,
            "filename": filename,
        }
        index_lines.append(
            f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
        )
        offset += len(record)
        yield record


def _serialize_record(row: dict, url: str, date: str) -> bytes:
    block = _HTTP_HEAD % row["size"] + (row["payload"] or b"")
    is_revisit = row["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"], row["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(row["original_id"], row["digest"], date) if is_revisit else None
        ),
        PAGE_ID_HEADER: row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"])


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic id so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _surt_key(url: str) -> str:
    """Return the SURT sort key: the URL with its host reversed, e.g. `org,example)/path`."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:')})/{path}"
