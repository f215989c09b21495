"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting them.

Each stage (package members, index entries, records) returns a DataFrame that can be filtered
before the next stage. Large packages are split across multiple tasks.
"""

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    floor,
    from_json,
    get,
    inline,
    lit,
    raise_error,
    regexp_extract,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.llm import zip_directory
from airloom.llm.arrays import BATCH_BYTES
from airloom.llm.staging import stage_to_parquet
from airloom.llm.task_files import open_file

PAGE_ID_HEADER = "Page-ID"

# Input split size. Records that start in the same split of a package are read by the same task.
_SPLIT_BYTES = 2 << 20

_INDEX_NAME = r"^indexes/.*\.cdxj?(\.gz)?$"
_ARCHIVE_NAME = r"^archive/(.*\.warc(\.gz)?)$"

_MEMBERS_SCHEMA = "package string, name string, method long, data_offset long, stored_size long, size long"
_RECORDS_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def find_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `.wacz` files in a directory, returning their paths as `package`."""
    reader = spark.read.format("binaryFile")
    files = reader.load(directory, pathGlobFilter="*.wacz", recursiveFileLookup=True)
    return files.select(col("path").alias("package"))


def list_members(packages: DataFrame) -> DataFrame:
    """Return one row per `zip_directory.Member` of each `package`. Null paths are skipped."""
    paths = packages.select("package").dropna()
    return stage_to_parquet(
        _repartition_for_io(paths, "package")
        .distinct()
        .mapInArrow(_read_member_batches, _MEMBERS_SCHEMA)
    )


def read_indexes(members: DataFrame) -> DataFrame:
    """Return `url`, `timestamp`, `mime`, `package`, `position` and `length` per indexed record.

    Fails rather than silently skipping data if a package has archives but no index, or if an
    entry does not point to a valid range in an archive stored without ZIP compression.
    """
    name = col("name")
    indexes = members.where(name.rlike(_INDEX_NAME))
    archives = members.where(name.rlike(_ARCHIVE_NAME))
    if unindexed := archives.join(indexes, "package", "anti").first():
        raise ValueError(f"{unindexed.package} has no index")

    # A CDXJ line consists of a sort key, a timestamp and a JSON object.
    lines = _repartition_for_io(indexes, "package", "name").mapInArrow(
        _read_index_lines, "package string, line string"
    )
    parts = split("line", " ", 3)
    schema = "url string, mime string, filename string, offset string, length string"
    entries = lines.where(col("line").rlike(r"^[^!\s]")).select(
        "package",
        "line",
        get(parts, 1).alias("timestamp"),
        inline(array(from_json(coalesce(get(parts, 2), lit("{}")), schema))),
    )
    files = archives.withColumn("filename", regexp_extract(name, _ARCHIVE_NAME, 1))
    offset, length = (
        col(col_name).try_cast("long") for col_name in ("offset", "length")
    )
    is_in_bounds = (offset >= 0) & (length > 0) & (offset + length <= col("size"))
    is_stored = col("method") == zip_directory.STORED
    range_error = raise_error(
        concat_ws(" ", "package", lit("has no stored range for"), "line")
    )
    position = when(is_stored & is_in_bounds, col("data_offset") + offset).otherwise(
        range_error
    )
    return entries.join(files, ["package", "filename"], "left").select(
        "url",
        "timestamp",
        "mime",
        "package",
        position.alias("position"),
        length.alias("length"),
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch and parse the plain or gzip-compressed record for each index entry.

    Returns `package`, `position`, `record_id`, `record_type`, `refers_to` (a record id), `page_id`,
    `url`, `date`, `http_headers` and `payload` (the raw body). Missing fields are null. A corrupt
    record raises an error.
    """
    ranges = entries.select("package", "position", "length")
    splits = _repartition_for_io(
        ranges, "package", floor(col("position") / _SPLIT_BYTES)
    )
    sorted_ranges = splits.sortWithinPartitions("package", "position")
    return sorted_ranges.mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORDS_SCHEMA)
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all indexed records in the given packages. See `read_records` for the schema."""
    return read_records(read_indexes(list_members(packages)))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an `original` struct holding `columns` from the response each revisit refers to.

    The struct is null for non-revisit records and when the response is missing from `records`.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = records.where(is_revisit).join(
        originals.dropDuplicates(["refers_to"]), "refers_to", "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _repartition_for_io(df: DataFrame, *keys) -> DataFrame:
    """Repartition small but I/O-heavy rows, which Spark would otherwise coalesce into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _read_member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch["package"].to_pylist():
            try:
                with open_file(package) as file:
                    members = [
                        member._asdict() for member in zip_directory.iter_members(file)
                    ]
            except ValueError as error:
                raise ValueError(f"{package}: {error}") from error
            if members:
                yield pa.RecordBatch.from_pylist(
                    [{"package": package, **row} for row in members]
                )


class _InflateStream(io.RawIOBase):
    """A readable stream that decompresses a deflated ZIP member."""

    def __init__(self, source: pa.NativeFile):
        self._stored = source
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._stored.read(1 << 16)
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ValueError("damaged ZIP file: a member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index in (row for batch in batches for row in batch.to_pylist()):
        with open_file(index["package"]) as file:
            stream = file.get_stream(index["data_offset"], index["stored_size"])
            if index["method"] == zip_directory.DEFLATED:
                stream = io.BufferedReader(_InflateStream(stream))
            elif index["method"] != zip_directory.STORED:
                raise ValueError(
                    f"{index['package']}: {index['name']} has an unknown compression"
                )
            if index["name"].endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            text = io.TextIOWrapper(stream, "utf-8", newline="\n")
            while lines := text.readlines(BATCH_BYTES):
                yield pa.record_batch(
                    {"package": [index["package"]] * len(lines), "line": lines}
                )


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (row for batch in batches for row in batch.to_pylist())
    for package, package_rows in groupby(ranges, itemgetter("package")):
        with open_file(package) as file:
            for _, split_rows in groupby(
                package_rows, lambda row: row["position"] // _SPLIT_BYTES
            ):
                byte_ranges = [
                    (row["position"], row["position"] + row["length"])
                    for row in split_rows
                ]
                base_offset = byte_ranges[0][0]
                data = file.read_at(
                    max(end for _, end in byte_ranges) - base_offset, base_offset
                )
                records = [
                    _parse_record(
                        data[start - base_offset : end - base_offset], package, start
                    )
                    for start, end in byte_ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _parse_record(raw: bytes, package: str, position: int) -> dict:
    try:
        record = raw if raw.startswith(b"WARC/") else gzip.decompress(raw)
        head, _, body = record.partition(b"\r\n\r\n")
        unfolded = (
            head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        content_length = int(headers["content-length"])
        if not record.startswith(b"WARC/") or len(body) < content_length:
            raise ValueError("not a whole WARC record")
    except (ValueError, KeyError, OSError, EOFError, zlib.error) as error:
        raise ValueError(
            f"{package}: damaged record at byte {position}: {error}"
        ) from error
    http_headers = None
    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = http_head.decode("latin-1")
    page_id = headers.get(PAGE_ID_HEADER.lower())
    return {
        "package": package,
        "position": position,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "refers_to": headers.get("warc-refers-to"),
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "http_headers": http_headers,
        "payload": payload,
    }
