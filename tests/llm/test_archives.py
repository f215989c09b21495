"""Tests for writing and reading ZIP packages of WARC records. All pages are synthetic."""

import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airloom.llm import archive_reader, archive_writer, queries, zip_directory
from tests.llm.corpora import make_df

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
WARC_LIKE_CONTENT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nPK\x05\x06\x00" * 5
ROWS = [
    (7, "http://a.example/1", WARC_LIKE_CONTENT),
    (3, "http://a.example/ b\r\nWARC-Type: x", WARC_LIKE_CONTENT),
    (2**40, None, WARC_LIKE_CONTENT),
    (10, "", "x" * 99),
    (11, "http://b.example/", "x" * 99),
    (0, "http://b.example/ü", "é" * 50),
    (13, "http://b.example/ü", "é" * 50),
    (14, "http://c.example/", None),
    (15, "http://c.example/", ""),
    (16, "http://d.example/", "long " * 3_000_000),
]


def warc_record(number):
    block = b"HTTP/1.1 200 OK\r\n\r\nbody %d" % number
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    )
    return header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def write_third_party_package(
    path, index_name="index.cdxj", archive_method=zipfile.ZIP_STORED, cut=0
):
    """Write a package as a third-party tool might, with uncompressed records and a compressed index."""
    records = [warc_record(number) for number in range(3)]
    index = b"!meta 0 {}\n"
    offset = 0
    for number, record in enumerate(records):
        entry = {
            "url": f"u{number}",
            "offset": str(offset),
            "length": len(record) - cut,
        }
        index += f"key 2024 {json.dumps(entry | {'filename': 'a.warc'})}\n".encode()
        offset += len(record)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", b"".join(records), archive_method)
        content = gzip.compress(index) if index_name.endswith(".gz") else index
        package.writestr(f"indexes/{index_name}", content, zipfile.ZIP_DEFLATED)


def test_round_trip_query_returns_metadata_for_every_page(spark, tmp_path):
    pq.write_table(
        pa.table(list(zip(*ROWS)), schema=PAGE_SCHEMA), tmp_path / "pages.parquet"
    )
    original_ids = {7: 3, 2**40: 3, 13: 0}
    expected = set()
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        warc_type = "revisit" if page_id in original_ids else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.add(
            (page_id, len(payload), digest, warc_type, original_ids.get(page_id))
        )
    actual = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_packages_preserve_payloads_and_are_valid_zip_files(spark, tmp_path):
    rows = [
        *ROWS[:-1],
        ROWS[0],
        ROWS[1],
        (None, "http://e.example/", WARC_LIKE_CONTENT),
    ]
    output_dir = tmp_path / "with space"
    archive_writer.write_packages(make_df(spark, rows, PAGE_SCHEMA), str(output_dir))
    records = archive_reader.read_packages(
        archive_reader.find_packages(spark, str(output_dir))
    )
    actual = archive_reader.resolve_revisits(records).collect()
    payloads = Counter(
        (row.page_id, bytes((row.original or row).payload)) for row in actual
    )
    assert payloads == Counter(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert {"about:blank", "http://a.example/%20b%0D%0AWARC-Type:%20x"} < {
        row.url for row in actual
    }
    for path in output_dir.iterdir():
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages = archive_writer.write_packages(
        make_df(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert archive_reader.read_packages(packages).collect() == []


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_lists_members_of_zip_and_zip64_archives(tmp_path, monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"a": b"first member", "ü/b": b"", "c": b"PK\x01\x02" * 50}
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        package.comment = b"PK\x05\x06 is also in this rather long comment"
        for name, content in contents.items():
            package.writestr(name, content)
    data = (tmp_path / "x.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == (zip64_limit == 10)
    members = zip_directory.iter_members(pa.BufferReader(data))
    assert {m.name: data[m.data_offset :][: m.stored_size] for m in members} == contents
    with pytest.raises(ValueError, match="cut off"):
        list(zip_directory.iter_members(pa.BufferReader(data[:-3])))


@pytest.mark.parametrize("index_name", ["index.cdxj", "index.cdx.gz"])
def test_reads_single_record_using_third_party_index(spark, tmp_path, index_name):
    write_third_party_package(tmp_path / "x.wacz", index_name)
    members = archive_reader.list_members(
        archive_reader.find_packages(spark, str(tmp_path))
    )
    entries = archive_reader.read_indexes(members).filter("url = 'u1'")
    assert [row.payload for row in archive_reader.read_records(entries).collect()] == [
        b"body 1"
    ]


@pytest.mark.parametrize(
    ("flaw", "message"),
    [
        ({"index_name": "other.txt"}, "has no index"),
        ({"archive_method": zipfile.ZIP_DEFLATED}, "no stored range"),
        ({"cut": 8}, "damaged record"),
    ],
)
def test_unreadable_package_raises_error(spark, tmp_path, flaw, message):
    write_third_party_package(tmp_path / "x.wacz", **flaw)
    with pytest.raises(Exception, match=message):
        archive_reader.read_packages(
            archive_reader.find_packages(spark, str(tmp_path))
        ).collect()
