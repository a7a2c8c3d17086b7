"""Round-trip tests for web archives, and ZIP reader tests against the standard library. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from changestream.llm import queries, warc_reader, zip_directory
from changestream.llm.tables import TABLE_SCHEMAS
from changestream.llm.warc_writer import write_packages
from tests.sql_comparison import assert_same_result

LARGE_HTML = "<p>é\r\n\r\nWARC/1.1\r\nPK\x05\x06</p>" * 60
PAGES = [
    (1, "https://www.example.org/a", LARGE_HTML),
    (9, "https://example.org/b c\r\nWARC-Type: revisit", LARGE_HTML),
    (4, None, LARGE_HTML),
    (2, "https://example.org/a", "é" * 499 + "x"),
    (3, "https://example.org/a", "é" * 499 + "x"),
    (5, "", "é" * 500),
    (6, "https://example.org/ü", "é" * 500),
    (7, "https://example.org/null", None),
    (8, "https://example.org/empty", ""),
    (10, "https://example.org/long", "long " * 2_000_000),
]


def read_warc_records(spark, folder):
    return warc_reader.read_records(
        warc_reader.read_indexes(warc_reader.list_packages(spark, str(folder)))
    )


def write_third_party_package(
    path, method=zipfile.ZIP_STORED, index_name="indexes/index.cdx.gz"
):
    """Write a package as a third-party tool might, with an uncompressed WARC file and a multi-member gzip index."""
    template = "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{0}\r\nContent-Length: 3\r\n\r\n{0}\r\n\r\n"
    records = [template.format(word).encode() for word in ("one", "two")]
    entries = [
        {
            "filename": "a.warc",
            "offset": str(n * len(records[0])),
            "length": len(records[0]),
        }
        for n in (0, 1)
    ]
    lines = ["!meta 0 {}\n", *(f"key 2024 {json.dumps(entry)}\n" for entry in entries)]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            index_name, b"".join(gzip.compress(line.encode()) for line in lines)
        )
        package.writestr("archive/a.warc", b"".join(records), method)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    contents = {
        "a": b"x" * 100,
        "ü/b": b"",
        "c": bytes(range(256)) * 20_000,
        "d": b"small",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is not the end of the directory when it is in a comment"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "c" else zipfile.ZIP_STORED,
            )
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.read_directory(file)
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    assert {
        member.name: b"".join(zip_directory.stream_member(file, member))
        for member in members
    } == contents
    assert [member.size for member in members] == [
        len(content) for content in contents.values()
    ]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"no package at all" * 9])
def test_rejects_invalid_zip_files(content):
    with pytest.raises(ValueError):
        zip_directory.read_directory(pa.BufferReader(content))


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[1], (None, None, LARGE_HTML)]
    pages = spark.createDataFrame(rows, TABLE_SCHEMAS["pages"]).withColumns(
        {"payload": F.lit(1), "original": F.lit(2)}
    )
    manifest = write_packages(
        pages.coalesce(1), str(tmp_path / "a b"), package_bytes=1_500
    )
    assert manifest.count() > 2 and manifest.agg(F.sum("records")).first()[0] == len(
        rows
    )
    records = warc_reader.resolve_revisits(
        read_warc_records(spark, tmp_path / "a b")
    ).collect()
    assert sorted(
        ((row.page_id, row.payload.decode()) for row in records), key=str
    ) == sorted(((page_id, html or "") for page_id, _, html in rows), key=str)
    assert {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    } == {1: 9, 4: 9, 5: 6}
    assert all(
        row.stated_digest == f"sha1:{hashlib.sha1(row.payload).hexdigest()}"
        for row in records
    )
    for path in (tmp_path / "a b").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_ignores_orphaned_package_from_failed_task(spark, tmp_path):
    write_packages(
        spark.createDataFrame(PAGES[:1], TABLE_SCHEMAS["pages"]), str(tmp_path)
    )
    (tmp_path / "left.wacz").write_bytes(next(tmp_path.glob("*.wacz")).read_bytes())
    assert read_warc_records(spark, tmp_path).count() == 1


def test_reads_third_party_packages(spark, tmp_path):
    write_third_party_package(tmp_path / "other.zip")
    records = read_warc_records(spark, tmp_path).select("url", "payload")
    assert sorted(records.collect()) == [("urn:one", b"one"), ("urn:two", b"two")]
    members = warc_reader.read_members(warc_reader.list_packages(spark, str(tmp_path)))
    assert [row.name for row in members.collect()] == [
        "indexes/index.cdx.gz",
        "archive/a.warc",
    ]


@pytest.mark.parametrize(
    "flaw", [{"method": zipfile.ZIP_DEFLATED}, {"index_name": "notes.txt"}]
)
def test_unreadable_records_fail_the_job(spark, tmp_path, flaw):
    write_third_party_package(tmp_path / "flawed.wacz", **flaw)
    with pytest.raises(PythonException, match="Cannot read .*flawed.wacz"):
        read_warc_records(spark, tmp_path).collect()


@pytest.mark.parametrize("rows", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(spark, sample_tables, tmp_path, rows):
    data_dir = sample_tables
    file_pattern = "pages.parquet"
    if rows is not None:
        data_dir = tmp_path
        file_pattern = "pages.parquet/*.parquet"
        spark.createDataFrame(rows, TABLE_SCHEMAS["pages"]).write.parquet(
            str(tmp_path / "pages.parquet")
        )
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / file_pattern)).create_view("pages")
    assert_same_result(
        queries.archive_round_trip(spark, str(data_dir)),
        connection.sql(queries.ARCHIVE_ROUND_TRIP_SQL),
    )
