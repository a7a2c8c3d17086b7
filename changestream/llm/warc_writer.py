"""Archive web pages as WARC records in ZIP packages that follow the WACZ layout.

Each package contains a WARC file, a sorted CDXJ index and a ``datapackage.json``. Records are gzipped
individually and the WARC file is stored without further compression, so each record can be read by byte range.
"""

import hashlib
import itertools
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm import storage, tasks
from changestream.llm.warc_reader import GZIP_WBITS, MANIFEST
from changestream.operators.skew import salted_lookup_join
from changestream.sources import files
from changestream.workspace import Steps

_ARCHIVE_FILENAME = "data.warc.gz"

# Packages are also capped by record count because the index is sorted in memory.
_MAX_RECORDS_PER_PACKAGE = 200_000


def write_packages(
    pages: DataFrame,
    folder: str,
    min_dedup_bytes: int = 1000,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the manifest.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest id becomes a response
    and the others become revisits of it. Smaller payloads are always responses. A null ``html`` becomes an empty
    payload, a missing URL defaults to ``urn:page:<id>``, and invalid URI characters are percent-encoded. Duplicate
    rows produce duplicate records, a row with a null id is always a response, and other columns are ignored.

    The manifest is also saved in the folder. It is the source of truth for which packages are valid, because
    retried tasks may leave orphan files.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Small payloads get a per-page join key that cannot match a digest, so their duplicates do not cause skew.
    page_key = F.unhex(F.hex(F.xxhash64("page_id", "url")))
    join_key = F.when(
        F.length(payload) >= min_dedup_bytes, F.unhex(F.sha2(payload, 256))
    ).otherwise(page_key)
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        join_key.alias("content"),
    )
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    with Steps(spark) as steps:
        payload_groups = keyed_pages.filter(
            F.length("payload") >= min_dedup_bytes
        ).groupBy("content")
        payload_stats = payload_groups.agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        originals = steps.save(payload_stats.filter(F.col("copies") > 1))
        refers_to = F.when(
            F.col("original.page_id") != F.col("page_id"), F.col("original")
        ).alias("original")
        joined = salted_lookup_join(
            keyed_pages,
            originals,
            "content",
            uses="copies",
            spread_by="page_id",
            how="left",
        )
        records = joined.select("page_id", "url", "payload", refers_to)
        write_partition = partial(_write, folder, package_bytes, capture_time)
        manifest_df = tasks.map_batches(
            records, write_partition, "package string, records long"
        )
        manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest_df.schema).parquet(f"{folder}/{MANIFEST}")


def _write(
    folder: str,
    package_bytes: int,
    capture_time: datetime,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        with storage.create(uri) as stream, zipfile.ZipFile(stream, "w") as package:
            record_count = _fill_package(
                package,
                itertools.chain([first_page], pages),
                package_bytes,
                capture_time,
            )
        yield pa.record_batch({"package": [uri], "records": [record_count]})


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    package_bytes: int,
    capture_time: datetime,
) -> int:
    """Write pages until the package reaches its size or record limit, and return the number written."""
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with package.open(f"archive/{_ARCHIVE_FILENAME}", "w", force_zip64=True) as archive:
        for page in itertools.islice(pages, _MAX_RECORDS_PER_PACKAGE):
            compressor = zlib.compressobj(1, wbits=GZIP_WBITS)
            record = (
                compressor.compress(_serialise_record(page, date)) + compressor.flush()
            )
            archive.write(record)
            checksum.update(record)
            entry = {
                "url": _target_uri(page),
                "filename": _ARCHIVE_FILENAME,
                "offset": size,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            size += len(record)
            if size >= package_bytes:
                break
    index = "".join(sorted(index_lines)).encode()
    package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
    contents = [
        ("archive", _ARCHIVE_FILENAME, size, checksum),
        ("indexes", "index.cdxj", len(index), hashlib.sha256(index)),
    ]
    resources = [
        {
            "name": name,
            "path": f"{directory}/{name}",
            "bytes": length,
            "hash": f"sha256:{digest.hexdigest()}",
        }
        for directory, name, length, digest in contents
    ]
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _serialise_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).hexdigest()
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a record written by another task."""
    capture_key = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the URL's SORT-friendly (SURT) index key: reversed host labels followed by the path, lowercased."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
