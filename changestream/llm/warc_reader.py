"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

Reading has three stages: packages, index entries and records. Each returns a DataFrame that can be filtered
before the next. An index entry points to a byte range of the package, so many tasks can read one large package
in parallel, and records filtered out by URL or timestamp are never read.
"""

import itertools
import json
import posixpath
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changestream.llm import storage, tasks, zip_directory
from changestream.operators.skew import salted_lookup_join
from changestream.sources import files
from changestream.workspace import materialize_as_table

# Name of the table in which the writer lists a folder's packages.
MANIFEST = "manifest"

# The zlib ``wbits`` value that selects the gzip format.
GZIP_WBITS = 16 + zlib.MAX_WBITS

_MEMBER_SCHEMA = (
    "package string, name string, method int, offset long, stored_size long, size long"
)
_INDEX_ENTRY_SCHEMA = (
    "package string, url string, timestamp string, offset long, length long"
)
_RECORD_SCHEMA = (
    "package string, offset long, record_id string, record_type string, page_id string, url string, date string, "
    "refers_to_record string, stated_digest string, payload binary"
)

# Records in the same byte range of this size are read sequentially by one task.
_READ_RANGE_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's manifest, falling back to all ``.wacz`` and ``.zip`` files under it."""
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        filename = F.substring_index("package", "/", -1)
        manifest_df = spark.read.schema("package string").parquet(
            f"{folder}/{MANIFEST}"
        )
        return manifest_df.select(
            F.concat(F.lit(files.qualify_path(spark, folder) + "/"), filename).alias(
                "package"
            )
        )
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("package"))


def read_members(packages: DataFrame) -> DataFrame:
    """Return the ``name``, compression ``method`` and byte range of every member of each package."""
    return _map_packages(
        _repartition_packages(packages),
        lambda file, _rows: zip_directory.read_directory(file),
        _MEMBER_SCHEMA,
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return every CDXJ index entry, with the ``offset`` and ``length`` of its record within the package.

    Null paths are skipped and duplicate paths are read once. A corrupt package fails the job with an error
    that names it, as does a package with a WARC file that is ZIP-compressed or not indexed.
    """
    return _map_packages(
        _repartition_packages(packages),
        lambda file, _rows: _read_index_entries(file),
        _INDEX_ENTRY_SCHEMA,
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read each entry's record. ``payload`` is the archived block without HTTP headers, or null for a revisit."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = entries.select("package", "offset", "length").dropna()
    partitioned_ranges = ranges.repartition(
        num_partitions, "package", F.floor(F.col("offset") / _READ_RANGE_BYTES)
    )

    def read_ranges(file: pa.NativeFile, rows: Iterable[dict]) -> Iterator[tuple]:
        return (
            (row["offset"], *_parse_record(file.read_at(row["length"], row["offset"])))
            for row in rows
        )

    records = _map_packages(
        partitioned_ranges.sortWithinPartitions("package", "offset"),
        read_ranges,
        _RECORD_SCHEMA,
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its original response, whose page id is added as ``refers_to``.

    These columns stay null if the response is not in ``records``. The input is scanned three times.
    """
    inherited_cols, join_key = list(inherited_cols), F.coalesce(
        "refers_to_record", "record_id"
    ).alias("referred")
    revisit_counts = records.groupBy(F.col("refers_to_record").alias("record_id")).agg(
        F.count("*").alias("revisits")
    )
    responses = records.select(
        "record_id", F.struct("page_id", *inherited_cols).alias("original")
    ).join(revisit_counts, "record_id")
    originals = materialize_as_table(
        responses.dropDuplicates(["record_id"]).withColumnRenamed(
            "record_id", "referred"
        )
    )
    keyed_records = records.select("*", join_key)
    joined = salted_lookup_join(
        keyed_records,
        originals,
        "referred",
        uses="revisits",
        spread_by="record_id",
        how="left",
    )
    filled_cols = {
        name: F.coalesce(name, f"original.{name}") for name in inherited_cols
    }
    refers_to = F.when(F.col("refers_to_record").isNotNull(), F.col("original.page_id"))
    return joined.withColumns({**filled_cols, "refers_to": refers_to}).drop(
        "referred", "original", "revisits"
    )


def _repartition_packages(packages: DataFrame) -> DataFrame:
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )


def _map_packages(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Open each package once per group of consecutive rows, apply ``read_fn`` and prepend the path to each result."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in itertools.groupby(rows, itemgetter("package")):
            with storage.open_random_access(package) as file:
                try:
                    yield from (
                        (package, *result) for result in read_fn(file, package_rows)
                    )
                except (ValueError, KeyError, zlib.error) as error:
                    raise ValueError(f"Cannot read {package}: {error}") from error

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in iter_results(batches):
            buffer.append(result)
            buffer_bytes += sum(
                len(value) if isinstance(value, (str, bytes)) else 8 for value in result
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return tasks.map_batches(df, process_partition, schema)


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple]:
    members = zip_directory.read_directory(file)
    archives = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    unindexed = {name for name, archive in archives.items() if archive.size}
    for index in (
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ):
        blocks = zip_directory.stream_member(file, index)
        for line in _iter_entry_lines(
            zip_directory.inflate(blocks, GZIP_WBITS)
            if index.name.endswith(".gz")
            else blocks
        ):
            _, timestamp, entry_json = line.decode().split(" ", 2)
            entry = json.loads(entry_json)
            name, offset, length = (
                posixpath.basename(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            archive = archives[name]
            if (
                archive.method != zip_directory.STORED
                or not 0 <= offset < offset + length <= archive.size
            ):
                raise ValueError(f"{archive.name} is not stored as its index says")
            unindexed.discard(name)
            yield entry.get("url"), timestamp, archive.offset + offset, length
    if unindexed:
        raise ValueError(f"no index mentions {', '.join(sorted(unindexed))}")


def _iter_entry_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the entry lines of an index, skipping blank lines and metadata lines that start with ``!``."""
    remainder = b""
    for block in itertools.chain(blocks, [b"\n"]):
        *lines, remainder = (remainder + block).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _parse_record(raw_bytes: bytes) -> tuple:
    record = (
        raw_bytes
        if raw_bytes.startswith(b"WARC/")
        else zlib.decompress(raw_bytes, GZIP_WBITS)
    )
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(fields["content-length"]):
        raise ValueError("an index entry does not cover a whole WARC record")
    payload = body[: int(fields["content-length"])]
    is_revisit = fields["warc-type"] == "revisit"
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    header_values = [
        fields.get(f"warc-{name}")
        for name in ("record-id", "type", "page-id", "target-uri", "date")
    ]
    refers_to = fields.get("warc-refers-to") if is_revisit else None
    return (
        *header_values,
        refers_to,
        fields.get("warc-payload-digest"),
        None if is_revisit else payload,
    )
