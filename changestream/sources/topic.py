"""Event topic backed by Kafka or by a Parquet folder that emulates it.

Both implementations read and write messages with the :data:`changestream.schemas.MESSAGE` schema. With
``from_latest``, a new consumer skips existing messages. A consumer that has a checkpoint
always resumes from it. ``options`` are passed to Spark's Kafka connector or file source.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import schemas
from changestream.sources import files

_KAFKA_SCHEME = "kafka://"

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Messages keep the partition and offset assigned by their publisher."""

    path: str
    from_latest: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently on the topic as a batch."""
        return (
            spark.read.schema(schemas.MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a message stream for the consumer that stores its progress in ``checkpoint``."""
        messages = files.stream_folder(
            spark, self.path, schemas.MESSAGE, **self.options
        )
        skipped_files_path = f"{checkpoint}/skipped-files"
        if (
            files.get_or_create_marker(
                spark,
                f"{checkpoint}/subscribed-from",
                lambda: self._subscribe(spark, skipped_files_path),
            )
            != "latest"
        ):
            return messages
        skipped_files = spark.read.schema("file STRING").parquet(skipped_files_path)
        return (
            messages.withColumn("file", F.col(_FILE_PATH_COLUMN))
            .join(skipped_files, "file", "left_anti")
            .drop("file")
        )

    def create(self, spark: SparkSession) -> None:
        """Create the topic folder so it can be read before any message is published."""
        files.make_folder(spark, self.path)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append messages idempotently: republishing the same ``batch`` is a no-op."""
        files.append_once(
            messages.select(*schemas.ARRIVAL_ORDER, "value"), self.path, batch
        )

    def _subscribe(self, spark: SparkSession, skipped_files_path: str) -> str:
        """Return a new consumer's starting position, first saving a table of any files it should skip.

        Modification times are unreliable here: a file may be written long before it is moved into the topic.
        """
        if self.from_latest and not files.exists(spark, skipped_files_path):
            existing_files = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(self.path)
            )
            files.write_atomically(
                existing_files.select(F.col(_FILE_PATH_COLUMN).alias("file")),
                skipped_files_path,
            )
        return "latest" if self.from_latest else "earliest"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    from_latest: bool = True
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently on the topic as a batch."""
        reader = spark.read.format("kafka").options(
            **self._connection(), subscribe=self.name
        )
        return from_kafka_records(reader.load())

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a message stream. Spark itself saves the starting offsets in the consumer's ``checkpoint``."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.subscription()).load()
        )

    def subscription(self) -> dict[str, str]:
        """Return the options for the Kafka streaming source."""
        starting_offsets = "latest" if self.from_latest else "earliest"
        return {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            **self._connection(),
        }

    def create(self, spark: SparkSession) -> None:
        """Do nothing: topics are managed on the broker."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish messages with at-least-once delivery: Kafka cannot deduplicate a retried ``batch``."""
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records.

    The broker assigns its own offsets, so the publisher's offset is preserved in a ``source_id`` header.
    """
    source_id = F.col("msg_offset").cast("string").cast("binary")
    header = F.struct(F.lit("source_id").alias("key"), source_id.alias("value"))
    return messages.select("value", F.array(header).alias("headers"))


def open_topic(
    address: str,
    from_latest: bool | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other address.

    Unless ``from_latest`` is set, Kafka starts from the latest offsets and a folder from the earliest message.
    """
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, from_latest is True, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, not {address!r}")
    return KafkaTopic(servers, name, from_latest is not False, options or {})
