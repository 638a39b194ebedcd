"""Message sources and document sinks backed by Kafka topics or directories."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, least, when

from slicemeter.functions.times import seconds_to_timestamp
from slicemeter.operators.documents import parse_documents
from slicemeter.schemas import MESSAGES
from slicemeter.sources import folders
from slicemeter.sources.store import append_delivery, read_deliveries
from slicemeter.sources.tables import write_in_arrival_order

# Default topics for raw input messages and published windows.
INPUT_TOPIC = "network.data.ingested"
OUTPUT_TOPIC = "network.data.processed"

# Kafka's ``timestampType`` value for broker-assigned timestamps.
_LOG_APPEND_TIME = 1


class DocumentSink(Protocol):
    """A destination for published windows."""

    def publish(self, documents: DataFrame, delivery_id: str) -> None:
        """Publish the ``value`` column. Retries use the same ``delivery_id``."""


@dataclass(frozen=True)
class DocumentFolder:
    """A directory of UTF-8 text, one document per line. Each delivery is written exactly once."""

    path: str

    def publish(self, documents: DataFrame, delivery_id: str) -> None:
        """Append the documents unless this delivery is already committed."""
        append_delivery(documents, self.path, delivery_id, file_format="text")

    def read(self, spark: SparkSession, *, masked: bool = False) -> DataFrame:
        """Read all published documents as nested windows with a ``delivery`` column."""
        lines_df = read_deliveries(spark, self.path, "value string", file_format="text")
        return parse_documents(lines_df, masked=masked)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    LIMIT_PER_CORE = 100_000

    def subscribe(
        self, spark: SparkSession, since: int | None = None, limit: int | None = None
    ) -> DataFrame:
        """Stream messages from the latest offset, or from ``since`` (epoch seconds) if given.

        The starting position applies only to the first run; restarts resume from the checkpoint.
        A micro-batch reads at most ``limit`` messages, split across partitions according to lag.
        """
        start = (
            {"startingOffsets": "latest"}
            if since is None
            else _starting_timestamp_options(since)
        )
        rate_limit = {} if limit is None else {"maxOffsetsPerTrigger": str(limit)}
        options = self._options(subscribe=self.name, **start, **rate_limit)
        return kafka_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def history(self, spark: SparkSession, before: int) -> DataFrame:
        """Read the retained messages with timestamps earlier than ``before`` (epoch seconds)."""
        options = self._options(subscribe=self.name, endingTimestamp=str(before * 1000))
        return kafka_messages(spark.read.format("kafka").options(**options).load())

    def publish(self, documents: DataFrame, delivery_id: str) -> None:
        """Publish each document as an unkeyed message. Retries resend messages (at-least-once)."""
        documents.write.format("kafka").options(**self._options(topic=self.name)).save()

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }


def _starting_timestamp_options(since: int) -> dict[str, str]:
    return {
        "startingTimestamp": str(since * 1000),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def kafka_messages(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema, using the partition offset as the ID.

    Unless the topic uses ``LogAppendTime``, producers set the timestamps. These are capped at the
    read time so that a producer's clock skew cannot close the windows of every series early.
    """
    read_at = when(col("timestampType") != _LOG_APPEND_TIME, current_timestamp())
    return df.select(
        col("offset").alias("message_id"),
        col("partition").alias("topic_partition"),
        least("timestamp", read_at).alias("arrived_at"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """An input topic for brokerless setups: numbered Parquet segments in a shared directory."""

    path: str
    subscriber: str = "slicemeter"

    LIMIT_PER_CORE = 4

    def produce(self, messages: DataFrame, file_count: int | None = None) -> None:
        """Append messages as a new segment of ``file_count`` files (default: one per core)."""
        spark = messages.sparkSession
        segment_path = f"{self.path}/segment={len(folders.children(spark, self.path))}"
        cores = spark.sparkContext.defaultParallelism
        write_in_arrival_order(messages, segment_path, file_count or cores)

    def subscribe(
        self, spark: SparkSession, since: int | None = None, limit: int | None = None
    ) -> DataFrame:
        """Stream messages produced after the first subscription, or from ``since`` (epoch seconds).

        A micro-batch reads at most ``limit`` files.
        """
        folders.create(spark, self.path)
        rate_limit = {} if limit is None else {"maxFilesPerTrigger": limit}
        reader = spark.readStream.schema(f"{MESSAGES}, segment int").options(
            **rate_limit
        )
        messages = reader.parquet(self.path)
        if since is None:
            return messages.filter(col("segment") >= self._first_segment(spark)).drop(
                "segment"
            )
        return messages.filter(col("arrived_at") >= seconds_to_timestamp(since)).drop(
            "segment"
        )

    def history(self, spark: SparkSession, before: int) -> DataFrame:
        """Read the messages that arrived earlier than ``before`` (epoch seconds)."""
        folders.create(spark, self.path)
        messages = spark.read.schema(MESSAGES).parquet(self.path).drop("segment")
        return messages.filter(col("arrived_at") < seconds_to_timestamp(before))

    def _first_segment(self, spark: SparkSession) -> int:
        marker = f"{self.path}/_subscribers/{self.subscriber}"
        return int(
            folders.get_or_create_marker(
                spark, marker, len(folders.children(spark, self.path))
            )
        )
