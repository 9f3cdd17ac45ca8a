"""Topic sources and sinks: Kafka, a Parquet-backed alternative, and archive replay.

All three stream `schemas.MESSAGE_SCHEMA` rows from the beginning, in bounded micro-batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import MESSAGE_SCHEMA, to_ddl
from tillworks.sources.versions import Version, VersionedFolder

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


class TopicSource(Protocol):
    def read_stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream messages from the given topics, starting at the earliest offset."""


class TopicSink(Protocol):
    def publish(self, topic: str, messages_df: DataFrame) -> int:
        """Publish (`msg_key`, `msg_value`) rows with at-least-once delivery and return the message count."""


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka source and sink. Requires Spark's `spark-sql-kafka-0-10` package on the classpath."""

    spark: SparkSession
    servers: str
    messages_per_batch: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, topics: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topics)
        )
        return from_kafka_records(reader.load())

    def publish(self, topic: str, messages_df: DataFrame) -> int:
        records_df, observation = _observe_message_count(
            messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        )
        records_df.write.format("kafka").options(
            **self._connection(), topic=topic
        ).save()
        return observation.get["messages"]

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by directories on shared storage, for deployments without a broker.

    Each `publish` call adds a versioned directory to the topic. A message's partition is the writing task's
    partition id, and the version number forms its offset's high bits, so later messages take precedence in upserts.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1_000

    def read_stream(self, topics: Sequence[str]) -> DataFrame:
        return _read_file_stream(
            self.spark, self._pattern(topics), self.files_per_batch
        )

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self._pattern(topics)
        )

    def publish(self, topic: str, messages_df: DataFrame) -> int:
        versions = VersionedFolder(self.spark, f"{self.folder}/{topic}")
        version = versions.reserve("messages")
        row_number = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        records_df, observation = _observe_message_count(
            messages_df.select(
                F.lit(topic).alias("topic"),
                "msg_key",
                "msg_value",
                F.spark_partition_id().alias("msg_partition"),
                (row_number + (version.number << _ROW_BITS)).alias("msg_offset"),
                F.current_timestamp().alias("msg_time"),
            )
        )
        records_df.write.parquet(version.path)
        versions.commit(version)
        return observation.get["messages"]

    def _pattern(self, topics: Sequence[str]) -> str:
        return f"{self.folder}/{{{','.join(topics)}}}/*-messages"


@dataclass(frozen=True)
class ArchiveReplay:
    """A source that replays archived messages as a stream, for backfills and rebuilding state.

    Messages are staged once under `folder`, unmodified, in enough files for at least `min_batches`
    micro-batches. Delivery order is not preserved, since the jobs don't depend on it.
    """

    archive: DataFrame
    folder: str
    min_batches: int = 3
    messages_per_file: int = 50_000
    max_files_per_batch: int = 4_000

    def read_stream(self, topics: Sequence[str]) -> DataFrame:
        staged_version = self.lay_out(topics)
        files_per_batch = min(int(staged_version.label), self.max_files_per_batch)
        return _read_file_stream(
            self.archive.sparkSession, staged_version.path, files_per_batch
        )

    def lay_out(self, topics: Sequence[str]) -> Version:
        """Stage the topics' files if not already staged. The version label is the number of files per batch."""
        versions = VersionedFolder(
            self.archive.sparkSession, f"{self.folder}/{'+'.join(topics)}"
        )
        if not versions.committed():
            messages_df = self.archive.filter(F.col("topic").isin(*topics))
            files_per_batch = 1 + messages_df.count() // (
                self.min_batches * self.messages_per_file
            )
            version = versions.reserve(str(files_per_batch))
            # A sale and its lines are sent close together, so partitioning by minute usually keeps them
            # in one batch. Adding the offset range spreads a burst across many files.
            partition_exprs = F.expr("unix_seconds(msg_time) div 60"), F.expr(
                "msg_offset div 10000"
            )
            messages_df.repartition(
                self.min_batches * files_per_batch, *partition_exprs
            ).write.parquet(version.path)
            versions.commit(version)
        return versions.latest()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records_df.selectExpr(
        "topic",
        "cast(key AS string) AS msg_key",
        "cast(value AS string) AS msg_value",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
    )


def open_topics(spark: SparkSession, location: str) -> KafkaTopics | FileTopics:
    """Return `KafkaTopics` for a `kafka://host:port[,host:port]` location, and `FileTopics` otherwise."""
    if location.startswith("kafka://"):
        return KafkaTopics(spark, location.removeprefix("kafka://"))
    return FileTopics(spark, location)


def open_source(spark: SparkSession, location: str, checkpoint_dir: str) -> TopicSource:
    """Open a `.parquet` archive as a replay staged next to the checkpoint, or else delegate to `open_topics`."""
    if location.rstrip("/").endswith(".parquet"):
        archive_df = spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(location)
        return ArchiveReplay(archive_df, f"{checkpoint_dir.rstrip('/')}-replay")
    return open_topics(spark, location)


def _read_file_stream(
    spark: SparkSession, path: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _observe_message_count(messages_df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return messages_df.observe(observation, F.expr("count(*) AS messages")), observation
