"""Base classes for streaming jobs: topic subscription, checkpointing and batch IDs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.scratch import short_lived_scratch
from tillworks.session import configure_session
from tillworks.sources.tables import Tables
from tillworks.sources.topics import TopicSource


class StreamJob(ABC):
    topics: ClassVar[tuple[str, ...]]

    def seed(self, tables: Tables) -> None:
        """Initialize the job's state from existing tables. Subsequent calls are no-ops."""

    def prepare(self, raw_messages: DataFrame) -> DataFrame:
        """Apply streaming transformations to the messages before they reach `process`."""
        return raw_messages

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch. After a failure, it is retried with the same rows and `batch_id`."""

    def start(
        self, source: TopicSource, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every `interval`, or running until caught up if it is None."""
        stream_df = self.prepare(source.read_stream(self.topics))
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(
                partial(self._process_named, configure_session(stream_df.sparkSession))
            )
            .start(checkpointLocation=checkpoint_path)
        )

    def run(
        self, source: TopicSource, checkpoint_path: str, interval: str | None = None
    ) -> None:
        """Start the query and block until it terminates."""
        self.start(source, checkpoint_path, interval).awaitTermination()

    def _process_named(
        self, spark: SparkSession, batch_df: DataFrame, epoch_id: int
    ) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a batch ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch(spark):
            self.process(batch_df, f"{query_id}-{epoch_id}")


class Monitor(StreamJob):
    """A job constructed from a session and a base path, under which it maintains a single result."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read from any process while the job runs."""
