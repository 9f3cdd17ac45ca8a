"""A delay queue that redelivers rows to a stream, each at its own deadline.

A small auxiliary stream holds pending rows as keyed state, with one timer per row, and writes them out when
they are due. The main stream reads that directory alongside its topics. It is therefore triggered even when
the topics are idle, remains the only writer of its tables, and keeps adaptive query execution (AQE), which a
stateful operator would disable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillworks.filesystem import Folder
from tillworks.schemas import Columns, to_ddl
from tillworks.session import get_parallelism
from tillworks.sources.versions import VersionedFolder

# Kept low because every trigger processes every state partition.
MAX_STATE_PARTITIONS = 16
TRIGGER_INTERVAL = "1 second"

_PENDING_ROW_SCHEMA = "row string, deadline bigint"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class DelayQueue:
    """Queues rows with the given `columns` under `path`. Deadlines are wall-clock times, unaffected by restarts."""

    def __init__(self, spark: SparkSession, path: str, columns: Columns) -> None:
        self._spark = spark
        self._columns = columns
        self._checkpoint = f"{path}/timers"
        self._arrivals, self._due = (
            VersionedFolder(spark, f"{path}/{name}") for name in ("arrivals", "due")
        )

    def admit(self, df: DataFrame, delay: timedelta | None) -> None:
        """Enqueue rows for redelivery after `delay`. If it is None, they are due immediately and need no timer."""
        deadline = F.unix_millis(F.current_timestamp()) + (
            delay or timedelta()
        ) // timedelta(milliseconds=1)
        pending = df.select(
            F.to_json(F.struct(*self._columns), _TIMESTAMP_FORMAT_OPTIONS), deadline
        ).toDF("row", "deadline")
        _append(self._due if delay is None else self._arrivals, pending)

    def due(self) -> DataFrame:
        """Return a stream of the rows that have reached their deadline, with at-least-once delivery."""
        due_df = _read_pending_stream(self._spark, self._due)
        return due_df.select(
            F.from_json("row", to_ddl(self._columns), _TIMESTAMP_FORMAT_OPTIONS).alias(
                "row"
            )
        ).select("row.*")

    def start_timers(self) -> StreamingQuery:
        return self._start(at_once=False, processingTime=TRIGGER_INTERVAL)

    def release_all(self) -> None:
        """Flush all rows left pending by a previous run, regardless of their deadlines."""
        if self._arrivals.committed():
            # Re-enqueue the rows: a key needs input to be processed before its timeout, and only new files
            # trigger a batch.
            _append(self._arrivals, self.waiting())
            self._start(at_once=True, availableNow=True).awaitTermination()

    def waiting(self) -> DataFrame:
        """Return each pending `row` in the state store as JSON, with its `deadline` in epoch milliseconds."""
        if not Folder(self._spark, f"{self._checkpoint}/commits").names():
            return self._spark.createDataFrame([], _PENDING_ROW_SCHEMA)
        state = self._spark.read.format("statestore").load(self._checkpoint)
        return state.select("key.row", "value.groupState.deadline")

    def _start(self, at_once: bool, **trigger: str | bool) -> StreamingQuery:
        session = self._spark.newSession()
        session.conf.set(
            "spark.sql.shuffle.partitions",
            min(get_parallelism(self._spark), MAX_STATE_PARTITIONS),
        )
        session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", not at_once)
        due_df = (
            _read_pending_stream(session, self._arrivals)
            .groupBy("row")
            .applyInPandasWithState(
                _make_timer_handler(at_once),
                _PENDING_ROW_SCHEMA,
                "deadline bigint",
                "update",
                GroupStateTimeout.ProcessingTimeTimeout,
            )
        )
        writer = due_df.writeStream.outputMode("update").trigger(**trigger)
        return writer.foreachBatch(lambda df, _: _append(self._due, df)).start(
            checkpointLocation=self._checkpoint
        )


@dataclass(frozen=True)
class QueryWithTimers:
    """A streaming query and its delay queue's timer query, which are stopped together."""

    query: StreamingQuery
    timers: StreamingQuery

    def stop(self) -> None:
        self.query.stop()
        self.timers.stop()

    def awaitTermination(self) -> None:
        """Block until either query terminates, then stop both and propagate any failure."""
        try:
            while not (
                self.query.awaitTermination(1) or self.timers.awaitTermination(1)
            ):
                continue
        finally:
            self.stop()


def _make_timer_handler(at_once: bool) -> Callable[..., Iterator[pd.DataFrame]]:
    def emit_when_due(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_deadlines = (
            []
            if state.hasTimedOut
            else [int(pdf["deadline"].min()) for pdf in pdf_iter]
        )
        deadline = min([*new_deadlines, *(state.getOption or ())])
        remaining_ms = deadline - state.getCurrentProcessingTimeMs()
        if at_once or remaining_ms <= 0:
            state.remove()
            yield pd.DataFrame({"row": [key[0]], "deadline": [deadline]})
        else:
            state.update((deadline,))
            state.setTimeoutDuration(remaining_ms)

    return emit_when_due


def _read_pending_stream(spark: SparkSession, folder: VersionedFolder) -> DataFrame:
    return spark.readStream.schema(_PENDING_ROW_SCHEMA).parquet(
        f"{folder.path}/*-messages"
    )


def _append(folder: VersionedFolder, df: DataFrame) -> None:
    df.persist()
    try:
        if df.count():
            version = folder.reserve("messages")
            df.write.parquet(version.path)
            folder.commit(version)
            folder.retire_all_but([version])
    finally:
        df.unpersist()
