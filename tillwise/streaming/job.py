"""Base classes for streaming jobs: storage layout, checkpointing and exactly-once processing."""

import threading
from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwise.paths import join_path
from tillwise.plans.running_totals import RunningTotals
from tillwise.schema import require_columns
from tillwise.session import (
    ADAPTIVE_ENABLED_KEY,
    SHUFFLE_PARTITIONS_KEY,
    temporary_settings,
)
from tillwise.sources.versioned import CommitLog, VersionedTable

# Keep deduplication state (message IDs) on disk instead of the heap, and checkpoint only changes.
_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root`` and resumes from them."""

    input_schema: ClassVar[StructType]
    id_column: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def compact(self) -> None:
        """Compact the output of completed micro-batches. Safe to call while the job is running."""

    def expire(self) -> list[str]:
        """Release data superseded by ``compact`` and return obsolete directories of previous runs."""
        return []

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running on ``trigger_interval`` if set.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first start. Every micro-batch, however small, opens and commits each state partition.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(require_columns(stream_df, self.input_schema)).trigger(
            **trigger
        )
        spark = stream_df.sparkSession
        # A query copies the session config on start, so the overrides are only needed until then.
        with _QUERY_START_LOCK:
            state_conf = {
                key: spark.conf.get(key, default)
                for key, default in _DEFAULT_STATE_STORE_CONF.items()
            }
            if state_partitions:
                state_conf[SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
            with temporary_settings(spark, state_conf):
                return writer.start(
                    checkpointLocation=join_path(self.root, "checkpoint")
                )

    def watch(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start the job on Parquet files arriving in ``input_dir`` or its subdirectories.

        ``max_files_per_trigger`` splits a backlog into several micro-batches, so that a failure
        replays only one of them. The entire backlog is still processed.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self.start(
            reader.parquet(input_dir, recursiveFileLookup=True),
            trigger_interval,
            state_partitions,
        )


class VersionedStreamJob(StreamJob):
    """A streaming job that commits each micro-batch as one version of its tables."""

    _first_batch_version = 0
    _output_mode = "append"
    _totals: VersionedTable | RunningTotals

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def _take_in(self, batch_df: DataFrame, version: int) -> None:
        """Write the changes from a transformed micro-batch, reading it exactly once."""

    def compact(self) -> None:
        self._totals.compact(self._log.next_version() - 1)

    def expire(self) -> list[str]:
        return self._totals.expire(self._log.next_version() - 1)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self._transform(stream_df).writeStream.outputMode(self._output_mode)
        return writer.foreachBatch(self._handle_batch)

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + self._first_batch_version
        expected_version = self._log.next_version()
        if version == expected_version:
            # Stateful streams fix the partition count, but table writes should adapt to data size.
            session_conf = {
                key: self.spark.conf.get(key)
                for key in (ADAPTIVE_ENABLED_KEY, SHUFFLE_PARTITIONS_KEY)
            }
            with temporary_settings(batch_df.sparkSession, session_conf):
                self._take_in(batch_df, version)
            self._log.commit(version)
        elif version == expected_version - 1:
            # This batch was committed but not checkpointed. Replay it only to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {self.root} does not match the tables there"
            )


class AggregateStreamJob(VersionedStreamJob):
    """A job that keeps aggregates in Spark's state store and upserts changed rows per micro-batch."""

    _output_mode = "update"
    _keys: ClassVar[tuple[str, ...]]

    @cached_property
    def _totals(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.root, "totals"), self._keys)

    def _take_in(self, batch_df: DataFrame, version: int) -> None:
        self._totals.add(batch_df, version)

    def result(self) -> DataFrame:
        """Return the latest aggregates, one row per key."""
        return self._totals.read(self._log.latest())
