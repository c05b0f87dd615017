"""Utilities for reading feeds as file streams and writing streams to output tables.

These streams use no watermarks, because late-arriving rows must never be dropped. On restart, Spark replays
the interrupted micro-batch, so every batch handler is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwright.errors import CardwrightError
from cardwright.operators.grouping import union_all
from cardwright.session import temporary_settings
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, locate_table, read_rows, read_table
from cardwright.sources.outputs import AppendOnlyTable
from cardwright.sources.scratch import ScratchSpace
from cardwright.sources.specs import TableSpec
from cardwright.sources.workspace import Workspace
from cardwright.streaming.state import StreamTable

# Receives the micro-batch, its batch ID, and a scratch directory that is deleted after the batch.
BatchHandler = Callable[[DataFrame, int, ScratchSpace], None]

BACKLOG_BATCHES = 3
BYTES_PER_STATE_PARTITION = 256 * 2**20
POLL_SECONDS = 1

# Keep state on disk in RocksDB and upload only the changelog to the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream.

    By default, the stream processes the available files in about three batches and terminates. With
    ``every_seconds``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    every_seconds: int | None = None


CATCH_UP_TRIGGER = TriggerConfig()


class StreamJob:
    """Manages a job's streaming queries. Rerunning with the same output directory resumes from its checkpoints."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: Folders,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self._workspace = Workspace(spark, input_dir, output_dir)
        self._pace = pace
        self._backlog_bytes = 0
        self._queries: list[StreamingQuery] = []

    def feed(self, spec: TableSpec) -> DataFrame:
        """Read a feed as a stream with its declared schema. A directory is monitored; a single file is replayed."""
        spark = self._workspace.spark
        source, _ = locate_table(spark, self._workspace.input_dir, spec)
        files = spark.read.schema(spec.ddl).parquet(str(source)).inputFiles()
        if files:
            validated_df = read_rows(spark, self._workspace.input_dir, spec)
            if not source.is_folder():
                source = self._land(validated_df, source, spec)
                files = spark.read.schema(spec.ddl).parquet(str(source)).inputFiles()
        self._backlog_bytes += source.size()

        reader = spark.readStream.schema(spec.ddl)
        if self._pace.files_per_batch or not self._pace.every_seconds:
            reader.option(
                "maxFilesPerTrigger",
                self._pace.files_per_batch or _batch_size(len(files)),
            )
        return reader.parquet(str(source))

    def seed(self, spec: TableSpec) -> DataFrame:
        """Stream an entire stored table in the first batch to bootstrap Spark's state store."""
        spark = self._workspace.spark
        input_dir = self._workspace.input_dir
        source, _ = locate_table(spark, input_dir, spec)
        marker = self._workspace.folder / f"seeds/{spec.name}"
        if not marker.exists():
            marker.create_text(str(source))
        elif marker.read_text() != str(source):
            raise CardwrightError(
                f"this stream began from {marker.read_text()}; use a new output folder for {source}"
            )
        self._backlog_bytes += source.size()
        # Spark can only stream a single file through a glob pattern.
        parent_dir, _, name = str(source).rpartition("/")
        path = str(source) if source.is_folder() else f"{parent_dir}/{{{name}}}"
        return spark.readStream.schema(
            read_table(spark, input_dir, spec).spec.ddl
        ).parquet(path)

    def feeds(self, *specs: TableSpec) -> DataFrame:
        """Union several feeds into one stream. Use :func:`select_feed_rows` to extract one feed from a batch."""
        return union_all(
            self.feed(spec).withColumn("feed", F.lit(spec.name)) for spec in specs
        )

    def spread_state(self, factor: int) -> None:
        """Scale the number of state partitions per byte by ``factor`` for the inputs registered so far."""
        self._backlog_bytes *= factor

    def table(self, name: str, initial_df: DataFrame) -> StreamTable:
        """Return an output table that is updated by each batch."""
        return StreamTable(self._workspace.table(name), initial_df)

    def log(
        self,
        name: str,
        ddl: str,
        key_columns: Sequence[str],
        partition_by: str | None = None,
    ) -> AppendOnlyTable:
        """Return an append-only output table."""
        return AppendOnlyTable(
            self._workspace.folder / name, ddl, key_columns, partition_by
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        stateful: bool = False,
    ) -> None:
        """Start a query that passes new and updated rows to ``handler``. Set ``stateful`` if it uses the state store."""
        spark = self._workspace.spark
        interval = self._pace.every_seconds

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchSpace(spark) as scratch:
                # Spark commits state when a batch is evaluated, so a stateful batch must be evaluated exactly once.
                handler(
                    scratch.keep(batch_df) if stateful else batch_df, batch_id, scratch
                )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
        writer = (
            writer.trigger(processingTime=f"{interval} seconds")
            if interval
            else writer.trigger(availableNow=True)
        )
        # The number of state partitions is fixed by the query's first run.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            self._backlog_bytes // BYTES_PER_STATE_PARTITION,
        )
        settings = (
            {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
            if stateful
            else {}
        )
        with temporary_settings(spark, settings):
            self._queries.append(
                writer.start(
                    checkpointLocation=str(
                        self._workspace.folder / f"checkpoints/{name}"
                    )
                )
            )

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others."""
        try:
            active_queries = self._queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in self._queries:
                query.stop()

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        stateful: bool = False,
    ) -> None:
        """Start a query and wait for all of the job's queries to terminate."""
        self.start(name, stream_df, handler, stateful)
        self.wait()

    def _land(self, df: DataFrame, source: Location, spec: TableSpec) -> Location:
        """Split a single-file feed into landing files, preserving row order. Runs once per version of the file."""
        landing_dir = self._workspace.folder / f"landing/{spec.name}"
        marker = landing_dir / f"_landed-{source.size()}-{source.modified_at()}"
        if not marker.exists():
            df.write.option("maxRecordsPerFile", _batch_size(df.count())).parquet(
                str(landing_dir), "append"
            )
            marker.create_text(str(source))
        return landing_dir


def select_feed_rows(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select one feed's rows from a batch of :meth:`StreamJob.feeds`."""
    return batch_df.filter(F.col("feed") == spec.name).select(spec.column_names)


def deduplicate_events(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream using Spark's state store.

    Spark shuffles all duplicates of a row to one task without map-side deduplication, so each Arrow batch is
    deduplicated first. This prevents a repeatedly redelivered row from stalling the stream.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def track_row_changes(stream_df: DataFrame) -> DataFrame:
    """Emit ``new`` and ``old`` structs for each ``id`` whose latest row by ``seq_no`` changed in the batch.

    ``old`` is null for a new id. A null seq_no sorts lowest, and rows with a null id are ignored. The state store
    holds each id's versions with their batch timestamps. Deduplicating before and after the shuffle leaves
    about one version per id per batch.
    """

    def keep_latest_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([("seq_no", "descending")])
            _, latest_indices = np.unique(
                sorted_batch["id"].dictionary_encode().indices, return_index=True
            )
            yield sorted_batch.take(latest_indices)

    latest_df = stream_df.filter("id IS NOT NULL").mapInArrow(
        keep_latest_per_id, stream_df.schema
    )
    latest_df = latest_df.repartition("id").mapInArrow(
        keep_latest_per_id, stream_df.schema
    )
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    version = F.struct(
        "seq_no",
        *stream_df.drop("id", "seq_no").columns,
        F.current_timestamp().alias("batch"),
    )
    previous_versions = F.filter(
        "versions", lambda v: v["batch"] != F.current_timestamp()
    )
    return (
        latest_df.withColumn("version", version)
        .groupBy("id")
        .agg(F.collect_list("version").alias("versions"))
        .select(
            "id",
            F.array_max("versions").alias("new"),
            F.array_max(previous_versions).alias("old"),
        )
        .filter("old IS NULL OR NOT new.seq_no <=> old.seq_no")
    )


def collect_partition_dates(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct dates as partition value strings. Low cardinality keeps the result small."""
    return [
        day
        for (day,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


def _batch_size(backlog_size: int) -> int:
    return max(1, math.ceil(backlog_size / BACKLOG_BATCHES))
