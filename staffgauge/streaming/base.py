"""Base class and shared helpers for streaming jobs."""

import logging
from abc import ABC, abstractmethod
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    collect_set,
    concat_ws,
    format_string,
    isnull,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from staffgauge.sinks.versions import KeyedTable
from staffgauge.sources.arrivals import FolderWatcher
from staffgauge.sources.exports import (
    TABLES,
    get_declared_schema,
    build_sentinel_schema,
)

log = logging.getLogger(__name__)

POLL_SECONDS = 30


def store_updates(table: KeyedTable, updates: DataFrame, batch: int) -> None:
    """Upsert one micro-batch of streaming aggregation output."""
    if not table.upsert(updates, batch):
        # The replayed batch is already committed, but Spark only updates its state store when the rows are consumed.
        updates.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoint in one folder and resume from it on restart.

    Tables are versioned by batch ID, which makes micro-batch replays idempotent.
    """

    export: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for any stream that has the columns of this job's export."""

    def folder_writer(self, watcher: FolderWatcher) -> DataStreamWriter:
        """Build the writer for watched folders. By default, it processes incoming files and ignores deletions."""
        return self.writer(watcher.stream())

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def watch(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream Parquet files from a folder using the export's declared schema.

        A file missing a required column fails the query, or is treated as empty if its feed is optional.
        """
        schema, missing_checks = build_sentinel_schema(
            self.export, StructType.fromDDL(get_declared_schema(self.export))
        )
        reader = self.spark.readStream.schema(schema)
        df = (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(input_dir)
        has_missing_columns = reduce(or_, missing_checks.values())
        missing_columns = concat_ws(
            ", ",
            *(when(is_missing, name) for name, is_missing in missing_checks.items()),
        )
        error_message = format_string(
            f"Feed {self.export} lacks %s in %s", missing_columns, "_metadata.file_name"
        )
        if any(
            table.optional for table in TABLES.values() if table.export == self.export
        ):
            flagged_df = df.withColumn(
                "problem", when(has_missing_columns, error_message)
            )
            return (
                flagged_df.observe("inputs", collect_set("problem"))
                .filter("problem IS NULL")
                .drop("problem")
            )
        return df.filter(isnull(assert_true(~has_missing_columns, error_message)))

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        return self._launch(self.writer(stream_df), trigger_interval)

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the query and await termination, logging warnings for invalid files."""
        query = self.start(stream_df, trigger_interval)
        last_logged_batch = -1
        try:
            while True:
                terminated = query.awaitTermination(POLL_SECONDS)
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_logged_batch
                        and "inputs" in progress.observedMetrics
                    ):
                        last_logged_batch = progress.batchId
                        for problem in progress.observedMetrics["inputs"][0]:
                            log.warning("%s; that file is treated as empty", problem)
                if terminated:
                    return
        finally:
            query.stop()

    def watch_folders(self, root: str, quiet_seconds: float = 0) -> FolderWatcher:
        """Create this job's watcher, which tracks files discovered in the folders under ``root``."""
        return FolderWatcher(self.spark, root, f"{self.folder}/arrivals", quiet_seconds)

    def follow_folders(
        self, root: str, trigger_interval: str | None = None, quiet_seconds: float = 0
    ) -> None:
        """Process files from ``watch_folders``. Without a trigger interval, stop once the backlog is processed."""
        watcher = self.watch_folders(root, quiet_seconds)
        watcher.poll()
        # With a Python data source, availableNow runs only one batch, which may be a replay after a restart.
        query = self._launch(
            self.folder_writer(watcher), trigger_interval or "0 seconds"
        )
        try:
            while trigger_interval and not query.awaitTermination(POLL_SECONDS):
                watcher.poll()
            query.processAllAvailable()
        finally:
            query.stop()

    def _launch(
        self, writer: DataStreamWriter, trigger_interval: str | None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
