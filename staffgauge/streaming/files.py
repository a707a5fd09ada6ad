"""Streaming jobs for incoming spreadsheet files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from staffgauge.sinks.versions import KeyedTable
from staffgauge.sources.arrivals import FolderWatcher
from staffgauge.sources.files import get_latest_snapshot, get_latest_files
from staffgauge.sources.layouts import FEED_PATTERNS
from staffgauge.sources.workbooks import DECODED_SCHEMA, FILE_COLUMNS, scan_workbooks
from staffgauge.streaming.base import StreamJob, store_updates


class SnapshotTracker(StreamJob):
    """Tracks the latest export per folder and feed, and marks a folder as ready when all feeds are present."""

    export = "workbooks"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "folder string, feed string, candidates bigint, file_id bigint, modified_at timestamp"
        self._choices = KeyedTable(
            spark, f"{folder}/choices", schema, ["folder", "feed"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_files = (
            get_latest_files(stream_df)
            .filter("feed IS NOT NULL")
            .select("*", "newest.*")
        )
        return latest_files.writeStream.outputMode("update").foreachBatch(
            partial(store_updates, self._choices)
        )

    def folder_writer(self, watcher: FolderWatcher) -> DataStreamWriter:
        """Recompute each changed folder's snapshot, falling back to the previous export if the latest is deleted."""

        def upsert_snapshot(changes: DataFrame, batch_id: int) -> None:
            self._choices.upsert(
                get_latest_snapshot(watcher.listing_after(changes)), batch_id
            )

        return watcher.changes().writeStream.foreachBatch(upsert_snapshot)

    def read(self) -> DataFrame:
        is_ready = expr(f"count(*) OVER (PARTITION BY folder) = {len(FEED_PATTERNS)}")
        return (
            self._choices.read()
            .filter("candidates > 0")
            .withColumn("folder_ready", is_ready)
        )


class WorkbookIngest(StreamJob):
    """Ingests cells from incoming workbooks and quarantines unreadable files with a failure reason.

    Cells and file outcomes share one file sink, whose commit log guarantees exactly-once ingestion of each file.
    """

    export = "workbooks"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        decoded = scan_workbooks(stream_df)
        return (
            decoded.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", f"{self.folder}/landed")
        )

    def landed(self) -> DataFrame:
        """Read all ingested rows in the schema expected by ``extract_grid`` and ``extract_file_outcomes``."""
        return self.spark.read.schema(DECODED_SCHEMA).parquet(f"{self.folder}/landed")

    def read(self) -> DataFrame:
        return (
            self.landed()
            .groupBy(*FILE_COLUMNS)
            .agg(
                expr("IF(count(reason) = 0, 'landed', 'quarantined') AS status"),
                expr("int(count(DISTINCT sheet_index)) AS sheet_count"),
                expr("count(src_row) AS row_count"),
                expr(
                    "coalesce(sum(array_size(array_compact(cells))), 0) AS cell_count"
                ),
            )
        )
