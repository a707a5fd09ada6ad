"""Deliver workbooks to stable paths: ``<location>/folder=<name>/<file name>``.

A run first writes all its workbooks under temporary names in its own staging directory, then renames each to its
target path. Readers therefore see a complete file, either old or new, and a run that fails while writing leaves the
targets unchanged. A failure during the renames leaves some folders with the previous output until the next delivery.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, split_part

from staffgauge import storage
from staffgauge.functions.text import matches_glob
from staffgauge.operators.reduce import union_tables
from staffgauge.session import get_shuffle_partitions
from staffgauge.sinks.workbooks import Sheet, workbook_folder_name, write_workbooks
from staffgauge.sources.files import LISTING_SCHEMA, list_files
from staffgauge.sources.xlsx import MAX_ROWS

STAGING_PREFIX = "_drafts-"


class StagedWorkbooks:
    """Workbooks staged by a single run, pending delivery when it completes."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._root = storage.qualify_path(spark, location).rstrip("/")
        self._folder = f"{location}/{STAGING_PREFIX}{uuid.uuid4().hex}"
        self._moves: list[DataFrame] = []

    def write(
        self,
        workbooks_df: DataFrame,
        sheets: Sequence[Sheet],
        file_name: str,
        max_rows: int = MAX_ROWS,
    ) -> DataFrame:
        """Stage workbooks with ``write_workbooks`` and return its result with ``uri`` set to each target path."""
        staged_df = write_workbooks(
            workbooks_df, sheets, self._folder, f"{uuid.uuid4().hex}.draft", max_rows
        )
        parent_dir = split_part("uri", lit("/"), lit(-2))
        target_uri = concat(
            lit(f"{self._root}/"), parent_dir, lit(f"/{quote(file_name)}")
        )
        self._moves.append(
            staged_df.filter("uri IS NOT NULL").select(
                col("uri").alias("draft"), target_uri.alias("uri")
            )
        )
        return staged_df.withColumn("uri", target_uri)

    def deliver(self) -> None:
        if self._moves:
            moves_df = union_tables(self._moves).repartition(
                get_shuffle_partitions(self._spark), "uri"
            )
            moves_df.mapInArrow(_move_staged_files, "uri string").write.format(
                "noop"
            ).mode("append").save()

    def discard(self) -> None:
        """Delete this run's staging directory, including any undelivered files."""
        fs, path = storage.task_file_system(
            storage.qualify_path(self._spark, self._folder)
        )
        with suppress(OSError):
            fs.delete_dir(path)


class WorkbookDestination:
    """An output location whose workbooks can be listed and read without any run metadata."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def path(self, folder: str, file_name: str) -> str:
        return f"{self.location}/{workbook_folder_name('folder', folder)}/{file_name}"

    @contextmanager
    def drafting(self) -> Iterator[StagedWorkbooks]:
        """Deliver the workbooks staged in the ``with`` block only if it succeeds. Other files are left untouched."""
        staged_workbooks = StagedWorkbooks(self.spark, self.location)
        try:
            yield staged_workbooks
            staged_workbooks.deliver()
        finally:
            staged_workbooks.discard()

    def files(self, pattern: str) -> DataFrame:
        """Recursively list files whose name matches ``pattern``, with their input ``folder`` and relative ``path``."""
        if not storage.exists(self.spark, self.location):
            return self.spark.createDataFrame([], f"{LISTING_SCHEMA}, path string")
        return (
            list_files(self.spark, self.location, deep=True)
            .withColumns(
                {
                    "path": expr(
                        "IF(folder = '.', file_name, folder || '/' || file_name)"
                    ),
                    "folder": expr(
                        "try_url_decode(regexp_extract(folder, '^folder=(.*)'))"
                    ),
                    "file_name": expr("split_part(file_name, '/', -1)"),
                }
            )
            .filter(matches_glob(col("file_name"), pattern))
        )

    def abandoned_drafts(self) -> list[str]:
        """List staging directories orphaned by killed runs. A retention job may delete them between runs."""
        names = storage.list_names(self.spark, self.location, f"{STAGING_PREFIX}*")
        return [f"{self.location}/{name}" for name in names]


def _move_staged_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for move in batch.to_pylist():
            (fs, staged_path), (_, target_path) = map(
                storage.task_file_system, (move["draft"], move["uri"])
            )
            # Skip files already moved by an earlier attempt, so task retries are idempotent.
            if (
                fs.get_file_info(staged_path).is_file
                or not fs.get_file_info(target_path).is_file
            ):
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(staged_path, target_path)
        yield batch.select(["uri"])
