"""File-based report store that publishes each date's tables atomically.

A run writes its tables to ``runs/as_of=<date>/<run>/<table>`` and then adds a commit marker ``published/<date>/<n>``
with the location of every table for that date. Readers use the highest-numbered valid marker. Nothing is overwritten,
so an interrupted run leaves the published data unchanged. Only one writer per date is supported at a time.

Workbooks have fixed paths under ``workbooks``, because users open them directly instead of resolving markers.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import StructType

from staffgauge import storage
from staffgauge.operators.columns import quoted
from staffgauge.operators.reduce import union_tables
from staffgauge.sinks.delivery import WorkbookDestination, StagedWorkbooks
from staffgauge.sources.exports import CSV_OPTIONS, FeedError

WORKBOOKS = "workbooks"
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"},
}


class _PendingRun(NamedTuple):
    """An uncommitted run: its output path, the table entries for its commit marker, and its post-commit actions."""

    path: str
    tables: dict[str, dict]
    afterwards: ExitStack


class ReportStore:
    """Reads and writes report tables by evaluation date. A write replaces only the given date.

    ``split_by`` is an optional partition column, such as ``folder``. Partitioning makes it easy to give each
    consumer its own subfolder, at the cost of many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        split_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.split_by = split_by
        self.workbooks = WorkbookDestination(spark, f"{folder}/{WORKBOOKS}")
        self._running: dict[date, _PendingRun] = {}

    @contextmanager
    def publishing(self, as_of: date) -> Iterator[None]:
        """Atomically publish all writes for a date if the block exits without an error. Blocks may be nested."""
        if as_of in self._running:
            yield
            return
        version = max(self._marker_numbers(as_of), default=0) + 1
        run = _PendingRun(
            f"runs/as_of={as_of}/{version}-{uuid.uuid4().hex[:8]}",
            self._published(as_of),
            ExitStack(),
        )
        self._running[as_of] = run
        try:
            with run.afterwards:
                yield
                storage.write_text(
                    self.spark,
                    f"{self.folder}/published/{as_of}/{version}",
                    json.dumps(run.tables),
                )
        finally:
            del self._running[as_of]

    def write(self, table: str, as_of: date, df: DataFrame) -> DataFrame:
        """Replace a table's data for one date and return the stored rows. CSV stores nested columns as JSON."""
        if self.file_format == "csv":
            nested_columns = [
                name
                for name, dtype in df.dtypes
                if dtype.startswith(("array", "map", "struct"))
            ]
            df = df.withColumns(
                {name: to_json(quoted(name)) for name in nested_columns}
            )
        with self.publishing(as_of):
            run = self._running[as_of]
            entry = {
                "path": f"{run.path}/{table}",
                "format": self.file_format,
                "schema": df.schema.jsonValue(),
            }
            run.tables[table] = entry
            writer = df.write.options(**FORMAT_OPTIONS[self.file_format])
            writer.save(
                self.path(table, as_of), self.file_format, partitionBy=self.split_by
            )
            return self._load(entry)

    def draft_workbooks(self, as_of: date, **settings) -> StagedWorkbooks:
        """Stage workbooks for delivery right after the date's tables are published. Call inside ``publishing``."""
        run = self._running[as_of]
        run.tables[WORKBOOKS] = {"path": WORKBOOKS, "settings": settings}
        return run.afterwards.enter_context(self.workbooks.drafting())

    def workbook_settings(self, as_of: date) -> dict | None:
        """Return the settings used to stage a published date's workbooks, or None if it has no workbooks."""
        return self._published(as_of).get(WORKBOOKS, {}).get("settings")

    def withdraw(self, as_of: date, *tables: str) -> None:
        """Unpublish the given tables for a date."""
        with self.publishing(as_of):
            for table in tables:
                self._running[as_of].tables.pop(table, None)

    def read(self, table: str, as_of: date | None = None) -> DataFrame:
        """Read a table for one published date, or for all dates with an added ``as_of`` column."""
        entries = {
            day: self._published(day).get(table)
            for day in ([as_of] if as_of else self.dates())
        }
        if not any(entries.values()):
            raise FeedError(
                f"{self.folder} has no published {table} for {as_of or 'any date'}"
            )
        if as_of:
            return self._load(entries[as_of])
        return union_tables(
            self._load(entry).withColumn("as_of", lit(day))
            for day, entry in entries.items()
            if entry
        )

    def path(self, table: str, as_of: date) -> str:
        """Return a table's data path from this store's pending run, if any, or else from the published marker."""
        tables = (
            self._running[as_of].tables
            if as_of in self._running
            else self._published(as_of)
        )
        return f"{self.folder}/{tables[table]['path']}"

    def dates(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in storage.list_names(self.spark, f"{self.folder}/published")
        ]

    def tables(self, as_of: date) -> set[str]:
        return set(self._published(as_of))

    def is_complete(self, as_of: date) -> bool:
        """Return whether all required report tables are published for a date."""
        return {"person_detail", "store_summary", "store_pivot"} <= self.tables(as_of)

    def unused_runs(self, as_of: date) -> list[str]:
        """List the paths of a date's superseded and failed runs. A retention job may delete them between runs."""
        referenced_paths = {
            entry["path"].rpartition("/")[0]
            for entry in self._published(as_of).values()
        }
        date_path = f"runs/as_of={as_of}"
        run_paths = (
            f"{date_path}/{name}"
            for name in storage.list_names(self.spark, f"{self.folder}/{date_path}")
        )
        return [
            f"{self.folder}/{run_path}"
            for run_path in run_paths
            if run_path not in referenced_paths
        ]

    def _load(self, entry: dict) -> DataFrame:
        path = f"{self.folder}/{entry['path']}"
        file_format = entry["format"]
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.load(
            path, file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def _marker_numbers(self, as_of: date) -> list[int]:
        names = storage.list_names(self.spark, f"{self.folder}/published/{as_of}")
        return [int(name) for name in names if name.isdigit()]

    def _published(self, as_of: date) -> dict[str, dict]:
        for version in sorted(self._marker_numbers(as_of), reverse=True):
            # Skip truncated markers, which fail to parse as JSON.
            with suppress(json.JSONDecodeError):
                return json.loads(
                    storage.read_text(
                        self.spark, f"{self.folder}/published/{as_of}/{version}"
                    )
                )
        return {}
