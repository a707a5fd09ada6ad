"""Streaming source for file arrivals and removals in watched folders.

Each poll lists the folders on the executors and aggregates the listing into a fixed number of digests. If they are
unchanged, the poll does no further I/O. Otherwise, only the folders whose digest changed are compared with their
known files, and the differences are committed as the next batch. Batch IDs serve as the stream's offsets.
"""

import json
import time
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, zeroifnull
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffgauge import storage
from staffgauge.operators.reduce import keep_last, union_tables
from staffgauge.scratch import land
from staffgauge.session import register_pickle_by_value
from staffgauge.sinks.versions import KeyedTable, VersionLog, commit_marker_path
from staffgauge.sources.balance import balance_by_size
from staffgauge.sources.files import LISTING_SCHEMA, scan_folders

ARRIVAL_SCHEMA = f"{LISTING_SCHEMA}, replaces boolean"
DIGESTS = 1024
_DIGEST_OF_FOLDER = f"int(pmod(xxhash64(folder), {DIGESTS}))"
_NAME = ["folder", "file_name"]
_STATE = ["modified_at", "size", "uri", "file_id"]


class FolderWatcher:
    """Tracks file changes in the folders under ``root`` and records them as numbered batches under ``ledger``.

    Files modified within ``quiet_seconds`` are deferred to a later poll, since a write may still be in progress.
    """

    def __init__(
        self, spark: SparkSession, root: str, ledger: str, quiet_seconds: float = 0
    ):
        self._spark = spark
        self._root = root
        self._ledger = ledger
        self._quiet_seconds = quiet_seconds
        self._batches = VersionLog(spark, f"{ledger}/batches", ARRIVAL_SCHEMA)
        self._known = KeyedTable(
            spark, f"{ledger}/known", f"part int, {LISTING_SCHEMA}", ["part", *_NAME]
        )

    def poll(self) -> bool:
        """Record new and removed files as one batch, regardless of their age. Return whether there were any.

        An overwritten file is emitted again with a new ``file_id`` and ``replaces`` set. Its previous state applies
        until the quiet period has elapsed. If a poll is interrupted at any point, the next one recovers.
        """
        digests, listing_df = self._stored_digests(), scan_folders(
            self._spark, self._root
        )
        in_quiet_period = expr(
            f"abs(double(modified_at) - {time.time()}) < {self._quiet_seconds}"
        )
        listing_df = listing_df.withColumn("resting", in_quiet_period)
        changed_buckets = [
            i
            for i, digest in enumerate(_compute_digests(listing_df))
            if digest != digests[i]
        ]
        if not changed_buckets:
            return False
        batch_id = max(self._batches.latest(), default=0)
        buckets_sql = ", ".join(map(str, changed_buckets))
        self._remember(batch_id)
        current_df = land(
            listing_df.where(f"{_DIGEST_OF_FOLDER} IN ({buckets_sql})"), "listing"
        )
        # Look up known files by digest bucket, since an emptied folder no longer appears in the listing.
        known_df = self._known.read(
            only=self._spark.sql(f"SELECT explode(array({buckets_sql})) AS part")
        )
        joined_df = current_df.join(
            known_df.selectExpr(*_NAME, "file_id AS known_id"), _NAME, "full"
        )
        changes_df = joined_df.where(
            "resting IS NOT TRUE AND file_id IS DISTINCT FROM known_id"
        ).fillna(0, "size")
        changes_df = land(
            changes_df.withColumn("replaces", isnotnull("known_id")), "arrivals"
        )
        if has_changes := not changes_df.isEmpty():
            batch_id += 1
            self._batches.commit(batch_id, balance_by_size(changes_df))
            self._remember(batch_id)
        # Recompute digests from the files actually compared, as more may have arrived since the first listing.
        current_digests = _compute_digests(current_df)
        for bucket in changed_buckets:
            digests[bucket] = current_digests[bucket]
        storage.write_text(
            self._spark,
            f"{self._ledger}/digests",
            json.dumps({"batch": batch_id, "digests": digests}),
        )
        return has_changes

    def changes(self) -> DataFrame:
        """Return a stream of all recorded changes with their ``batch`` ID. Removals have a null ``file_id``."""
        register_pickle_by_value()
        self._spark.dataSource.register(FileChangeSource)
        batches_uri = storage.qualify_path(
            self._spark, f"{self._ledger}/batches"
        ).rstrip("/")
        reader = self._spark.readStream.format(FileChangeSource.name()).option(
            "batches", batches_uri
        )
        return reader.load().withColumnRenamed("version", "batch")

    def stream(self) -> DataFrame:
        """Return a stream of added and replaced files, with partitions balanced by decoding cost."""
        return self.changes().where("file_id IS NOT NULL").drop("batch")

    def read(self) -> DataFrame:
        """Return all file arrivals so far with their ``batch`` ID."""
        return self.history().where("change != 'removed'").drop("change")

    def history(self) -> DataFrame:
        """Return every recorded ``change`` (added, replaced or removed) with its ``batch`` ID."""
        history_df = self._batches.read(
            list(self._batches.newest_first())
        ).withColumnRenamed("version", "batch")
        change_type_sql = "CASE WHEN file_id IS NULL THEN 'removed' WHEN replaces THEN 'replaced' ELSE 'added' END"
        return history_df.withColumn("change", expr(change_type_sql))

    def listing_after(self, changes_df: DataFrame) -> DataFrame:
        """List all files in the folders affected by the micro-batch ``changes_df``, as of its last poll.

        Later polls are ignored, so replays are deterministic. An empty folder yields one row with null file columns.
        """
        folders_df = land(
            changes_df.groupBy("folder").agg(F.max("batch").alias("batch")),
            "changed-folders",
        )
        batch_id = folders_df.agg(zeroifnull(F.max("batch"))).first()[0]
        folders_df = folders_df.selectExpr(f"{_DIGEST_OF_FOLDER} AS part", "folder")
        # The stream can see a batch before it is upserted into the known files, but all earlier batches are there.
        known_df = self._known.read(before=batch_id, only=folders_df).withColumn(
            "version", lit(0)
        )
        files_df = keep_last(
            union_tables(
                [known_df, self._batches.read([batch_id] if batch_id else [])]
            ),
            _NAME,
            _STATE,
            "version",
        )
        return land(
            folders_df.join(
                files_df.where("file_id IS NOT NULL"), "folder", "left"
            ).drop("part"),
            "listing",
        )

    def _remember(self, batch: int) -> None:
        if batch and not self._known.has(batch):
            self._known.upsert(
                self._batches.read([batch]).withColumn("part", expr(_DIGEST_OF_FOLDER)),
                batch,
            )

    def _stored_digests(self) -> list[int | None]:
        # An interrupted poll can leave this file truncated or one batch behind. If so, compare every folder again.
        with suppress(json.JSONDecodeError):
            state = json.loads(
                storage.read_text(self._spark, f"{self._ledger}/digests") or ""
            )
            if not self._batches.has(state["batch"] + 1):
                return state["digests"]
        return [None] * DIGESTS


class FileChangeSource(DataSource):
    """Streaming source for ``FolderWatcher.changes``. The ``batches`` option is the URI of the batch log."""

    @classmethod
    def name(cls) -> str:
        return "staffgauge_arrivals"

    def schema(self) -> str:
        return f"{ARRIVAL_SCHEMA}, version bigint"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return FileChangeReader(self.options["batches"], to_arrow_schema(schema))


class FileChangeReader(DataSourceStreamReader):
    """Reads each size-balanced Parquet part file of a batch as one partition. The offset is the last batch ID read."""

    def __init__(self, batches_uri: str, schema: pa.Schema):
        self._batches = batches_uri
        self._schema = schema
        self._latest = 0

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        # Batch IDs are contiguous, so an exponential search finds the latest one without a directory listing.
        step = 1
        while step:
            if self._data_folder(self._latest + step):
                self._latest, step = self._latest + step, 2 * step
            else:
                step //= 2
        return {"batch": self._latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        fs, root = storage.task_file_system(self._batches)
        folders = (
            self._data_folder(batch + 1)
            for batch in range(start["batch"], end["batch"])
        )
        file_infos = (
            info
            for folder in folders
            for info in fs.get_file_info(FileSelector(f"{root}/{folder}"))
        )
        return [
            InputPartition(info.path)
            for info in file_infos
            if info.extension == "parquet"
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with storage.task_file_system(self._batches)[0].open_input_file(
            partition.value
        ) as part_file:
            for record_batch in pq.ParquetFile(
                part_file, coerce_int96_timestamp_unit="us"
            ).iter_batches():
                yield record_batch.select(self._schema.names).cast(self._schema)

    def _data_folder(self, batch: int) -> str:
        fs, root = storage.task_file_system(self._batches)
        with suppress(FileNotFoundError), fs.open_input_file(
            commit_marker_path(root, batch)
        ) as marker:
            return marker.read().decode()
        return ""


def _compute_digests(files_df: DataFrame) -> list[int]:
    """Compute one digest per bucket of folders.

    A file in its quiet period is hashed by URI only, so removing it changes the digest but further writes do not.
    """
    digest = expr("bit_xor(IF(resting, xxhash64(uri), file_id))")
    digests_by_bucket = dict(
        files_df.groupBy(expr(_DIGEST_OF_FOLDER)).agg(digest).collect()
    )
    return [digests_by_bucket.get(bucket, 0) for bucket in range(DIGESTS)]
