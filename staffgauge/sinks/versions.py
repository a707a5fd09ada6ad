"""Versioned tables stored as numbered sets of Parquet files.

Every write goes to a new folder, which becomes visible only once a commit marker references it. A failed job
therefore leaves the previous state readable, commits are idempotent, and no data is ever deleted. Only one writer
per table is supported at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from staffgauge import storage
from staffgauge.operators.reduce import keep_last

# Bucket count for upserts and small snapshots. All hash bucket counts must be powers of two.
HASH_BUCKETS = 1024


def bucket_folder_count(size_bytes: int) -> int:
    """Return the bucket folder count for ``size_bytes``. Count and folder size both scale with its square root.

    1 GB gives about a thousand folders of 1 MB each, and 1 TB gives 32,768 folders of 30 MB each.
    """
    return 1 << isqrt(size_bytes >> 10).bit_length()


def commit_marker_path(folder: str, version: int) -> str:
    """Return the path of a version's commit marker in ``folder``. The marker's first line names the data subfolder."""
    return f"{folder}/_versions/{version // 100}/{version}"


class VersionLog:
    """An append-only log of numbered versions with a shared schema. Reads include a ``version`` column."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self.columns = self._schema.names[:-1]

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Yield committed versions, newest first. Markers are sharded 100 per folder to avoid a full listing."""
        markers_path = f"{self._folder}/_versions"
        for shard in self._numbers_in(markers_path):
            for version in self._numbers_in(f"{markers_path}/{shard}"):
                if (before is None or version < before) and self.has(version):
                    yield version

    def latest(self, before: int | None = None) -> list[int]:
        """Return the latest committed version as a single-element list, or an empty list if there is none."""
        return list(islice(self.newest_first(before), 1))

    def has(self, version: int) -> bool:
        return bool(self._data_folder(version))

    def commit(
        self,
        version: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: int | None,
    ) -> bool:
        """Commit ``df`` and ``metadata`` as a version. Return False without evaluating ``df`` if the version exists."""
        if self.has(version):
            return False
        data_folder = f"{version}-{uuid.uuid4().hex}"
        writer = df.withColumn("version", lit(version)).to(self._schema).write
        writer.partitionBy(*partition_by).parquet(f"{self._folder}/{data_folder}")
        marker = f"{data_folder}\n{json.dumps(metadata)}" if metadata else data_folder
        storage.write_text(
            self._spark, commit_marker_path(self._folder, version), marker
        )
        return True

    def notes(self, version: int) -> dict[str, int | None]:
        return json.loads(self._marker(version).partition("\n")[2] or "{}")

    def stored_bytes(self, version: int) -> int:
        return storage.total_bytes(
            self._spark, f"{self._folder}/{self._data_folder(version)}"
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        paths = [f"{self._folder}/{self._data_folder(version)}" for version in versions]
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*null_columns).filter("false")
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )

    def _marker(self, version: int) -> str:
        return (
            storage.read_text(self._spark, commit_marker_path(self._folder, version))
            or ""
        )

    def _data_folder(self, version: int) -> str:
        return self._marker(version).partition("\n")[0]

    def _numbers_in(self, folder: str) -> list[int]:
        return sorted(
            (
                int(name)
                for name in storage.list_names(self._spark, folder)
                if name.isdigit()
            ),
            reverse=True,
        )


class Snapshot(NamedTuple):
    """The latest row per key as of ``version``. Incremental on top of snapshot ``base``, or full if that is None."""

    version: int
    base: int | None = None
    buckets: int = HASH_BUCKETS


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts write only their rows; lookups read only matching buckets.

    Rows are bucketed by a hash of the first key column. Snapshots of at least ``bulk_bytes`` are partitioned by
    bucket, and the bucket count grows with their size, so a fixed-size batch scans a smaller fraction of the table
    as it grows. Smaller files are sorted by bucket so that Parquet indexes can serve point lookups. All files use
    this sorted layout if ``bucket`` is given: an integer SQL expression over the keys that clusters a batch's keys
    together. A batch that touches more than ``most_listed`` buckets skips pruning and is joined with the full table.

    Every ``snapshot_every`` upserts are compacted into a snapshot, along with earlier snapshots that are at most
    twice the size accumulated so far. Small batches therefore leave most of the table untouched, and the number of
    snapshots merged on read grows logarithmically with the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket: str | None = None,
        snapshot_every: int = 20,
        bulk_bytes: int = 16 << 20,
        most_listed: int = 50_000,
    ):
        self._changes = VersionLog(spark, f"{folder}/changes", f"{schema}, bucket int")
        self._snapshots = VersionLog(
            spark, f"{folder}/snapshots", f"{schema}, bucket int"
        )
        self._columns = self._changes.columns[:-1]
        self._keys = list(keys)
        self._own_bucket = bucket
        self._snapshot_every = snapshot_every
        self._bulk_bytes = bulk_bytes
        self._most_listed = most_listed

    def has(self, version: int) -> bool:
        return self._changes.has(version)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Upsert ``df`` as the given version, or the next one by default. Keys must be unique within ``df``.

        Returns False without evaluating ``df`` if the version was already applied. An upsert of at least
        ``bulk_bytes``, such as a large initial load, is compacted into a snapshot immediately.
        """
        snapshots, change_versions = self._live()
        snapshot_version = snapshots[0].version if snapshots else -1
        if version is None:
            version = max([snapshot_version, *change_versions]) + 1
        is_new = self._changes.commit(version, self._clustered(df, HASH_BUCKETS))
        is_snapshot_due = len({version, *change_versions}) >= self._snapshot_every
        if version > snapshot_version and (
            is_snapshot_due or self._is_bulk(self._changes.stored_bytes(version))
        ):
            self._take_snapshot(version)
        return is_new

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to version ``before``.

        ``only`` filters the result to the keys of a stored or cached DataFrame, which must include the bucketing keys.
        """
        return self._merged(*self._live(before), only)

    def changed_in(self, version: int) -> DataFrame:
        """Return the rows upserted in the given version."""
        return self._changes.read([version]).select(*self._columns)

    def _merged(
        self,
        snapshots: list[Snapshot],
        change_versions: list[int],
        only: DataFrame | None = None,
    ) -> DataFrame:
        segments = [(self._changes.read(change_versions), HASH_BUCKETS)]
        segments += [
            (self._snapshots.read([snapshot.version]), snapshot.buckets)
            for snapshot in snapshots
        ]
        if only is not None and (snapshots or change_versions):
            df = self._looked_up(segments, only)
        else:
            df = reduce(DataFrame.union, (segment_df for segment_df, _ in segments))
        if len(snapshots) + len(change_versions) > 1:
            df = keep_last(
                df,
                self._keys,
                [name for name in self._columns if name not in self._keys],
                "version",
            )
        return df.select(*self._columns)

    def _looked_up(
        self, segments: list[tuple[DataFrame, int]], only: DataFrame
    ) -> DataFrame:
        """Return the rows of ``segments`` matching the keys in ``only``. A segment is (DataFrame, bucket count)."""
        bucket_col = self._bucket(max(num_buckets for _, num_buckets in segments))
        lookup_buckets = [
            bucket
            for (bucket,) in only.select(bucket_col)
            .distinct()
            .take(self._most_listed + 1)
        ]

        def prune(df: DataFrame, num_buckets: int) -> DataFrame:
            if len(lookup_buckets) > self._most_listed:
                return df
            bucket_ids = (
                lookup_buckets
                if self._own_bucket
                else {bucket % num_buckets for bucket in lookup_buckets}
            )
            return df.filter(
                f"bucket IN ({', '.join(map(str, bucket_ids))})"
                if bucket_ids
                else "false"
            )

        keys = [key for key in self._keys if key in only.columns]
        return reduce(DataFrame.union, (prune(*seg) for seg in segments)).join(
            only.select(*keys), keys, "left_semi"
        )

    def _is_bulk(self, size_bytes: int) -> bool:
        return not self._own_bucket and size_bytes >= self._bulk_bytes

    def _take_snapshot(self, version: int) -> None:
        snapshots, change_versions = self._live(before=version + 1)
        snapshots_to_merge = []
        size = sum(map(self._changes.stored_bytes, change_versions))
        while (
            snapshots
            and (next_size := self._snapshots.stored_bytes(snapshots[0].version))
            <= 2 * size
        ):
            snapshots_to_merge.append(snapshots.pop(0))
            size += next_size
        num_buckets, partition_by = (
            (bucket_folder_count(size), ["bucket"])
            if self._is_bulk(size)
            else (HASH_BUCKETS, [])
        )
        df = self._clustered(
            self._merged(snapshots_to_merge, change_versions), num_buckets
        )
        self._snapshots.commit(
            version,
            df,
            partition_by,
            base=snapshots[0].version if snapshots else None,
            buckets=num_buckets,
        )

    def _bucket(self, num_buckets: int) -> Column:
        return (
            expr(self._own_bucket or f"pmod(xxhash64({self._keys[0]}), {num_buckets})")
            .cast("int")
            .alias("bucket")
        )

    def _clustered(self, df: DataFrame, num_buckets: int) -> DataFrame:
        bucketed_df = df.select(*self._columns, self._bucket(num_buckets))
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")

    def _live(self, before: int | None = None) -> tuple[list[Snapshot], list[int]]:
        """Return the latest snapshot with its base snapshots, and the later change versions, both newest first."""
        snapshots = []
        snapshot_version = next(self._snapshots.newest_first(before), None)
        while snapshot_version is not None:
            snapshots.append(
                Snapshot(snapshot_version, **self._snapshots.notes(snapshot_version))
            )
            snapshot_version = snapshots[-1].base
        cutoff = snapshots[0].version if snapshots else -1
        return snapshots, list(
            takewhile(
                lambda version: version > cutoff, self._changes.newest_first(before)
            )
        )
