"""Tests for streaming from real folders: file change detection, polling cost and recovery from interruptions."""

import os
import time
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from staffgauge import storage
from staffgauge.sinks.versions import VersionLog, commit_marker_path
from staffgauge.sources import arrivals
from staffgauge.sources.arrivals import FileChangeReader, FolderWatcher
from staffgauge.sources.files import get_latest_snapshot, list_files
from staffgauge.streaming.files import SnapshotTracker, WorkbookIngest
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def root(tmp_path):
    return tmp_path / "in %20ñ"


@pytest.fixture
def watch(spark, root, tmp_path):
    return FolderWatcher(spark, str(root), str(tmp_path / "ledger %20ñ"))


def write_file_with_mtime(
    root: Path, name: str, second: float = 1000, size: int = 0
) -> None:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(bytes(size))
    os.utime(root / name, (second, second))


def get_modification_times(*folders: Path | str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
    }


def test_overwritten_export_becomes_latest_and_is_counted_once(spark, tmp_path):
    root = tmp_path / "districts"
    tracker = SnapshotTracker(spark, str(tmp_path / "job"))
    (root / "north").mkdir(parents=True)

    def touch_export(suffix: str, mtime: int) -> None:
        path = root / "north" / f"GestionAsistencia_{suffix}.xlsx"
        path.touch()
        os.utime(path, (mtime, mtime))

    tracker.follow_folders(str(root))
    touch_export("a", 100)
    touch_export("b", 200)
    tracker.follow_folders(str(root))
    touch_export("a", 300)
    tracker.follow_folders(str(root))
    tracker.follow_folders(str(root))

    columns = ["folder", "candidates", "unix_seconds(modified_at)", "file_id"]
    tracked_rows = collect_rows(tracker.read().selectExpr(*columns))
    assert [row[:3] for row in tracked_rows] == [("north", 2, 300)]
    snapshot_df = get_latest_snapshot(list_files(spark, str(root))).filter(
        "candidates > 0"
    )
    assert_same_rows(snapshot_df.selectExpr(*columns), tracked_rows)
    assert tracker.watch_folders(str(root)).read().count() == 3


def test_idle_poll_writes_nothing_and_reads_no_table(
    spark, root, watch, tmp_path, monkeypatch
):
    write_file_with_mtime(root, "north/a")
    assert watch.poll()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    state_before = get_modification_times(tmp_path), set(checkpoint_dir.iterdir())
    monkeypatch.setattr(VersionLog, "read", None)
    assert not watch.poll() and not watch.poll()
    assert (
        get_modification_times(tmp_path),
        set(checkpoint_dir.iterdir()),
    ) == state_before


def test_only_changed_folders_are_compared(root, watch, monkeypatch):
    original_land = arrivals.land
    materialized_dfs = []

    def spy_on_land(df, label):
        materialized_dfs.append(original_land(df, label))
        return materialized_dfs[-1]

    for index in range(20):
        write_file_with_mtime(root, f"{index}/a")
    watch.poll()
    write_file_with_mtime(root, "7/b")
    monkeypatch.setattr(arrivals, "land", spy_on_land)
    assert watch.poll()
    assert [
        sorted(collect_rows(df.select("folder", "file_name")))
        for df in materialized_dfs
    ] == [
        [("7", "a"), ("7", "b")],
        [("7", "b")],
    ]


def test_arrivals_include_backdated_and_resized_files_but_not_removals(root, watch):
    write_file_with_mtime(root, "north/a")
    write_file_with_mtime(root, "loose")
    assert watch.poll()
    write_file_with_mtime(root, "north/copied with its time", second=5)
    write_file_with_mtime(root, "north/a", size=9)
    assert watch.poll()
    (root / "loose").unlink()
    assert watch.poll() and not watch.poll()
    assert_same_rows(
        watch.history().filter("batch = 3").select("file_name", "change"),
        [("loose", "removed")],
    )
    expected = [
        (1, "a", False),
        (1, "loose", False),
        (2, "copied with its time", False),
        (2, "a", True),
    ]
    assert_same_rows(watch.read().select("batch", "file_name", "replaces"), expected)


def test_in_progress_file_is_deferred_until_quiet_period_ends(spark, root, tmp_path):
    watcher = FolderWatcher(
        spark, str(root), str(tmp_path / "ledger"), quiet_seconds=600
    )
    write_file_with_mtime(root, "north/growing", time.time())
    write_file_with_mtime(root, "north/wrong clock", time.time() + 10**6)
    watcher.poll()
    write_file_with_mtime(root, "north/growing", time.time() - 601)
    watcher.poll()
    assert_same_rows(
        watcher.read().select("batch", "file_name"),
        [(1, "wrong clock"), (2, "growing")],
    )


@pytest.mark.parametrize("step", ["/batches/", "/known/", "/digests"])
def test_files_are_recorded_exactly_once_after_interrupted_poll(
    root, watch, monkeypatch, step
):
    original_write_text = storage.write_text

    def interrupt_write(spark, path, text):
        original_write_text(spark, path, "" if step in path else text)
        if step in path:
            raise InterruptedError

    write_file_with_mtime(root, "north/a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_text", interrupt_write)
        watch.poll()
    write_file_with_mtime(root, "north/b")
    assert watch.poll() and not watch.poll()
    assert_same_rows(
        watch.read().select("file_name", "replaces"), [("a", False), ("b", False)]
    )


def test_file_being_overwritten_is_not_marked_removed(spark, root, tmp_path):
    watcher = FolderWatcher(
        spark, str(root), str(tmp_path / "ledger"), quiet_seconds=600
    )
    write_file_with_mtime(root, "north/a")
    assert watcher.poll()
    write_file_with_mtime(root, "north/a", time.time())
    assert not watcher.poll()
    (root / "north/a").unlink()
    assert watcher.poll()
    assert_same_rows(
        watcher.history().select("batch", "change"), [(1, "added"), (2, "removed")]
    )


def test_file_deleted_after_interrupted_poll_is_marked_removed(
    root, watch, monkeypatch
):
    def interrupt_after_batch(_, batch):
        if batch:
            raise InterruptedError

    root.mkdir()
    assert not watch.poll()
    write_file_with_mtime(root, "north/a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderWatcher, "_remember", interrupt_after_batch)
        watch.poll()
    (root / "north/a").unlink()
    assert watch.poll()
    for batch, file_name in [(1, "a"), (2, None)]:
        replayed_df = watch.listing_after(watch.history().filter(f"batch = {batch}"))
        assert collect_rows(replayed_df.select("folder", "file_name")) == [
            ("north", file_name)
        ]


def test_incremental_snapshot_matches_full_listing_after_random_changes(
    spark, root, tmp_path
):
    rng = Random(0)
    tracker = SnapshotTracker(spark, str(tmp_path / "job"))
    feeds = "GestionAsistencia", "PermisosAsignados"
    names = [
        f"{folder}/{feed} {copy}.xlsx"
        for folder in range(30)
        for feed in feeds
        for copy in range(2)
    ]
    for should_update_tracker in (True, False, True):
        for name in rng.sample(names, 80):
            if (root / name).exists() and rng.random() < 0.7:
                (root / name).unlink()
            else:
                write_file_with_mtime(root, name, second=rng.randrange(1, 4))
        tracker.watch_folders(str(root)).poll()
        if should_update_tracker:
            tracker.follow_folders(str(root))
            tracked_df = tracker.read().drop("folder_ready")
            snapshot_df = get_latest_snapshot(list_files(spark, str(root))).filter(
                "candidates > 0"
            )
            assert_same_rows(tracked_df, snapshot_df.select(*tracked_df.columns))


def test_restart_processes_replayed_and_subsequent_batches(spark, root, tmp_path):
    job = WorkbookIngest(spark, str(tmp_path / "job"))
    write_file_with_mtime(root, "north/a")
    job.follow_folders(str(root))
    for name in ("0", ".0.crc"):
        Path(job.folder, "checkpoint/commits", name).unlink()
    write_file_with_mtime(root, "north/b")
    job.watch_folders(str(root)).poll()
    write_file_with_mtime(root, "south/c")
    job.follow_folders(str(root))
    assert_same_rows(job.landed().select("file_name"), zip("abc"))
    assert Path(job.folder, "checkpoint/offsets/1").read_text().endswith('{"batch": 3}')


def test_stream_assigns_large_file_to_its_own_partition(root, watch, tmp_path):
    for index, size in enumerate([10**6, *[40_000] * 40]):
        write_file_with_mtime(root, f"north/{index}", size=size)
    watch.poll()
    writer = (
        watch.stream()
        .withColumn("task", spark_partition_id())
        .writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    output_df = watch.read().sparkSession.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df.drop("task"), watch.read().drop("batch"))
    assert (1, 10**6) in collect_rows(
        output_df.groupBy("task").agg(count("*"), F.sum("size")).drop("task")
    )


@pytest.mark.parametrize("batches", [0, 1, 2, 7, 300])
def test_latest_offset_is_last_complete_commit_marker(tmp_path, batches):
    for batch in range(1, batches + 2):
        marker = Path(commit_marker_path(str(tmp_path), batch))
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.write_text("data" if batch <= batches else "")
    assert FileChangeReader(tmp_path.as_uri(), pa.schema([])).latestOffset() == {
        "batch": batches
    }
