"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries, order and restarts."""

import os
import re
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import is_long_medical, select_priority_leave
from staffgauge.plans.staffing import store_summary
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.exports import get_declared_schema
from staffgauge.sources.files import get_latest_snapshot, list_files
from staffgauge.sources.workbooks import try_read_workbook
from staffgauge.streaming.base import StreamJob
from staffgauge.streaming.files import SnapshotTracker, WorkbookIngest
from staffgauge.streaming.leaves import (
    LeaveIntakeMonitor,
    PriorityLeaveTracker,
    StoreGapTracker,
)
from staffgauge.streaming.reports import FolderReportRefresh
from tests.small_chain import EXPECTED_SUMMARY, TODAY
from tests.small_folder import (
    SAMPLE_WORKBOOKS,
    ROSTER,
    timestamp_at_hour,
    make_file_rows,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    export,
    read_rows,
    collect_rows,
)
from tests.xlsx_files import build_text_workbook


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feeds.read(spark, odd_dir)


def deliver(job: StreamJob, input_dir: Path, *batches: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            make_arrow_table(get_declared_schema(job.export), rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
    job.run(job.watch(str(input_dir), files_per_batch=1))


def run_with_crash_before_commit(job: StreamJob, input_dir: Path, rows: list[tuple]):
    """Run three randomized micro-batches, simulating a crash between the second's write and its checkpoint commit."""
    rows = Random(0).sample(rows, len(rows))
    deliver(job, input_dir, rows[0::3], rows[1::3])
    for name in ("1", ".1.crc"):
        Path(job.folder, "checkpoint/commits", name).unlink()
    deliver(job, input_dir, rows[2::3])
    return job.read()


def test_workbooks_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    files = read_rows(odd_dir, "workbooks")
    expected = []
    for *metadata, _, content in files:
        decoded, error = try_read_workbook(content)
        rows = list(decoded)
        cell_count = sum(value is not None for *_, values in rows for value in values)
        expected.append(
            (
                *metadata,
                "quarantined" if error else "landed",
                len({row[1] for row in rows}),
                len(rows),
                cell_count,
            )
        )
    assert_same_rows(
        run_with_crash_before_commit(
            WorkbookIngest(spark, str(tmp_path)), tmp_path / "in", files
        ),
        expected,
    )


def test_files_are_ingested_from_input_folders(spark, tmp_path):
    job = WorkbookIngest(spark, str(tmp_path / "job"))
    folder = tmp_path / "in" / "zona ñ"
    folder.mkdir(parents=True)
    for name, content in [
        ("a b.xlsx", build_text_workbook({"A": {0: ["x", "y"]}})),
        ("notes.txt", b""),
    ]:
        (folder / name).write_bytes(content)
        job.follow_folders(str(folder.parent))
    expected = [
        ("zona ñ", "a b.xlsx", "landed", 1, 1, 2),
        ("zona ñ", "notes.txt", "quarantined", 0, 0, 0),
    ]
    assert_same_rows(job.read().drop("file_id"), expected)


def test_empty_latest_file_is_selected_as_in_batch_job(spark, tmp_path):
    job = SnapshotTracker(spark, str(tmp_path / "job"))
    folder = tmp_path / "in" / "north"
    folder.mkdir(parents=True)
    job.follow_folders(str(folder.parent))
    for hour, content in [(1, build_text_workbook(SAMPLE_WORKBOOKS[ROSTER])), (2, b"")]:
        (folder / f"{ROSTER} {hour}.xlsx").write_bytes(content)
        os.utime(
            folder / f"{ROSTER} {hour}.xlsx", (0, timestamp_at_hour(hour).timestamp())
        )
        job.follow_folders(str(folder.parent))
    batch_result = get_latest_snapshot(list_files(spark, str(folder.parent))).filter(
        "candidates = 2"
    )
    assert_same_rows(job.read().drop("folder_ready"), batch_result.drop("file_name"))
    assert collect_rows(job.read().select("modified_at")) == [(timestamp_at_hour(2),)]


def test_folder_reports_are_published_recomputed_and_retracted(
    spark, tmp_path, monkeypatch, capsys
):
    def simulate_crash(*_):
        raise InterruptedError("stopped")

    job = FolderReportRefresh(spark, str(tmp_path), TODAY)
    input_dir = tmp_path / "in"
    late_roster, *other_files = make_file_rows("late", SAMPLE_WORKBOOKS, 2)
    deliver(
        job,
        input_dir,
        other_files
        + make_file_rows("calm", SAMPLE_WORKBOOKS, 2)
        + make_file_rows("spoilt", SAMPLE_WORKBOOKS, 2)
        + make_file_rows("odd", {"x": b""}),
    )
    published_metrics = (9, 2, 5.65, -0.85)
    zero_metrics = (0, 0, 0, 0)
    expected_states = {
        "late": ("waiting", timestamp_at_hour(2), *zero_metrics),
        "odd": ("waiting", None, *zero_metrics),
    }
    expected_states |= dict.fromkeys(
        ["calm", "spoilt"], ("published", timestamp_at_hour(2), *published_metrics)
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr("staffgauge.streaming.reports._states_of", simulate_crash)
        ignored_files = make_file_rows("calm", {ROSTER: b"older"}, 1) + make_file_rows(
            "calm", {"stray": b""}, 3
        )
        deliver(
            job,
            input_dir,
            [late_roster, *ignored_files, *make_file_rows("spoilt", {ROSTER: b""}, 3)],
        )
    assert_same_rows(
        job.read().drop("reasons"),
        [(name, *state) for name, state in expected_states.items()],
    )
    assert_same_rows(
        job.report().store_summary,
        [(name, *row) for name in ("calm", "spoilt") for row in EXPECTED_SUMMARY],
    )

    deliver(job, input_dir)
    expected_states |= {
        "late": ("published", timestamp_at_hour(2), *published_metrics),
        "spoilt": ("failed", timestamp_at_hour(3), *zero_metrics),
    }
    assert_same_rows(
        job.read().drop("reasons"),
        [(name, *state) for name, state in expected_states.items()],
    )
    summary = job.report().store_summary
    summary.explain()
    assert (
        sum(
            "FileScan" in line and "store_code" in line
            for line in capsys.readouterr().out.splitlines()
        )
        == 1
    )
    assert_same_rows(
        summary, [(name, *row) for name in ("calm", "late") for row in EXPECTED_SUMMARY]
    )
    assert job.read().filter("folder = 'spoilt'").first().reasons == [
        "roster: unreadable"
    ]
    recomputed_summary = ReportStore(spark, f"{job.folder}/reports/1").read(
        "store_summary", TODAY
    )
    assert set(collect_rows(recomputed_summary.select("folder"))) == {("late",)}


def test_leave_file_with_missing_column_is_treated_as_empty(spark, tmp_path, caplog):
    job = PriorityLeaveTracker(spark, str(tmp_path), TODAY)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    leaves = make_arrow_table(
        get_declared_schema("raw_leaves"), [(1, "11", "Licencia", "1/2/2026")]
    )
    pq.write_table(leaves.drop_columns("end_date"), input_dir / "cut.parquet")
    deliver(job, input_dir, [(2, "22", "Licencia", "1/2/2026")])
    assert collect_rows(job.read().select("person_id")) == [("22",)]
    assert (
        "Feed raw_leaves lacks end_date in cut.parquet; that file is treated as empty"
        in caplog.text
    )


def test_file_table_with_missing_column_fails_stream(spark, tmp_path):
    job = SnapshotTracker(spark, str(tmp_path))
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    files = make_arrow_table(
        get_declared_schema("workbooks"), make_file_rows("f", {ROSTER: b""})
    )
    pq.write_table(files.drop_columns("modified_at"), input_dir / "cut.parquet")
    with pytest.raises(
        StreamingQueryException, match="lacks modified_at in cut.parquet"
    ):
        deliver(job, input_dir)


def test_latest_file_is_selected_regardless_of_arrival_order(spark, odd_dir, tmp_path):
    files = read_rows(odd_dir, "workbooks")
    batch_result = get_latest_snapshot(export(spark, "workbooks", files)).selectExpr(
        "folder",
        "feed",
        "candidates",
        "file_id",
        "modified_at",
        "min(candidates) OVER (PARTITION BY folder) > 0",
    )
    assert_same_rows(
        run_with_crash_before_commit(
            SnapshotTracker(spark, str(tmp_path)), tmp_path / "in", files
        ),
        batch_result.filter("candidates > 0"),
    )


def test_priority_leave_matches_batch_job(spark, odd, odd_dir, tmp_path):
    job = PriorityLeaveTracker(spark, str(tmp_path), TODAY)
    batch_result = select_priority_leave(odd.leaves, TODAY).join(
        odd.leaves.groupBy("person_id").count(), "person_id"
    )
    expected = batch_result.select(
        "person_id",
        "src_row",
        "leave_type",
        "leave_days",
        "leave_current",
        is_long_medical(),
        "count",
    )
    assert_same_rows(
        run_with_crash_before_commit(
            job, tmp_path / "in", read_rows(odd_dir, "raw_leaves")
        ),
        expected,
    )


def test_final_store_gap_matches_daily_report(spark, odd, odd_dir, tmp_path):
    result = run_with_crash_before_commit(
        StoreGapTracker(spark, str(tmp_path), TODAY, odd),
        tmp_path / "in",
        read_rows(odd_dir, "raw_leaves"),
    )
    assert_same_rows(result, store_summary(odd, TODAY).drop("store_name"))


def test_longer_vacation_supersedes_medical_leave_and_restores_fte(
    spark, chain_dir, tmp_path
):
    job = StoreGapTracker(spark, str(tmp_path), TODAY, Feeds.read(spark, chain_dir))
    fte_history = []
    for batches in (
        [],
        [[(1, "55", "Licencia", "1/2/2026", "20/2/2026")]],
        [[(2, "55", "Vacaciones", "1/2/2026", "21/2/2026")]],
    ):
        deliver(job, tmp_path / "in", *batches)
        fte_history += collect_rows(
            job.read().filter("store_code = '50B02'").select("actual_fte")
        )
    assert fte_history == [(3.45,), (2.45,), (3.45,)]


def test_late_arriving_records_update_earlier_daily_counts(
    spark, odd, odd_dir, tmp_path
):
    rows = read_rows(odd_dir, "raw_leaves")
    rows += [
        (10_000 + n, *row[1:-1], other_row[-1])
        for n, (row, other_row) in enumerate(zip(rows * 2, rows[1:] + rows[5:]))
    ]
    leaves = odd.replace(leaves=export(spark, "raw_leaves", rows)).leaves.filter(
        "recorded_at IS NOT NULL"
    )
    record_counts = Counter()
    new_counts = Counter()
    backdated_counts = Counter()
    seen_keys = set()
    for leave in leaves.orderBy("recorded_at").toArrow().to_pylist():
        category = (
            "medical"
            if leave["is_medical"]
            else "vacation" if leave["is_vacation"] else "other"
        )
        recorded_date = leave["recorded_at"].date()
        dedup_key = tuple(
            leave[name]
            for name in ("person_id", "leave_type", "start_date", "end_date")
        )
        record_counts[recorded_date, category] += 1
        if dedup_key not in seen_keys:
            seen_keys.add(dedup_key)
            new_counts[recorded_date, category] += 1
            backdated_counts[recorded_date, category] += (
                leave["start_date"] < recorded_date
            )
    result = run_with_crash_before_commit(
        LeaveIntakeMonitor(spark, str(tmp_path)), tmp_path / "in", rows
    )
    assert_same_rows(
        result,
        [
            (*key, count, new_counts[key], backdated_counts[key])
            for key, count in record_counts.items()
        ],
    )


def make_leave_record(day: int | None, *leave_fields: str | None) -> tuple:
    """Build a leave record from a person ID, type, start and end date, recorded on the given day of February 2026."""
    return (1, *leave_fields, None, day and datetime(2026, 2, day, tzinfo=UTC))


def test_intake_shuffles_batch_and_history_by_leave_key_once_each(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batches = [
        [make_leave_record(day, "11", "Licencia", "1/2/2026", None)] for day in (3, 2)
    ]
    deliver(LeaveIntakeMonitor(spark, str(tmp_path)), tmp_path / "in", *batches)
    assert (
        len(set(re.findall(r"hashpartitioning\(person_id.*?\)", written_plans[-1])))
        == 2
    )


def test_intake_handles_duplicate_and_incomplete_records(spark, tmp_path, caplog):
    # Synthetic data: duplicate and incomplete records that share one row number, and a file with no end_date column.
    job = LeaveIntakeMonitor(spark, str(tmp_path))
    input_dir = tmp_path / "in"
    open_ended = ("11", "Licencia", "2/2/2026", None)
    missing_type = ("22", None, "1/2/2026", "9/2/2026")
    input_dir.mkdir()
    incomplete_table = make_arrow_table(
        get_declared_schema("raw_leaves"), [make_leave_record(1, *open_ended)]
    ).drop_columns("end_date")
    pq.write_table(incomplete_table, input_dir / "cut.parquet")
    other_records = [
        make_leave_record(3, *missing_type),
        make_leave_record(3, "22", "Otro", "3/2/2026", ""),
    ]
    deliver(job, input_dir, [make_leave_record(4, *open_ended)] * 2 + other_records)
    invalid_records = [
        make_leave_record(None, *missing_type),
        make_leave_record(2, None, *open_ended[1:]),
        make_leave_record(2, "33", "Licencia", None, None),
    ]
    deliver(
        job,
        input_dir,
        [],
        [
            *invalid_records,
            make_leave_record(2, *open_ended),
            make_leave_record(3, *open_ended),
            make_leave_record(5, *missing_type),
        ],
    )
    expected = [
        (2, "medical", 1, 1, 0),
        (3, "medical", 1, 0, 0),
        (3, "other", 2, 2, 1),
        (4, "medical", 2, 0, 0),
        (5, "other", 1, 0, 0),
    ]
    assert_same_rows(
        job.read(), [(date(2026, 2, day), *counts) for day, *counts in expected]
    )
    assert "lacks end_date in cut.parquet" in caplog.text
