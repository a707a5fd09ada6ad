"""Test that small incremental batches scan only a fraction of a job's stored data."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest

from staffgauge.jobs.masters import HrMaster
from staffgauge.plans.feeds import Feeds
from staffgauge.sinks.versions import KeyedTable
from staffgauge.streaming.leaves import LeaveIntakeMonitor, StoreGapTracker
from tests.small_chain import TODAY
from tests.support import export, make_df, collect_rows

NUM_ROWS = 100_000
# Long IDs make the stored tables large without many rows.
PERSON_ID_EXPR = "IF(id = 0, '1', concat(abs(xxhash64(id)), abs(xxhash64(id, 1)), abs(xxhash64(id, 2)))) AS person_id"


@pytest.fixture
def share_read(spark, configure):
    """Return a function that measures an action's file bytes read as a fraction of a folder's total Parquet size."""
    configure(
        {
            "parquet.page.row.count.limit": "500",
            "parquet.hadoop.vectored.io.enabled": "false",
        }
    )
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()

    def measure(action: Callable[[], None], folder: Path) -> float:
        bytes_before = sum(stats.getBytesRead() for stats in fs_stats)
        action()
        stored_bytes = sum(path.stat().st_size for path in folder.rglob("*.parquet"))
        return (
            sum(stats.getBytesRead() for stats in fs_stats) - bytes_before
        ) / stored_bytes

    return measure


def test_hr_upsert_avoids_full_scan(spark, tmp_path, share_read):
    master = HrMaster(spark, str(tmp_path))
    master.upsert(
        spark.range(NUM_ROWS).selectExpr(
            "id AS src_row", PERSON_ID_EXPR, "'A' AS job_title", "'1' AS override_fte"
        )
    )
    assert share_read(lambda: master.read().distinct().count(), tmp_path) > 0.8
    assert (
        share_read(
            lambda: master.upsert(export(spark, "raw_hr", [(NUM_ROWS, "1", "B")])),
            tmp_path,
        )
        < 0.2
    )
    assert collect_rows(master.read().filter("person_id = '1'")) == [
        ("1", "B", NUM_ROWS, 1, 0)
    ]


def deliver(job, input_dir: Path, batch_df) -> Callable[[], None]:
    batch_df.write.parquet(str(input_dir), mode="append")
    return lambda: job.run(job.watch(str(input_dir)))


def test_leave_intake_batch_avoids_full_scan(spark, tmp_path, share_read):
    job = LeaveIntakeMonitor(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "in"
    history_df = spark.range(NUM_ROWS).selectExpr(
        "id AS src_row",
        PERSON_ID_EXPR,
        "'Licencia' AS leave_type",
        "string(DATE '2026-02-01' - int(id % 2000)) AS start_date",
        "string(NULL) AS end_date",
        "TIMESTAMP '2026-02-03 00:00:00Z' AS recorded_at",
    )
    deliver(job, input_dir, history_df)()
    assert (
        share_read(
            deliver(job, input_dir, history_df.filter("src_row = 0")), tmp_path / "job"
        )
        < 0.2
    )
    assert [row[2:] for row in collect_rows(job.read())] == [
        (NUM_ROWS + 1, NUM_ROWS, NUM_ROWS)
    ]


def test_store_gap_batch_avoids_full_scan(spark, chain_dir, tmp_path, share_read):
    store_label_expr = "IF(id % 2 = 0, 'Plaza Sur', 'Nunoa') AS store_label"
    roster_df = spark.range(NUM_ROWS).selectExpr(
        "id AS src_row", PERSON_ID_EXPR, store_label_expr
    )
    job = StoreGapTracker(
        spark,
        str(tmp_path / "job"),
        TODAY,
        Feeds.read(spark, chain_dir).replace(roster=roster_df),
    )
    deliver(job, tmp_path / "in", export(spark, "raw_leaves", []))()
    leave_df = export(
        spark, "raw_leaves", [(1, "1", "Licencia", "1/2/2026", "28/2/2026")]
    )
    assert share_read(deliver(job, tmp_path / "in", leave_df), tmp_path / "job") < 0.2
    assert dict(collect_rows(job.read().select("store_code", "actual_fte"))) == {
        "50A01": NUM_ROWS / 2,
        "50B02": NUM_ROWS / 2 - 1,
    }


def test_scattered_key_lookup_scans_smaller_fraction_as_table_grows(
    spark, tmp_path, share_read
):
    def measure_scan_fraction(num_rows: int) -> float:
        table_dir = tmp_path / str(num_rows)
        people_df = spark.range(num_rows).selectExpr(PERSON_ID_EXPR, "id")
        table = KeyedTable(
            spark, str(table_dir), "person_id string, id long", ["person_id"]
        )
        table.upsert(people_df)
        matched_df = table.read(only=spark.range(100).selectExpr(PERSON_ID_EXPR))
        assert sorted(row.id for row in matched_df.collect()) == list(range(100))
        active_dir = (
            table_dir / "snapshots" if (table_dir / "snapshots").exists() else table_dir
        )
        return share_read(matched_df.select("*").collect, active_dir)

    small, medium, large = map(
        measure_scan_fraction, [NUM_ROWS, 4 * NUM_ROWS, 16 * NUM_ROWS]
    )
    assert small > 0.7 > medium > 0.3 > large


def test_small_upserts_do_not_rewrite_base_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "person_id string, value int",
        ["person_id"],
        snapshot_every=2,
    )
    for version in range(8):
        table.upsert(
            spark.range(10 if version else NUM_ROWS).selectExpr(
                PERSON_ID_EXPR, f"{version} AS value"
            )
        )
    assert {
        Path(path).parent.name.split("-")[0] for path in table.read().inputFiles()
    } == {"1", "7"}
    assert dict(collect_rows(table.read().groupBy("value").count())) == {
        0: NUM_ROWS - 10,
        7: 10,
    }


def test_reads_across_mixed_size_snapshots_match_reference_dict(spark, tmp_path):
    def open_table(**options) -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            schema,
            ["key"],
            snapshot_every=2,
            bulk_bytes=10_000,
            **options,
        )

    schema = "key long, value int"
    rng = random.Random(5)
    states = [{}]
    for version, batch_size in enumerate([20_000, 3, 0, 3000, 5, 7, 2, 15_000, 4]):
        changes = dict.fromkeys(rng.sample(range(25_000), batch_size), version)
        open_table().upsert(make_df(spark, schema, changes.items()))
        states.append(states[-1] | changes)
    assert not open_table().upsert(make_df(spark, schema, [(0, -1)]), version=3)
    keys_df = spark.range(0, 26_000, 37).toDF("key")
    for before_version in (1, 5, 7, 9):
        expected = {
            key: value for key, value in states[before_version].items() if key % 37 == 0
        }
        assert (
            dict(open_table().read(before_version).collect()) == states[before_version]
        )
        assert (
            dict(open_table().read(before_version, only=keys_df).collect()) == expected
        )
    assert dict(open_table(most_listed=10).read(only=keys_df).collect()) == expected
    assert open_table().read(only=keys_df.filter("false")).isEmpty()
