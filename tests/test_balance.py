"""Tests that workbooks are scanned once and decoding is balanced across all cores."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from staffgauge.jobs import folders
from staffgauge.scratch import land
from staffgauge.sources import balance
from staffgauge.sources.exports import get_declared_schema, read_export
from staffgauge.sources.files import list_files
from staffgauge.sources.workbooks import (
    decode_workbooks,
    extract_file_outcomes,
    scan_workbooks,
)
from staffgauge.streaming.files import WorkbookIngest
from tests.small_folder import timestamp_at_hour
from tests.support import make_arrow_table, assert_same_rows, collect_rows
from tests.xlsx_files import build_text_workbook


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def table_in(cores, tmp_path):
    """Return a function that writes workbooks of widely varying sizes as a table of `num_parts` Parquet files."""

    def write_workbook_table(num_parts: int) -> str:
        workbooks = [
            build_text_workbook(
                {"A": {row: [f"{n} {row}"] for row in range(n * n % 97)}}
            )
            for n in range(20 * cores)
        ]
        rows = [
            (n, "f", f"{n}.xlsx", timestamp_at_hour(1), workbook)
            for n, workbook in enumerate(workbooks)
        ]
        (folder := tmp_path / "workbooks.parquet").mkdir()
        for part in range(num_parts):
            pq.write_table(
                make_arrow_table(
                    get_declared_schema("workbooks"), rows[part::num_parts]
                ),
                folder / f"{part}.parquet",
            )
        return str(tmp_path)

    return write_workbook_table


def sum_per_partition(df, column) -> list[int]:
    return [
        total
        for _, total in collect_rows(
            df.groupBy(spark_partition_id()).agg(F.sum(column))
        )
    ]


def count_file_bytes_scans_and_shuffles(plan: str) -> tuple[int, int]:
    return len(re.findall("ReadSchema: .*file_bytes", plan)), len(
        re.findall(r"\) Exchange\nInput.*file_bytes", plan)
    )


def test_single_split_table_is_scanned_once_and_repartitioned_by_size(
    spark, table_in, cores, capsys
):
    files_df = read_export(spark, table_in(num_parts=1), "workbooks")
    scan_workbooks(files_df).explain("formatted")
    assert count_file_bytes_scans_and_shuffles(capsys.readouterr().out) == (1, 1)
    partition_sizes = sum_per_partition(
        balance.balance_by_size(files_df), length("file_bytes")
    )
    assert len(partition_sizes) == cores and max(partition_sizes) < 1.05 * min(
        partition_sizes
    )
    assert_same_rows(scan_workbooks(files_df), decode_workbooks(files_df))


def test_multi_split_table_is_scanned_once_without_shuffle(
    spark, table_in, cores, capsys
):
    scanned_df = scan_workbooks(
        read_export(spark, table_in(num_parts=cores), "workbooks").filter(
            "folder = 'f'"
        )
    )
    scanned_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        count_file_bytes_scans_and_shuffles(plan) == (1, 0)
        and "EqualTo(folder,f)" in plan
    )
    assert len(sum_per_partition(scanned_df, lit(1))) == cores


def test_folder_validation_scans_file_contents_once(
    spark, sample_dir, monkeypatch, capsys
):
    def explain_and_land(df, label):
        df.explain("formatted")
        return land(df, label)

    monkeypatch.setattr(folders, "land", explain_and_land)
    folders.validate_folders(read_export(spark, sample_dir, "workbooks"))
    assert count_file_bytes_scans_and_shuffles(capsys.readouterr().out)[0] == 1


def test_stream_is_scanned_once_and_decoded_on_all_cores(
    spark, table_in, cores, tmp_path, capsys
):
    job = WorkbookIngest(spark, str(tmp_path / "job"))
    input_dir = table_in(num_parts=1)
    query = job.start(job.watch(f"{input_dir}/workbooks.parquet"))
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1
    assert len(list(tmp_path.glob("job/landed/kind=file/*.parquet"))) == cores
    decoded_df = decode_workbooks(read_export(spark, input_dir, "workbooks"))
    assert_same_rows(job.landed().select(*decoded_df.columns), decoded_df)


def test_partition_count_scales_with_total_size_and_isolates_oversized_file(spark):
    huge_size = 5 * balance.TARGET_TASK_BYTES
    listing_df = spark.range(4000).selectExpr(
        "id AS file_id", f"IF(id = 7, {huge_size}, id * id % 999983) AS size", "'' uri"
    )
    largest, *others = sorted(
        sum_per_partition(balance.balance_by_size(listing_df), "size"), reverse=True
    )
    assert largest == huge_size and 50 < len(others) < 70
    assert (
        others[0] < balance.TARGET_TASK_BYTES + 10**6
        and others[-2] > balance.TARGET_TASK_BYTES - 2 * 10**6
    )
    assert_same_rows(balance.balance_by_size(listing_df), listing_df)
    assert collect_rows(balance.balance_by_size(listing_df.filter("false"))) == []


def test_small_files_are_distributed_evenly_across_partitions(spark, cores):
    listing_df = spark.range(1000 * cores).selectExpr(
        "id AS file_id", f"2000 + id div {cores} * 10 AS size", "'' uri"
    )
    file_counts = sorted(
        sum_per_partition(
            balance.balance_by_size(listing_df).selectExpr("1 AS files"), "files"
        )
    )
    assert len(file_counts) == cores and file_counts[-1] < 1.2 * file_counts[0]


def test_file_removed_after_listing_is_reported_unreadable(spark, tmp_path):
    for name in ("kept", "removed"):
        (tmp_path / name).write_bytes(build_text_workbook({"A": {0: ["x"]}}))
    listing_df = list_files(spark, str(tmp_path))
    (tmp_path / "removed").unlink()
    expected = [("kept", None), ("removed", "the file was removed after it was listed")]
    assert_same_rows(
        extract_file_outcomes(scan_workbooks(listing_df)).select("file_name", "reason"),
        expected,
    )
