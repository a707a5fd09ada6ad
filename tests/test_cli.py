"""Tests for the CLI and for running every built-in query on empty tables."""

import shutil

import pytest

from staffgauge.cli import main, get_builtin_queries
from staffgauge.jobs.masters import AssignmentHistory, HrMaster
from staffgauge.session import map_concurrently
from staffgauge.sinks.reports import ReportStore
from staffgauge.sources.xlsx import read_xlsx
from staffgauge.streaming.leaves import PriorityLeaveTracker
from tests.small_chain import SAMPLE_EXPORTS, EXPECTED_SUMMARY, TODAY
from tests.small_folder import SAMPLE_WORKBOOKS
from tests.support import assert_same_rows, collect_rows, write_exports
from tests.xlsx_files import build_text_workbook


def run(command: str, input_dir, output_dir) -> int:
    return main(
        [*command.split(), "--input", str(input_dir), "--output", str(output_dir)]
    )


def test_restate_updates_daily_report(spark, chain_dir, tmp_path, capsys):
    no_leaves_dir = write_exports(
        tmp_path / "early", SAMPLE_EXPORTS | {"raw_leaves": []}
    )
    assert run(f"daily --as-of {TODAY}", no_leaves_dir, tmp_path) == 0
    assert run(f"restate --as-of {TODAY}", chain_dir, tmp_path) == 0
    assert main(["locate", "--as-of", str(TODAY), "--output", str(tmp_path)]) == 0
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert_same_rows(spark.read.parquet(paths["store_summary"]), EXPECTED_SUMMARY)
    restatement_df = spark.read.parquet(paths["restatement"])
    assert_same_rows(
        restatement_df, [("50A01", 3.2, 2.2, -1, 1), ("50B02", 3.45, 3.45, 0, 0)]
    )


def test_missing_feed_fails_before_writing_output(spark, tmp_path, caplog):
    assert run("daily", tmp_path, tmp_path / "out") == 1
    assert "is missing from" in caplog.text
    assert not (tmp_path / "out").exists()


def test_backfill_writes_csv_with_deduplication_enabled(chain_dir, tmp_path):
    assert (
        run(
            f"backfill --first 2026-02-04 --last {TODAY} --format csv --collapse-duplicates",
            chain_dir,
            tmp_path,
        )
        == 0
    )
    csv_text = "".join(
        path.read_text("utf-8")
        for path in tmp_path.glob("runs/*/*/store_summary/*.csv")
    )
    assert csv_text.count("50B02,PLAZA–SUR,3,2.500000,2.450000,-0.050000\n") == 2


def test_folders_command_writes_workbooks_and_diagnostics(spark, sample_dir, tmp_path):
    command = f"folders --from-table --readers-headers --chain --trace --as-of {TODAY}"
    assert run(command, sample_dir, tmp_path) == 0
    assert list(
        tmp_path.glob("workbooks/folder=*/FTE_resultado_2026-02-05_000000.xlsx")
    )
    reports = ReportStore(spark, str(tmp_path))
    assert {
        "chain_store_summary",
        "rejection_findings",
        "source_trace",
        "workbooks",
    } <= reports.tables(TODAY)
    detail_df, profile_df, common_values_df = map(
        reports.read, ("person_detail", "fte_profile", "common_fte_values")
    )
    assert_same_rows(
        profile_df.select("folder", "row_count"), detail_df.groupBy("folder").count()
    )
    max_counts_df = (
        detail_df.groupBy("folder", "nominal_fte")
        .count()
        .groupBy("folder")
        .max("count")
    )
    assert_same_rows(
        common_values_df.filter("rank_no = 1").select("folder", "row_count"),
        max_counts_df,
    )


def test_folders_command_processes_single_input_folder(spark, tmp_path, caplog):
    command = f"folders --workbooks --budget-sheet FEBRERO_26 --as-of {TODAY}"
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    assert run(command, input_dir, tmp_path) == 1
    assert "No folder is usable" in caplog.text
    assert not ReportStore(spark, str(tmp_path)).is_complete(TODAY)

    for name, workbook in SAMPLE_WORKBOOKS.items():
        (input_dir / f"{name}.xlsx").write_bytes(build_text_workbook(workbook))
    assert run(command, input_dir, tmp_path) == 0
    (output_path,) = tmp_path.glob("workbooks/*/*.xlsx")
    summary_rows = [
        cells
        for name, _, _, cells in read_xlsx(output_path.read_bytes())
        if name == "RESUMEN_TIENDAS"
    ]
    assert [
        (code, name, *map(float, metrics)) for code, name, *metrics in summary_rows[1:]
    ] == EXPECTED_SUMMARY


def test_stream_table_maintenance_and_query_commands(
    spark, chain_dir, odd_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{chain_dir}/raw_leaves.parquet", tmp_path / "inbox")
    assert (
        run(
            f"stream priority-leave --as-of {TODAY}",
            tmp_path / "inbox",
            tmp_path / "leaves",
        )
        == 0
    )
    assert PriorityLeaveTracker(spark, f"{tmp_path}/leaves", TODAY).read().count() == 6
    assert run("upsert-hr", chain_dir, tmp_path / "hr") == 0
    assert HrMaster(spark, f"{tmp_path}/hr").read().count() == 7
    assert run("merge-rosters", odd_dir, tmp_path / "history") == 0
    assert not AssignmentHistory(spark, f"{tmp_path}/history").read().isEmpty()
    assert run("quarantine", chain_dir, tmp_path / "dropped") == 0
    assert ReportStore(spark, f"{tmp_path}/dropped").read("quarantine").count() == 10
    assert (
        run("query store_summary --as-of 2026-03-01", chain_dir, tmp_path / "march")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/march").select("actual_fte"), [(3.2,), (3.45,)]
    )


@pytest.mark.parametrize(
    "command",
    ["query clean_roster --as-of 2026-01-01", "stream store-gap", "query nonsense"],
)
def test_invalid_arguments_are_rejected(command):
    with pytest.raises(SystemExit):
        run(command, "in", "out")


def test_builtin_queries_handle_empty_tables(spark, empty_dir):
    queries = get_builtin_queries()
    results = map_concurrently(
        spark, lambda query: collect_rows(query(spark, empty_dir)), queries.values()
    )
    non_empty_results = {name: rows for name, rows in zip(queries, results) if rows}
    assert non_empty_results == {
        "fte_profile": [(0, *[None] * 7)],
        "report_control_totals": [(0,) * 11],
    }
