"""Test row-level lineage of each person's FTE, using the small store chain with hand-computed results."""

from staffgauge.jobs import folders
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.provenance import source_trace
from staffgauge.plans.staffing import person_detail
from staffgauge.sources.exports import read_export
from tests.small_chain import TODAY
from tests.small_folder import (
    SAMPLE_WORKBOOKS,
    BUDGET,
    LEAVES,
    ROSTER,
    make_file_rows,
    make_roster_workbook,
)
from tests.support import assert_same_rows, export, collect_rows


def test_trace_identifies_deciding_source_row_for_each_rule(spark, chain_dir):
    trace_df = source_trace(Feeds.read(spark, chain_dir), TODAY)
    expected = [
        (1, "group_factors", 1, 1),
        (2, "group_factors", 2, 0.7),
        (3, "leaves", 3, 0),
        (4, "overrides", 4, 0.5),
        (5, "group_factors", 1, 1),
        (6, "job_catalog", 3, 0.45),
        (7, "roster", 7, 1),
        (8, "overrides", 8, 0),
    ]
    assert_same_rows(
        trace_df.filter("is_deciding").select(
            "roster_row", "table_name", "src_row", "actual_fte"
        ),
        expected,
    )
    rehire_sources = [
        ("roster", 7),
        ("store_budget", 4),
        ("hires", 1),
        ("hires", 2),
        ("hr_titles", 7),
    ]
    assert_same_rows(
        trace_df.filter("roster_row = 7").select("table_name", "src_row"),
        rehire_sources,
    )


def test_trace_grows_linearly_with_hires_and_terminations(spark, chain_dir):
    events_df = spark.range(30_000).selectExpr(
        "id AS src_row", "'7-7' AS person_id", "'2020-01-01' AS hired_at"
    )
    feeds = Feeds.read(spark, chain_dir).replace(
        hires=events_df,
        terminations=events_df.toDF(*events_df.columns[:2], "terminated_at"),
    )
    assert source_trace(feeds, TODAY).filter("roster_row = 7").count() == 60_003


def test_trace_resolves_file_and_sheet_per_folder(spark):
    rows = make_file_rows(
        "f",
        SAMPLE_WORKBOOKS
        | {ROSTER: make_roster_workbook(("3-3", "Ñuñoa"), (None, "?"))},
    ) + make_file_rows("other", SAMPLE_WORKBOOKS, 2)
    rows += make_file_rows("failed", SAMPLE_WORKBOOKS | {BUDGET: b""})
    trace_df = folders.trace_to_cells(
        folders.validate_folders(export(spark, "workbooks", rows).coalesce(1)), TODAY
    )
    expected = [
        (2, "roster", 2, f"{ROSTER} 1.xlsx", "Sheet1", "33", 0, False),
        (2, "store_budget", 8, f"{BUDGET} 1.xlsx", "FEBRERO_26", "33", 0, False),
        (2, "hr_titles", 3, "ListaEmpleados_Talana 1.xlsx", "A", "33", 0, False),
        (2, "leaves", 3, f"{LEAVES} 1.xlsx", "A", "33", 0, True),
        (2, "job_catalog", 5, "Agrupador 5 1.xlsx", "AGRUPADOR", "33", 0, False),
        (2, "group_factors", 3, f"{BUDGET} 1.xlsx", "COMPOSICION FTE", "33", 0, False),
        (3, "roster", 3, f"{ROSTER} 1.xlsx", "Sheet1", "", 1, True),
    ]
    assert_same_rows(trace_df.filter("folder != 'other'").drop("folder"), expected)


def test_folder_trace_matches_person_detail_and_source_cells(spark, data_dir):
    intake = folders.validate_folders(read_export(spark, data_dir, "workbooks"))
    trace_rows = collect_rows(folders.trace_to_cells(intake, TODAY))
    assert len({row[:4] for row in trace_rows}) == len(trace_rows) > 0
    detail_df = person_detail(folders.extract_folder_feeds(intake), TODAY).select(
        "folder", "src_row", "person_id", "actual_fte"
    )
    assert_same_rows(
        [(*row[:2], *row[6:8]) for row in trace_rows if row[-1]], detail_df.distinct()
    )
    source_locations = set(
        collect_rows(intake.grid.select("folder", "src_row", "file_name", "sheet"))
    )
    assert {(row[0], *row[3:6]) for row in trace_rows} <= source_locations
