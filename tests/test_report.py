"""Tests for the report's business rules, using a store chain small enough to verify by hand."""

import shutil

import pytest
from pyspark.sql.functions import col, explode, lit

from staffgauge.plans import diagnostics, gaps, staffing
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.history import staffing_history
from staffgauge.plans.leaves import select_priority_leave
from staffgauge.queries.report import collapsed_store_summary
from staffgauge.rules import Rules
from staffgauge.sources.exports import CSV_OPTIONS, REPORT_TABLES, FeedError
from tests.small_chain import EXPECTED_SUMMARY, TODAY
from tests.support import assert_same_rows, export, make_df, collect_rows


@pytest.fixture(scope="module")
def feeds(spark, chain_dir):
    return Feeds.read(spark, chain_dir)


def test_person_detail(feeds):
    detail = staffing.person_detail(feeds, TODAY)
    expected = {
        "exactly 15 days is not long, and a termination removes nobody": (
            "11",
            "50A01",
            1,
            True,
            15,
            1,
        ),
        "the leave is over, and the group factor beats the catalog": (
            "2K",
            "50A01",
            0.7,
            False,
            31,
            0.7,
        ),
        "16 days from today, and current beats longer": ("33", "50A01", 1, True, 16, 0),
        "the last valid override beats the leave": ("44", "50A01", 1, True, 28, 0.5),
        "a longer vacation outranks the medical leave": ("55", "50B02", 1, True, 30, 1),
        "an open leave has no length, and the roster's title stands in": (
            "66",
            "50B02",
            0.45,
            True,
            None,
            0.45,
        ),
        "a catalog weight out of range gives the default": (
            "77",
            "50B02",
            1,
            None,
            None,
            1,
        ),
        "a second hire repeats the row": ("77", "50B02", 1, None, None, 1),
        "no store, and zero is a real override": ("88", None, 1, None, None, 0),
    }
    columns = [
        "person_id",
        "store_code",
        "nominal_fte",
        "leave_current",
        "leave_days",
        "actual_fte",
    ]
    assert_same_rows(detail.select(columns), expected.values())


def test_store_summary_matches_aggregated_detail(feeds):
    assert_same_rows(staffing.store_summary(feeds, TODAY), EXPECTED_SUMMARY)
    assert_same_rows(
        staffing.summarize_detail(staffing.person_detail(feeds, TODAY), feeds.stores),
        EXPECTED_SUMMARY,
    )


@pytest.mark.parametrize(
    ("rules", "actual"),
    [
        (Rules(collapse_duplicates=True), [2.2, 2.45]),
        (Rules(roster_title_fallback=False), [2.2, 4.0]),
        (Rules(long_leave_days=14), [1.2, 3.45]),
        (Rules(key_prefixes=("OKM", "OXXO")), [2.2, 3.0]),
    ],
)
def test_rules_are_configurable(feeds, rules, actual):
    summary = staffing.store_summary(Feeds(feeds.raw, rules), TODAY)
    assert_same_rows(
        summary.select("store_code", "actual_fte"), zip(["50A01", "50B02"], actual)
    )


def test_deduplicated_detail_matches_collapsed_store_summary(spark, odd_dir):
    feeds = Feeds.read(spark, odd_dir, rules=Rules(collapse_duplicates=True))
    summary = staffing.summarize_detail(
        staffing.person_detail(feeds, TODAY), feeds.stores
    )
    expected = collapsed_store_summary(spark, odd_dir).filter("headcount > 0")
    assert_same_rows(
        summary.select("store_code", "headcount", "actual_fte"),
        expected.select("store_code", "headcount", "collapsed_fte"),
    )


def test_deduplicated_history_matches_summary_for_each_export_date(spark, odd_dir):
    rules = Rules(collapse_duplicates=True)
    raw = Feeds.read(spark, odd_dir, [*REPORT_TABLES, "roster_archive"]).raw
    actual = collect_rows(staffing_history(Feeds(raw, rules)))
    expected = []
    for export_date, sheet in {(row[0], row[2]) for row in actual}:
        roster = (
            raw["roster_archive"].filter(col("export_date") == export_date).distinct()
        )
        summary = staffing.store_summary(
            Feeds(raw | {"roster": roster}, rules, budget_sheet=sheet), export_date
        )
        expected += [
            (export_date, store_code, sheet, *metrics)
            for store_code, _, *metrics in collect_rows(summary)
        ]
    assert len({row[0] for row in actual}) > 1
    assert_same_rows(actual, expected)


def test_single_run_analysis_rejects_multiple_runs(feeds):
    folder_col = explode(lit(["north", "south"]))
    multi_run_feeds = Feeds(
        {table: df.withColumn("folder", folder_col) for table, df in feeds.raw.items()},
        scope=["folder"],
    )
    with pytest.raises(ValueError, match="one run at a time"):
        gaps.gap_bridge(multi_run_feeds, TODAY)
    expected = [
        ("50A01", 4, 3.7, 2, 0.5, 2.2, 4, -1.8),
        ("50B02", 4, 3.45, 0, 0, 3.45, 2.5, 0.95),
    ]
    assert_same_rows(
        gaps.gap_bridge(multi_run_feeds.select_run(folder="north"), TODAY), expected
    )


def test_budget_sheet_can_be_selected_by_name(feeds):
    assert collect_rows(
        Feeds(feeds.raw, budget_sheet="ENERO_26").stores.select(
            "store_code", "authorized_fte"
        )
    ) == [("50A01", 7)]
    with pytest.raises(FeedError, match="no sheet named ENERO_27"):
        staffing.store_summary(Feeds(feeds.raw, budget_sheet="ENERO_27"), TODAY)


@pytest.mark.parametrize("collapse", [False, True])
def test_extra_roster_columns_are_passed_through(feeds, collapse):
    extra_columns = [
        "N.º de `turno`",
        "copies",
        "leave",
        "group_fte",
        "weight_source",
        "last",
        "store_key",
        "_match",
    ]
    roster = feeds.raw["roster"].select(
        "*", *(lit(f" {name} ").alias(name) for name in [*extra_columns, "store_code"])
    )
    detail = staffing.person_detail(
        Feeds(feeds.raw | {"roster": roster}, Rules(collapse_duplicates=collapse)),
        TODAY,
    )
    first_row = detail.filter("src_row = 1").first().asDict()
    assert first_row["store_code"] == "50A01"
    assert first_row[extra_columns[0]] == f" {extra_columns[0]} "
    assert {f" {name} " for name in [*extra_columns, "store_code"]} <= set(
        first_row.values()
    )


def test_roster_job_title_column_is_optional(feeds):
    weighted_roster = staffing.build_weighted_roster(
        feeds.replace(roster=feeds.raw["roster"].drop("job_title"))
    )
    assert collect_rows(
        weighted_roster.filter("person_id = '66'").select("job_title", "weight_source")
    ) == [("", "default")]


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("roster", "store_label"),
        ("hr_titles", "job_title"),
        ("store_budget", "authorized_fte"),
        ("job_catalog", "job_group"),
    ],
)
def test_missing_required_column_raises(feeds, table, column):
    with pytest.raises(FeedError, match=f"lacks {column}"):
        feeds.replace(**{table: feeds.raw[table].drop(column)})


def test_optional_table_with_missing_column_is_treated_as_empty(feeds, caplog):
    incomplete_feeds = feeds.replace(
        hires=feeds.raw["hires"].drop("hired_at"),
        leaves=feeds.raw["leaves"].drop("end_date"),
    )
    assert (
        "Feed raw_leaves lacks end_date; table leaves is treated as empty"
        in caplog.text
    )
    assert_same_rows(
        staffing.store_summary(incomplete_feeds, TODAY).select("actual_fte"),
        [(3.2,), (2.45,)],
    )


def test_missing_export_raises_and_csv_export_is_accepted(
    spark, feeds, chain_dir, tmp_path
):
    input_dir = str(
        shutil.copytree(
            chain_dir, tmp_path / "in", ignore=shutil.ignore_patterns("raw_leaves*")
        )
    )
    with pytest.raises(FeedError, match="raw_leaves is missing"):
        Feeds.read(spark, input_dir)
    feeds.raw["leaves"].write.options(**CSV_OPTIONS).csv(f"{input_dir}/raw_leaves.csv")
    assert_same_rows(
        staffing.store_summary(Feeds.read(spark, input_dir), TODAY), EXPECTED_SUMMARY
    )


def test_numeric_id_column_is_rejected(spark, tmp_path):
    spark.range(1).selectExpr("int(id) AS src_row", "1e8 AS person_id").write.parquet(
        f"{tmp_path}/raw_hr.parquet"
    )
    with pytest.raises(FeedError, match="stores person_id as double instead of string"):
        Feeds.read(spark, str(tmp_path), ["hr_titles"])


def test_priority_leave_tie_breaking(spark, feeds):
    leaves = [
        (1, "1", "open", "1/3/2026", None),
        (2, "1", "reversed beats open", "1/3/2026", "1/1/2026"),
        (3, "2", "earlier", "1/2/2026", "9/2/2026"),
        (4, "2", "later start wins", "2/2/2026", "10/2/2026"),
        (2**63 - 1, "3", "repeat", "1/2/2026", "9/2/2026"),
        (-(2**63), "3", "first row wins", "1/2/2026", "9/2/2026"),
    ]
    priority_leaves = select_priority_leave(
        feeds.replace(leaves=export(spark, "raw_leaves", leaves)).leaves, TODAY
    )
    assert_same_rows(priority_leaves.select("src_row"), [(2,), (4,), (-(2**63),)])


def test_quartiles_are_interpolated(spark):
    fte_counts = make_df(
        spark, "nominal_fte double, row_count long", [(1, 1), (2, 1), (3, 1), (4, 1)]
    )
    assert_same_rows(
        diagnostics.fte_profile(fte_counts),
        [(4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4)],
    )
    assert_same_rows(
        diagnostics.fte_profile(fte_counts.filter("nominal_fte = 2")),
        [(1, 2, None, 2, 2, 2, 2, 2)],
    )
