"""Test batch job publishing, reruns, failure recovery and restatement."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import coalesce, expr, lit, raise_error

from staffgauge import storage
from staffgauge.jobs import daily, masters
from staffgauge.plans import assignments, staffing
from staffgauge.plans.feeds import Feeds
from staffgauge.sinks.reports import ReportStore
from staffgauge.sinks.versions import KeyedTable
from tests.small_chain import EXPECTED_SUMMARY, TODAY
from tests.support import assert_same_rows, export, make_df, collect_rows

YESTERDAY = TODAY - timedelta(1)
TOMORROW = TODAY + timedelta(1)


@pytest.fixture(scope="module")
def chain(spark, chain_dir):
    return Feeds.read(spark, chain_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Feeds.read(spark, odd_dir)


@pytest.fixture
def reports(spark, tmp_path):
    return ReportStore(spark, str(tmp_path))


def list_report_files(reports: ReportStore, as_of: date) -> set[Path]:
    return set(Path(reports.folder).glob(f"runs/as_of={as_of}/*/*/part-*"))


def with_failing_column(df, column: str):
    """Return ``df`` with ``column`` replaced by an expression that raises an error when evaluated."""
    return df.withColumn(column, coalesce(raise_error(lit("stopped")), column))


def test_daily_run_publishes_tables_and_diagnostics(chain, reports):
    daily.run_daily(chain, reports, TODAY)
    assert_same_rows(
        reports.read("store_summary"), [(*row, TODAY) for row in EXPECTED_SUMMARY]
    )
    assert_same_rows(
        reports.read("store_pivot", TODAY),
        [(code, name, *reversed(fte)) for code, name, _, *fte in EXPECTED_SUMMARY],
    )
    assert collect_rows(reports.read("unmapped_titles", TODAY)) == [("REPONEDOR", 2, 1)]
    assert collect_rows(reports.read("common_fte_values", TODAY)) == [
        (1, 1.0, 7),
        (2, 0.45, 1),
        (3, 0.7, 1),
    ]
    assert reports.read("fte_profile", TODAY).first().row_count == 9
    assert reports.read("mapping_examples", TODAY).first().job_title == "JEFE"


def test_rerun_overwrites_only_its_date_even_when_empty(chain, reports):
    for day in (YESTERDAY, TODAY):
        daily.publish_report(chain, reports, day)
    files_before = list_report_files(reports, YESTERDAY)
    daily.publish_report(
        chain.replace(roster=chain.raw["roster"].filter("false")), reports, TODAY
    )
    assert list_report_files(reports, YESTERDAY) == files_before
    expected = [
        (YESTERDAY, table, row_count, 2, 6.65)
        for table, row_count in zip(daily.Report._fields, [9, 2, 2])
    ]
    assert_same_rows(daily.read_published_totals(reports), expected)


def test_publish_fans_out_only_people_with_multiple_events(chain, reports, monkeypatch):
    def spy_fan_out(df, *args, fan_out=staffing.fan_out):
        joined_ids.append(set(collect_rows(df.select("person_id"))))
        return fan_out(df, *args)

    joined_ids = []
    monkeypatch.setattr(staffing, "fan_out", spy_fan_out)
    assert daily.publish_report(chain, reports, TODAY).person_detail.count() == 9
    assert joined_ids == [{("77",)}] * 2


def test_published_detail_keeps_all_combinations_of_edge_case_events(
    spark, chain, reports
):
    # Synthetic data: people with zero, one or multiple events, duplicate rows, unparseable timestamps and missing IDs.
    extra_rows = {
        "roster": [(9, None, "Plaza Sur"), (10, "77"), (10, "77"), (11,), (None, "11")],
        "hires": [
            *[(3, "11", "2020-01-01")] * 2,
            (4, "2K", "2021-01-01"),
            (5, "33", "2022-01-01"),
            (6, "33", "sin fecha"),
            (7, "44"),
            (None, "55", "2019-01-01"),
            (8, None, "2018-01-01"),
            (9, "", "2017-01-01"),
        ],
        "terminations": [
            (2, "2K", "2024-01-01"),
            (3, "2K"),
            (4, "77", "2024-02-01"),
            (5, "77", "2025-12-01"),
            (6,),
        ],
    }
    raw = chain.raw | {
        name: chain.raw[name].union(export(spark, f"raw_{name}", rows))
        for name, rows in extra_rows.items()
    }
    raw = {
        table: df.selectExpr("*", "explode(array('north', 'south')) AS folder")
        for table, df in raw.items()
    }
    feeds = Feeds(
        raw | {"hires": raw["hires"].filter("folder = 'north' OR src_row > 1")},
        scope=["folder"],
    )
    actual_df = daily.publish_report(feeds, reports, TODAY).person_detail
    expected_df = staffing.person_detail(feeds, TODAY)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "stop_at", ["person_detail", "store_summary", "store_pivot", "marker"]
)
def test_failed_rerun_leaves_published_report_unchanged(
    chain, reports, monkeypatch, stop_at
):
    def write_with_failure(table, as_of, df, write=reports.write):
        return write(
            table,
            as_of,
            with_failing_column(df, "store_code") if table == stop_at else df,
        )

    def write_partial_marker_and_fail(spark, path, text, write_text=storage.write_text):
        write_text(spark, path, text[: len(text) // 2])
        raise InterruptedError("stopped")

    daily.publish_report(
        chain.replace(leaves=chain.raw["leaves"].filter("false")), reports, TODAY
    )
    totals_before = collect_rows(daily.read_published_totals(reports))
    with monkeypatch.context() as patch, pytest.raises(
        (SparkRuntimeException, InterruptedError), match="stopped"
    ):
        patch.setattr(reports, "write", write_with_failure)
        patch.setattr(storage, "write_text", write_partial_marker_and_fail)
        daily.restate(reports, TODAY, chain.leaves)
    assert_same_rows(daily.read_published_totals(reports), totals_before)
    assert len(totals_before) == 3 and len(reports.unused_runs(TODAY)) == 1

    daily.restate(reports, TODAY, chain.leaves)
    assert_same_rows(reports.read("store_summary", TODAY), EXPECTED_SUMMARY)
    assert len(reports.unused_runs(TODAY)) == 2


def test_restate_rejects_date_without_complete_report(chain, reports):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        daily.publish_detail(
            staffing.person_detail(chain, TODAY),
            with_failing_column(chain.stores, "store_name"),
            reports,
            TODAY,
        )
    assert not reports.is_complete(TODAY)
    with pytest.raises(ValueError, match="no complete report"):
        daily.restate(reports, TODAY, chain.leaves)


def test_csv_summary_files_are_sorted_by_store_code(spark, odd, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    daily.publish_report(odd, ReportStore(spark, str(tmp_path), "csv"), TODAY)
    parts = [
        path.read_text("utf-8").splitlines()
        for path in sorted(tmp_path.rglob("store_summary/*.csv"))
    ]
    codes = [line.split(",")[0] for lines in parts for line in lines[1:]]
    assert len(parts) > 1 and all(lines[0].startswith("store_code,") for lines in parts)
    assert codes == sorted(codes)


def test_backfill_resumes_after_failure(spark, odd, reports):
    class FailingReportStore(ReportStore):
        def write(self, table, as_of, df):
            if (table, as_of) == ("store_summary", TODAY):
                raise InterruptedError
            return super().write(table, as_of, df)

    with pytest.raises(InterruptedError):
        daily.backfill(
            odd,
            FailingReportStore(spark, reports.folder),
            YESTERDAY,
            TOMORROW,
            at_once=2,
        )
    committed_files = list_report_files(reports, YESTERDAY)

    assert daily.backfill(odd, reports, YESTERDAY, TOMORROW) == [TODAY, TOMORROW]
    assert daily.backfill(odd, reports, YESTERDAY, TOMORROW) == []
    assert list_report_files(reports, YESTERDAY) == committed_files
    for day in (YESTERDAY, TODAY, TOMORROW):
        assert_same_rows(
            reports.read("person_detail", day), staffing.person_detail(odd, day)
        )


def test_backfill_scans_leaves_once_and_avoids_per_date_joins(
    chain, reports, written_plans
):
    daily.backfill(chain, reports, YESTERDAY, TOMORROW)
    assert sum(plan.count("raw_leaves.parquet") for plan in written_plans) == 1
    assert sum("raw_store_budget.parquet" in plan for plan in written_plans) == 1
    detail_plans = [plan for plan in written_plans if "staffgauge-detail" in plan]
    assert len(detail_plans) == 3 and not any(
        "Exchange" in plan for plan in detail_plans
    )


def test_multi_pass_backfill_matches_daily_detail_for_edge_cases(
    spark, chain, reports, monkeypatch
):
    # Synthetic data: duplicate, tied, open-ended, reversed and incomplete leaves, and rows without an ID.
    leaves = [
        *[(1, "11", "Licencia", "1/1/2026", "4/2/2026")] * 2,
        (2, "11", "Vacaciones", "1/1/2026", "4/2/2026"),
        (3, "11", None, "6/2/2026", None),
        (4, "11", "Permiso", "1/1/2025", "31/12/2025"),
        (5, "2K", "Licencia", "6/2/2026", "4/2/2026"),
        (6, "33", "Licencia", "1/1/2026", None),
        (7, "33", "Licencia", "20/1/2026", "6/2/2026"),
        (None, "55", "Licencia", "1/2/2026", "28/2/2026"),
        (8, None, "Licencia", "1/2/2026", "28/2/2026"),
        (9, "77", "Licencia", None, "28/2/2026"),
    ]
    roster_df = chain.raw["roster"].union(
        export(spark, "raw_roster", [(9, None, "Plaza Sur"), (10, "11"), (11,)])
    )
    raw = chain.raw | {
        "leaves": export(spark, "raw_leaves", leaves),
        "roster": roster_df.withColumns(
            {"leave": lit("mine"), f"_leave_{TOMORROW:%Y%m%d}": lit("mine too")}
        ),
    }
    raw = {
        table: df.selectExpr("*", "explode(array('north', 'south')) AS folder")
        for table, df in raw.items()
    }
    feeds = Feeds(
        raw | {"leaves": raw["leaves"].filter("folder = 'north' OR src_row > 1")},
        scope=["folder"],
    )
    monkeypatch.setattr(daily, "DATES_PER_PASS", 2)
    daily.publish_report(feeds, reports, TODAY)

    days = [YESTERDAY, TOMORROW, TOMORROW + timedelta(1)]
    assert daily.backfill(feeds, reports, days[0], days[-1]) == days
    for day in days:
        actual_df = reports.read("person_detail", day)
        expected_df = staffing.person_detail(feeds, day)
        assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
        assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_restatement_matches_full_recompute(odd, reports):
    is_late = expr("src_row % 3 != 0")
    daily.publish_report(
        odd.replace(leaves=odd.raw["leaves"].filter(~is_late)), reports, TODAY
    )
    assert (
        not daily.restate(reports, TODAY, odd.leaves.filter(is_late))
        .filter("people_changed > 0")
        .isEmpty()
    )
    assert (
        daily.restate(reports, TODAY, odd.leaves.filter(is_late))
        .filter("people_changed > 0")
        .isEmpty()
    )
    assert_same_rows(
        reports.read("person_detail", TODAY), staffing.person_detail(odd, TODAY)
    )
    assert_same_rows(
        reports.read("store_pivot", TODAY),
        staffing.store_pivot(staffing.store_summary(odd, TODAY)),
    )


def test_quarantine_preserves_raw_values(chain, reports):
    quarantine_df = daily.publish_quarantine(chain, reports, TODAY)
    row = quarantine_df.filter("table_name = 'store_budget' AND src_row = 7").first()
    assert (
        row.reason,
        row.raw_values["authorized_fte"],
        row.raw_values["master_name"],
    ) == (
        "bad_value",
        "2,5",
        "Local Coma",
    )


def test_hr_upsert_handles_out_of_order_and_duplicate_batches(spark, odd, tmp_path):
    master = masters.HrMaster(spark, str(tmp_path))
    raw_df = odd.raw["hr_titles"]
    for batch in (2, 0, 1, 2):
        master.upsert(raw_df.filter(f"pmod(src_row, 3) = {batch}"))
    expected_df = odd.hr_titles.select("person_id", "job_title", "src_row").join(
        odd.overrides.selectExpr(
            "person_id", "override_fte", "src_row AS override_row"
        ),
        "person_id",
        "left",
    )
    assert_same_rows(master.read(), expected_df)


def test_keyed_table_is_consistent_across_failures_replays_and_snapshots(
    spark, tmp_path, monkeypatch
):
    def write_empty_marker_and_fail(session, path, text, write_text=storage.write_text):
        write_text(session, path, "")
        raise InterruptedError

    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)
    expected = {}
    for version in range(7):
        changes = {"always": version, f"key {version % 4}": version}
        changes_df = make_df(spark, schema, changes.items())
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "write_text", write_empty_marker_and_fail)
            table.upsert(changes_df.withColumn("value", lit(-1)))
        assert_same_rows(table.read(), expected.items())
        table.upsert(changes_df)
        table.upsert(changes_df.withColumn("value", lit(-2)), version)
        assert_same_rows(table.read(before=version), expected.items())
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert {
        Path(path).parent.name.split("-")[0] for path in table.read().inputFiles()
    } == {"5", "6"}


def test_assignment_history(spark, tmp_path):
    days = [date(2026, month, 1) for month in (1, 2, 3, 4)]
    snapshots = [
        [("1", "A"), ("1", "a"), ("2", "A")],
        [("1", "OKM A"), ("2", "B")],
        [(None, "A")],
        [("1", "A")],
    ]
    archive_df = export(
        spark,
        "roster_archive",
        [
            (day, n, *row)
            for day, rows in zip(days, snapshots)
            for n, row in enumerate(rows)
        ],
    )
    feeds = Feeds({"roster_archive": archive_df})
    history = masters.AssignmentHistory(spark, str(tmp_path))

    assert (
        history.merge_archive(
            feeds.replace(roster_archive=archive_df.filter("month(export_date) < 3"))
        )
        == days[:2]
    )
    rows_before = collect_rows(history.read())
    with pytest.raises(SparkRuntimeException, match="stopped"):
        history.merge(with_failing_column(feeds.roster_archive, "person_id"), days[2])
    assert_same_rows(history.read(), rows_before)
    assert history.merge_archive(feeds) == days[2:]
    history.merge(feeds.roster_archive, days[3])
    with pytest.raises(ValueError, match="older"):
        history.merge(feeds.roster_archive, date(2026, 1, 15))

    expected = [
        ("1", "A", days[0], days[2], False, 2),
        ("1", "A", days[3], None, True, 1),
        ("2", "A", days[0], days[1], False, 1),
        ("2", "B", days[1], days[2], False, 1),
    ]
    assert_same_rows(history.read(), expected)


def test_headcount_sketches_accumulate_within_error_bounds(spark, sample_dir, tmp_path):
    archive_df = Feeds.read(spark, sample_dir, ["roster_archive"]).roster_archive
    masters.update_headcount_sketches(
        archive_df.filter("export_date < '2026-01-01'"), str(tmp_path)
    )
    sketches_df = masters.update_headcount_sketches(
        archive_df.filter("export_date > '2025-12-01'"), str(tmp_path)
    )
    estimates = {
        (key, day): headcount
        for key, day, headcount in collect_rows(
            assignments.roll_up_headcounts(sketches_df)
        )
    }
    people_by_group = {}
    for day, person_id, key in collect_rows(
        assignments.extract_assignments(archive_df)
    ):
        for group in [(key, str(day)), (key, "*"), ("*", str(day)), ("*", "*")]:
            people_by_group.setdefault(group, set()).add(person_id)
    assert estimates == pytest.approx(
        {group: len(people) for group, people in people_by_group.items()},
        rel=0.03,
        abs=1,
    )
