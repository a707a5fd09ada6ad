"""Queries for the cleaned feeds and audits of how their raw values were parsed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffgauge.functions.text import normalize_text
from staffgauge.jobs.daily import publish_quarantine
from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.plans import audits, employment
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import is_current
from staffgauge.plans.titles import with_title_hours
from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.scratch import new_scratch_path
from staffgauge.sinks.reports import ReportStore


def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with normalized IDs, labels and titles, plus the store join key."""
    return Feeds.read(spark, data_dir, ["roster"]).roster


def clean_store_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid stores and their authorized FTE from the effective budget sheet."""
    stores = Feeds.read(spark, data_dir, ["store_budget"]).stores
    return cast_decimals_to_double(
        stores,
        "store_code",
        "sheet",
        "src_row",
        "master_name",
        "store_key",
        "store_name",
        "authorized_fte",
    )


def clean_employment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hire and termination rows with normalized IDs and parsed timestamps."""
    feeds = Feeds.read(spark, data_dir, ["hires", "terminations"])
    return employment.union_employment_events(feeds.hires, feeds.terminations)


def clean_hr_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's current job title from the HR list."""
    return Feeds.read(spark, data_dir, ["hr_titles"]).hr_titles.select(
        "person_id", "job_title", "src_row"
    )


def clean_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's FTE override from the HR list."""
    overrides = Feeds.read(spark, data_dir, ["overrides"]).overrides
    return cast_decimals_to_double(overrides, "person_id", "override_fte", "src_row")


def clean_override_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's FTE override from the separate, manually maintained list."""
    overrides = Feeds.read(spark, data_dir, ["override_list"]).override_list
    return cast_decimals_to_double(overrides, "person_id", "override_fte", "src_row")


def clean_leaves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return typed leave records with their duration, category and whether they are active on ``as_of``."""
    return Feeds.read(spark, data_dir, ["leaves"]).leaves.select(
        "src_row",
        "person_id",
        "leave_type",
        "start_date",
        "end_date",
        "leave_days",
        "is_medical",
        "is_vacation",
        is_current(as_of).alias("leave_current"),
    )


def clean_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table mapping job titles to job groups and catalog weights."""
    catalog = Feeds.read(spark, data_dir, ["job_catalog"]).job_catalog
    return cast_decimals_to_double(
        catalog, "job_title", "job_group", "catalog_fte", "src_row"
    )


def clean_group_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table mapping job groups to FTE factors."""
    factors = Feeds.read(spark, data_dir, ["group_factors"]).group_factors
    return cast_decimals_to_double(factors, "job_group", "group_fte", "src_row")


def feed_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write raw rows dropped during cleaning to a quarantine table and return them with their rejection reasons."""
    feeds = Feeds.read(spark, data_dir, audits.SCREENED_TABLES)
    quarantine = publish_quarantine(
        feeds, ReportStore(spark, new_scratch_path(spark, "report")), as_of
    )
    return quarantine.select("table_name", "src_row", "reason", "winner_row")


def store_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized text, accent-stripped text, join key and display name of each raw store name."""
    return audits.label_keys(Feeds.read(spark, data_dir, audits.LABEL_COLUMNS))


def number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each numeric string is parsed, and which values fail only because of a decimal comma."""
    return cast_decimals_to_double(
        audits.number_readings(Feeds.read(spark, data_dir, audits.NUMBER_COLUMNS))
    )


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day-first and month-first parsing of each date string."""
    return audits.date_readings(Feeds.read(spark, data_dir, audits.DATE_COLUMNS))


def title_hours_fte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive FTE from the weekly hours in each HR row's job title."""
    raw = Feeds.read(spark, data_dir, ["hr_titles"]).raw["hr_titles"]
    return cast_decimals_to_double(
        with_title_hours(
            raw.select("src_row", normalize_text("job_title").alias("job_title"))
        )
    )


def person_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds contain each person, matching on normalized ID."""
    return audits.id_coverage(Feeds.read(spark, data_dir, audits.PERSON_COUNT_COLUMNS))


def ids_unknown_to_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify roster IDs with no match in the HR list as zero-padded, mistyped or missing."""
    return audits.ids_unknown_to_hr(
        Feeds.read(spark, data_dir, ["roster", "hr_titles"])
    )


def override_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile overrides in the HR list against the manually maintained list."""
    feeds = Feeds.read(spark, data_dir, ["overrides", "override_list"])
    return cast_decimals_to_double(
        audits.reconcile_overrides(feeds.overrides, feeds.override_list)
    )
