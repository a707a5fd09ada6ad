"""Queries for employee leaves, employment history, job titles and store transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffgauge.jobs.masters import update_headcount_sketches
from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.plans import absence, assignments, employment, leaves, titles
from staffgauge.plans.feeds import Feeds
from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.scratch import new_scratch_path
from staffgauge.sources.exports import WEIGHT_TABLES


def priority_leave(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Select each person's highest-priority leave on the evaluation date."""
    return leaves.select_priority_leave(
        Feeds.read(spark, data_dir, ["leaves"]).leaves, as_of
    )


def medical_leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's overlapping and adjacent medical leaves into continuous intervals."""
    return absence.merge_medical_spells(Feeds.read(spark, data_dir, ["leaves"]).leaves)


def masked_medical_leaves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find people on long medical absence who are not flagged by the long-leave rule."""
    feeds = Feeds.read(spark, data_dir, ["leaves", "roster"])
    return absence.masked_medical_leaves(feeds.leaves, feeds.roster, as_of)


def monthly_store_absence(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count absence person-days per store and month for current staff, breaking out medical leave and vacation."""
    feeds = Feeds.read(spark, data_dir, ["leaves", "roster", "store_budget"])
    return absence.monthly_store_absence(
        feeds.leaves, feeds.roster, feeds.stores, as_of
    )


def approx_leave_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration quantiles per leave type, for comparison with the long-leave threshold."""
    return absence.leave_length_quantiles(
        Feeds.read(spark, data_dir, ["leaves"]).leaves
    )


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair hires with terminations to build employment periods, including rehires."""
    feeds = Feeds.read(spark, data_dir, ["hires", "terminations"])
    return employment.employment_spells(feeds.hires, feeds.terminations)


def monthly_turnover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute hires, exits, headcount and turnover per job group and completed month."""
    feeds = Feeds.read(
        spark, data_dir, ["hires", "terminations", "hr_titles", "job_catalog"]
    )
    spells = employment.employment_spells(feeds.hires, feeds.terminations)
    return employment.monthly_turnover(
        spells, feeds.hr_titles, feeds.job_catalog, as_of
    )


def terminated_on_roster(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find terminated employees who remain on the roster and therefore still count toward capacity."""
    feeds = Feeds.read(spark, data_dir, ["roster", "hires", "terminations"])
    return employment.terminated_on_roster(
        feeds.roster, feeds.hires, feeds.terminations, as_of
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect joiners, leavers and store transfers between consecutive roster exports."""
    feeds = Feeds.read(spark, data_dir, ["roster_archive"])
    return assignments.roster_changes(feeds.roster_archive)


def approx_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headcount per store, per export and overall by merging stored sketches."""
    archive = Feeds.read(spark, data_dir, ["roster_archive"]).roster_archive
    return assignments.roll_up_headcounts(
        update_headcount_sketches(archive, new_scratch_path(spark, "sketches"))
    )


def title_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job title mismatches between the roster and HR, with their FTE impact."""
    return cast_decimals_to_double(
        titles.source_conflicts(Feeds.read(spark, data_dir, WEIGHT_TABLES))
    )


def title_weight_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose weight in the report is inconsistent with their stated weekly hours."""
    return cast_decimals_to_double(
        titles.weight_disagreements(Feeds.read(spark, data_dir, WEIGHT_TABLES))
    )


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled and variant job titles so the catalog can be extended one cluster at a time."""
    return titles.cluster_title_variants(
        *Feeds.read(
            spark, data_dir, ["roster", "hr_titles", "job_catalog"]
        ).raw.values()
    )
