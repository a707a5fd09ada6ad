"""Model prediction queries. Default dates are in the past, so each result also includes the actual outcome."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffgauge.models import columns, forecast, job_groups, risks
from staffgauge.plans.employment import employment_spells
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.staffing import build_weighted_roster
from staffgauge.sources.exports import WEIGHT_TABLES, read_export
from staffgauge.sources.layouts import ALL_LAYOUTS


def suggest_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the job group of each unmapped title, and of held-out catalog titles for evaluation."""
    feeds = Feeds.read(spark, data_dir, WEIGHT_TABLES)
    return job_groups.suggest_job_groups(
        feeds.job_catalog, build_weighted_roster(feeds)
    )


def long_leave_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 11, 1)
) -> DataFrame:
    """Predict the probability that an open or recent medical leave becomes a long leave."""
    return risks.predict_long_leave_risk(
        Feeds.read(spark, data_dir, ["leaves"]).leaves, as_of
    )


def leaver_risk(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 31)
) -> DataFrame:
    """Predict each employee's probability of attrition within six months."""
    feeds = Feeds.read(spark, data_dir, ["hires", "terminations", "leaves"])
    return risks.predict_attrition_risk(
        employment_spells(feeds.hires, feeds.terminations), feeds.leaves, as_of
    )


def store_absence_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 5)
) -> DataFrame:
    """Forecast absence days per store for the next four weeks, including leaves not yet recorded."""
    feeds = Feeds.read(spark, data_dir, ["leaves", "roster", "store_budget"])
    return forecast.forecast_absence(feeds.leaves, feeds.roster, feeds.stores, as_of)


def infer_columns_from_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field-to-column mapping of each archived export from its values instead of its headers."""
    return columns.infer_columns(
        read_export(spark, data_dir, "sheet_rows"), ALL_LAYOUTS
    )
