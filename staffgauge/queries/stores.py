"""Queries for store budgets, store name matching and staff sharing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staffgauge.operators.columns import cast_decimals_to_double
from staffgauge.plans import budget, sharing, stores
from staffgauge.plans.feeds import Feeds
from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.sources.exports import REPORT_TABLES


def budget_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each store's authorized FTE between consecutive monthly budget sheets."""
    feeds = Feeds.read(spark, data_dir, ["store_budget"])
    return cast_decimals_to_double(budget.budget_changes(feeds.raw["store_budget"]))


def unmatched_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster labels that match no budgeted store. Their staff are silently excluded from the summary."""
    return stores.unmatched_labels(
        Feeds.read(spark, data_dir, ["roster", "store_budget"])
    )


def store_label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching store for each unmatched roster label."""
    return stores.label_suggestions(
        Feeds.read(spark, data_dir, ["roster", "store_budget"])
    )


def unstaffed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budgeted stores with no roster rows, and the date each was last staffed."""
    feeds = Feeds.read(spark, data_dir, ["store_budget", "roster", "roster_archive"])
    return cast_decimals_to_double(stores.unstaffed_stores(feeds))


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores whose names normalize to the same join key, causing their staff to be counted at each one."""
    return cast_decimals_to_double(
        stores.key_collisions(Feeds.read(spark, data_dir, ["store_budget", "roster"]))
    )


def store_sharing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of stores that share or exchange staff, directly or transitively."""
    return sharing.sharing_clusters(
        Feeds.read(spark, data_dir, ["store_budget", "roster", "roster_archive"])
    )


def surplus_transfer_plan(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Propose transfers of surplus FTE from over-budget stores to under-budget stores they share staff with."""
    feeds = Feeds.read(spark, data_dir, [*REPORT_TABLES, "roster_archive"])
    return cast_decimals_to_double(sharing.transfer_plan(feeds, as_of))
