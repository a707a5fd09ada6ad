"""Data quality reports for matching roster rows to stores by name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from staffgauge.functions.text import normalize_text, store_key
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import AggregateSpec, aggregate_by_key
from staffgauge.operators.similarity import find_fuzzy_matches
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.scratch import cut_lineage


def with_duplicate_key_stats(stores: DataFrame) -> DataFrame:
    """Add ``stores_sharing``, the number of stores with the same key, and ``is_last``, which flags the last of them.

    The window runs over stores rather than staff, so its partition size is bounded by the number of store codes.
    """
    window = Window.partitionBy("store_key")
    return stores.withColumns(
        {
            "stores_sharing": count("*").over(window),
            "is_last": col("src_row") == F.max("src_row").over(window),
        }
    )


@single_run
def key_collisions(feeds: Feeds) -> DataFrame:
    """Return stores whose names normalize to the same join key, so the report counts their staff at each of them."""
    collisions = with_duplicate_key_stats(
        feeds.stores.filter("store_key != ''")
    ).filter("stores_sharing > 1")
    return collisions.join(
        aggregate_by_key(["store_key"], [_roster_row_count_fact(feeds)]),
        "store_key",
        "left",
    ).selectExpr(
        "store_code",
        "store_key",
        "store_name",
        "authorized_fte",
        "stores_sharing",
        "is_last",
        "coalesce(roster_rows, 0) AS roster_rows",
    )


@single_run
def unstaffed_stores(feeds: Feeds) -> DataFrame:
    """Return budgeted stores omitted from the summary for having no staff, with the date they were last staffed."""
    archived = _aggregate_by_label(
        feeds, "roster_archive", expr("max(export_date) AS export_date")
    )
    agg_specs = [
        _roster_row_count_fact(feeds),
        AggregateSpec("last_staffed_on", archived, col("export_date"), F.max),
    ]
    store_stats = lookup_join(
        feeds.stores, aggregate_by_key(["store_key"], agg_specs), "store_key"
    )
    return store_stats.filter("roster_rows IS NULL").select(
        "store_code", "store_name", "authorized_fte", "last_staffed_on"
    )


@single_run
def unmatched_labels(feeds: Feeds) -> DataFrame:
    """Return roster store keys that match no budgeted store. Their staff is excluded from the summary.

    The reason is ``not_in_force`` if the name appears in another budget sheet or in an invalid budget row.
    """
    unmatched = lookup_join(
        feeds.roster, feeds.stores.select("store_key"), "store_key", how="left_anti"
    )
    grouping_sets = [["store_key", "store_label"], ["store_key", "person_id"]]
    counts = unmatched.groupingSets(
        grouping_sets, "store_key", "store_label", "person_id"
    ).count()
    key_stats = counts.groupBy("store_key").agg(
        expr(
            "(min(struct(-count, store_label)) FILTER (WHERE person_id IS NULL)).store_label AS common_label"
        ),
        expr("sum(count) FILTER (WHERE person_id IS NULL) AS roster_rows"),
        expr("count(person_id) AS people"),
    )
    names = feeds.raw["store_budget"].select("master_name").distinct()
    budget_keys = names.select(
        store_key(normalize_text("master_name"), feeds.rules).alias("store_key")
    ).distinct()
    with_reason = lookup_join(
        key_stats, budget_keys.withColumn("reason", lit("not_in_force")), "store_key"
    )
    return with_reason.withColumn(
        "reason", expr("IF(store_key = '', 'blank', coalesce(reason, 'unknown'))")
    )


@single_run
def label_suggestions(feeds: Feeds, edits: int = 2) -> DataFrame:
    """Suggest the nearest budget key within edit distance ``edits`` for each unmatched roster key, with a tie count."""
    agg_specs = [
        _roster_row_count_fact(feeds),
        AggregateSpec("code", feeds.stores, col("store_code"), F.min),
    ]
    key_stats = cut_lineage(
        aggregate_by_key(["store_key"], agg_specs).filter("store_key != ''")
    )
    unmatched = key_stats.filter("code IS NULL").selectExpr(
        "store_key AS probe", "roster_rows"
    )
    budget_keys = key_stats.filter("code IS NOT NULL").selectExpr(
        "store_key AS target", "code"
    )
    best_matches = (
        find_fuzzy_matches(unmatched, budget_keys, edits)
        .join(budget_keys, "target")
        .groupBy("probe", "distance")
        .agg(expr("min(struct(target, code)) AS first"), expr("count(*) AS tied"))
        .groupBy("probe")
        .agg(expr("min(struct(distance, first, tied)) AS best"))
    )
    return unmatched.join(best_matches, "probe", "left").selectExpr(
        "probe AS store_key",
        "roster_rows",
        "best.first.target AS suggested_key",
        "best.first.code AS suggested_code",
        "best.distance AS distance",
        "coalesce(best.tied, 0) AS tied_keys",
    )


def _aggregate_by_label(feeds: Feeds, table: str, agg_expr: Column) -> DataFrame:
    """Aggregate a roster by raw store label, then add ``store_key``, so that each label is normalized only once."""
    labels = feeds.raw[table].groupBy("store_label").agg(agg_expr)
    return labels.withColumn(
        "store_key", store_key(normalize_text("store_label"), feeds.rules)
    )


def _roster_row_count_fact(feeds: Feeds) -> AggregateSpec:
    return AggregateSpec(
        "roster_rows",
        _aggregate_by_label(feeds, "roster", expr("count(*) AS uses")),
        col("uses"),
        F.sum,
    )
