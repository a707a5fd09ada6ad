"""Find stores that share staff and plan FTE transfers between them.

All stores where one person has worked form a clique. An agency ID can link thousands of stores, so each
clique is represented as a set, identified by ``circle``, and is never expanded into pairwise edges.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, inline, struct

from staffgauge.operators.components import connected_components
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import union_tables
from staffgauge.operators.settlement import settle_balances
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.staffing import compute_store_gaps
from staffgauge.scratch import truncate_lineages
from staffgauge.session import get_shuffle_partitions


@single_run
def staff_circles(feeds: Feeds) -> DataFrame:
    """Return one row per clique (``circle``) and member ``store_key``, with the clique's smallest key as ``hub``.

    Only budgeted store keys are collected, so each person's set is bounded by the number of store codes. People
    with the same set share one clique.
    """
    assignments = union_tables(
        roster.select("person_id", "store_key")
        for roster in (feeds.roster, feeds.roster_archive)
    )
    return (
        lookup_join(
            assignments.filter("person_id != ''"),
            feeds.stores.select("store_key"),
            "store_key",
            how="left_semi",
        )
        .groupBy("person_id")
        .agg(expr("sort_array(collect_set(store_key)) AS keys"))
        .groupBy("keys")
        .agg(expr("min(person_id) AS circle"), expr("min(keys[0]) AS hub"))
        .selectExpr("circle", "hub", "explode(keys) AS store_key")
    )


@single_run
def sharing_clusters(feeds: Feeds) -> DataFrame:
    """Return each store's connected component in the staff-sharing graph and its number of direct neighbours."""
    stores, cliques = truncate_lineages(
        feeds.stores.select("store_code", "store_key"), staff_circles(feeds)
    )
    components = connected_components(
        cliques.selectExpr("hub AS src", "store_key AS dst")
    ).toDF("store_key", "pool")
    joined = stores.join(components, "store_key", "left").join(
        _count_reachable_stores(cliques, stores), "store_key", "left"
    )
    # A store with no staff history is a singleton cluster. The number of store codes bounds the window partition size.
    cluster_window = Window.partitionBy(
        "pool", expr("IF(pool IS NULL, store_code, NULL)")
    )
    return joined.select(
        "store_code",
        F.min("store_code").over(cluster_window).alias("cluster_id"),
        count("*").over(cluster_window).alias("cluster_size"),
        expr("coalesce(in_reach - 1, 0) AS neighbours"),
    )


@single_run
def transfer_plan(feeds: Feeds, as_of: date) -> DataFrame:
    """Allocate surplus FTE to directly linked understaffed stores until no further transfer is possible."""
    gaps = compute_store_gaps(feeds, as_of).select("store_code", "store_key", "gap_fte")
    gaps, cliques = truncate_lineages(gaps, staff_circles(feeds))
    members = lookup_join(cliques, gaps, "store_key", how="inner")
    transfers = settle_balances(
        members.selectExpr(
            "circle AS group", "store_code AS party", "gap_fte AS balance"
        )
    )
    return (
        transfers.toDF("from_store", "to_store", "transfer_fte")
        .join(
            gaps.selectExpr("store_code AS from_store", "gap_fte AS from_gap_fte"),
            "from_store",
        )
        .join(
            gaps.selectExpr("store_code AS to_store", "gap_fte AS to_gap_fte"),
            "to_store",
        )
        .select("from_store", "to_store", "from_gap_fte", "to_gap_fte", "transfer_fte")
    )


def _count_reachable_stores(cliques: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the distinct stores across each store key's cliques, including the key's own stores.

    Each clique is encoded as a sparse bitmap of 64-bit words, where a key's bit index is its smallest store code
    parsed as base 36. The bitmaps of a key's cliques are merged with bitwise OR. A two-store clique needs at most
    two words, and one with all 46,656 codes needs 729. Keys shared by several stores use separate words, weighted
    by the number of stores.
    """
    key_slots = stores.groupBy("store_key").agg(
        expr("bigint(conv(min(store_code), 36, 10)) AS slot"),
        expr("count(*) AS stores"),
    )
    bitmaps = (
        lookup_join(cliques, key_slots, "store_key", how="inner")
        .groupBy("circle", "stores", expr("slot DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits"))
        .groupBy("circle")
        .agg(collect_list(struct("stores", "word", "bits")).alias("words"))
    )
    bit_counts = (
        lookup_join(cliques, bitmaps, "circle", how="inner")
        .repartition(get_shuffle_partitions(cliques.sparkSession), "store_key")
        .select("store_key", inline("words"))
        .groupBy("store_key", "stores", "word")
        .agg(expr("bit_count(bit_or(bits)) AS keys"))
    )
    return bit_counts.groupBy("store_key").agg(expr("sum(stores * keys) AS in_reach"))
