"""Settle surpluses against shortfalls within overlapping groups."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    last,
    lead,
    lit,
    shiftright,
    when,
    xxhash64,
)

from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import union_tables
from staffgauge.scratch import cut_lineage, land

# A party's groups are summed in 2 ** LANE_BITS rank buckets, so a party in many groups does not cause skew.
LANE_BITS = 7


def settle_balances(members: DataFrame) -> DataFrame:
    """Compute transfers (``giver``, ``taker``, ``amount``) that leave no group with both a surplus and a shortfall.

    ``members`` has one row per ``group`` and ``party``, with the party's signed decimal ``balance``, which caps
    its transfers. Pairs within a group are never enumerated: each iteration allocates every party's balance
    across its groups, and each group matches its allocations in one sweep. Groups are ranked in a new
    pseudo-random order per iteration. The top-ranked group is always settled and, as in randomized parallel
    matching, so is a sizable fraction of the rest. The result is deterministic.
    """
    decimal_type = members.schema["balance"].dataType
    unsettled = land(_filter_with_counterparties(members), "settlement")
    transfer_batches = []
    for seed in count():
        transfers = cut_lineage(
            _match(_allocate_balances(unsettled, seed)).withColumn(
                "amount", col("amount").cast(decimal_type)
            )
        )
        transfer_batches.append(transfers)
        legs = transfers.selectExpr(
            "stack(2, giver, -amount, taker, amount) AS (party, change)"
        )
        changes = legs.groupBy("party").agg(F.sum("change").alias("change"))
        balance = (
            expr("balance + coalesce(change, 0)").cast(decimal_type).alias("balance")
        )
        remaining = lookup_join(unsettled, changes, "party").select(
            "group", "party", balance
        )
        unsettled = land(_filter_with_counterparties(remaining), "settlement")
        if unsettled.isEmpty():
            return (
                union_tables(transfer_batches)
                .groupBy("giver", "taker")
                .agg(F.sum("amount").alias("amount"))
            )


def _filter_with_counterparties(members: DataFrame) -> DataFrame:
    """Keep members whose group has balances of the opposite sign, adding their absolute total as ``faces``."""
    group_window = Window.partitionBy("group")
    surplus, shortfall = (
        F.sum(expr(f"greatest({side}, 0)")).over(group_window)
        for side in ("balance", "-balance")
    )
    counterparty_total = when(expr("balance > 0"), shortfall).otherwise(surplus)
    return (
        members.filter("balance != 0")
        .withColumn("faces", counterparty_total)
        .filter("faces > 0")
    )


def _allocate_balances(members: DataFrame, seed: int) -> DataFrame:
    """Allocate each party's balance across its groups in rank order, up to each group's counterparty total."""
    rank = xxhash64("group", lit(seed))
    ranked = members.withColumns(
        {"rank": rank, "lane": shiftright(rank, 64 - LANE_BITS)}
    )
    bucket_totals = ranked.groupBy("party", "lane").agg(F.sum("faces").alias("in_lane"))
    running_total = F.sum("in_lane").over(Window.partitionBy("party").orderBy("lane"))
    offsets = bucket_totals.select(
        "party", "lane", (running_total - col("in_lane")).alias("before_lane")
    )
    cumulative_demand = col("before_lane") + F.sum("faces").over(
        Window.partitionBy("party", "lane").orderBy("rank", "group")
    )
    allocations = (
        ranked.join(offsets, ["party", "lane"])
        .withColumn("claimed", cumulative_demand)
        .selectExpr(
            "group",
            "party",
            "balance > 0 AS gives",
            "least(faces, abs(balance) - (claimed - faces)) AS stake",
        )
    )
    return allocations.filter("stake > 0")


def _match(allocations: DataFrame) -> DataFrame:
    """Convert each side's allocations to running-sum intervals and emit a transfer for each giver-taker overlap."""
    side_window = (
        Window.partitionBy("group", "gives")
        .orderBy("party")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = allocations.repartition("group").withColumn(
        "end", F.sum("stake").over(side_window)
    )
    boundaries = intervals.groupBy("group", "end").agg(
        expr("max(party) FILTER (WHERE gives) AS giver"),
        expr("max(party) FILTER (WHERE NOT gives) AS taker"),
    )
    desc_window = Window.partitionBy("group").orderBy(desc("end"))
    fill_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    overlaps = boundaries.select(
        last("giver", ignorenulls=True).over(fill_window).alias("giver"),
        last("taker", ignorenulls=True).over(fill_window).alias("taker"),
        (col("end") - lead("end", default=0).over(desc_window)).alias("amount"),
    )
    return overlaps.filter("giver IS NOT NULL AND taker IS NOT NULL")
