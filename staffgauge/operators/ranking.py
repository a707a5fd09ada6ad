"""Top-N ranking and running totals over a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from staffgauge.scratch import cut_lineage


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted ascending by ``order_by`` and numbered from 1 in ``rank_no``.

    With or without ``group_by``, each task keeps only its local top rows before the shuffle.
    """
    if group_by:
        rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return df.select(rank_no.alias("rank_no"), "*").filter(f"rank_no <= {n}")
    entry = struct(
        struct(*order_by).alias("position"), struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("leaders"))
    )
    return top_rows.select(posexplode("leaders")).selectExpr(
        "pos + 1 AS rank_no", "col.row.*"
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add each amount's running sum, ordered by ``order_by``, as ``<name>``, and its grand total as ``<name>_total``.

    The table is range-partitioned, and each partition's running sum is offset by the totals of earlier partitions.
    Only those totals, one row per partition, are shuffled to a single task. ``order_by`` must have no ties.
    """
    # Range boundaries are sampled, so materialize the result to give both consumers the same partitioning.
    partitioned = cut_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    range_window = Window.orderBy("_range")
    prior_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sums.select(
        "_range",
        *(
            coalesce(F.sum(name).over(prior_window), lit(0)).alias(name)
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_sums)
        .drop("_range")
    )
