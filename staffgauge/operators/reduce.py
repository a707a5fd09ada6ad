"""Reduce a table to one row per key by aggregation.

Unlike a ranking window, an aggregate is partially computed within each task before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, max_by, struct


class AggregateSpec(NamedTuple):
    """A named per-key aggregate: ``combine`` applied to ``value`` over the key's ``rows``."""

    name: str
    rows: DataFrame
    value: Column
    combine: Callable[[str], Column]


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = "src_row",
) -> DataFrame:
    """Deduplicate by ``keys``, keeping ``order_col`` and ``value_cols`` from the row with the highest ``order_col``."""
    last_row = max_by(struct(order_col, *value_cols), order_col)
    return df.groupBy(*keys).agg(last_row.alias("last")).select(*keys, "last.*")


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(keys: Sequence[str], specs: Sequence[AggregateSpec]) -> DataFrame:
    """Compute one column per spec, for every key that appears in any spec's rows.

    This is equivalent to a full outer join of the aggregates, but takes one shuffle and no join. Specs with the
    same ``rows`` share a single scan.
    """
    columns_by_source = defaultdict(list)
    for spec in specs:
        columns_by_source[spec.rows].append(spec.value.alias(spec.name))
    unioned = union_tables(
        df.select(*keys, *columns) for df, columns in columns_by_source.items()
    )
    return unioned.groupBy(*keys).agg(
        *(spec.combine(spec.name).alias(spec.name) for spec in specs)
    )


def row_count(name: str, df: DataFrame) -> AggregateSpec:
    """Build an aggregate that counts each key's rows in ``df``, giving 0 for keys with none."""
    return AggregateSpec(name, df, lit(True), count)
