"""Operators for dates, spells and consecutive periods.

Group sizes are bounded by the number of dates: each key is reduced to one row per day before any window function.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    sort_array,
)


def number_spells(
    periods: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``spell_no``, numbering each key's runs of overlapping or adjacent periods (gaps and islands).

    ``periods`` must have at most one row per key and ``start_col`` date.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = periods.withColumn(
        "_opens", coalesce(datediff(start_col, max_prior_end) > 1, lit(True))
    )
    spell_no = count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return flagged.withColumn("spell_no", spell_no).drop("_opens")


def day_bitmask(start: str, end: str, frame_start: str, frame_end: str) -> Column:
    """Return a bitmask of the days in a frame (such as a week or month) covered by a period that overlaps it.

    The arguments are SQL expressions. ``bit_or`` then merges overlapping periods and ``bit_count`` counts
    their distinct days, without exploding to a row per day and without sorting.
    """
    low_bit = f"datediff(greatest({start}, {frame_start}), {frame_start})"
    high_bit = f"datediff(least({end}, {frame_end}), {frame_start})"
    return expr(f"shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit})")


def distinct_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row whose ``days`` array holds the sorted distinct dates in ``date_col``."""
    return df.agg(sort_array(collect_set(date_col)).alias("days"))


def count_days_before_sql(day_sql: str, days: Sequence[date], offset: int = 0) -> str:
    """Build SQL that counts the sorted ``days`` earlier than the expression ``day_sql``, by binary search."""
    if not days:
        return str(offset)
    mid = len(days) // 2
    lower = count_days_before_sql(day_sql, days[:mid], offset)
    upper = count_days_before_sql(day_sql, days[mid + 1 :], offset + mid + 1)
    return f"IF({day_sql} <= DATE '{days[mid]}', {lower}, {upper})"


def align_with_previous_period(
    df: DataFrame, calendar: DataFrame, period_col: str, previous_col: str
) -> DataFrame:
    """Align each period's rows with those of the previous period, ready for grouping by ``period_col``.

    ``calendar`` lists all period dates, including any with no rows in ``df``. Each period except the earliest gets
    its own rows, with ``is_now`` true, and those of the previous period, whose date is stored in ``previous_col``.
    """
    period_pairs = distinct_days(calendar, period_col).selectExpr(
        "inline(transform(days, (day, i) -> struct(day AS later, get(days, i - 1) AS earlier)))"
    )
    period_lookup = period_pairs.filter("earlier IS NOT NULL").withColumn(
        period_col, explode(array("earlier", "later"))
    )
    return (
        df.join(broadcast(period_lookup), period_col)
        .withColumns(
            {
                "is_now": expr(f"{period_col} = later"),
                period_col: col("later"),
                previous_col: col("earlier"),
            }
        )
        .drop("earlier", "later")
    )
