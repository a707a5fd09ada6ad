"""Sanity checks on the FTE weights of a run.

All four diagnostics read the small output of ``aggregate_weight_usage``, which has one row per job title.
If ``scope`` is set, results are computed per run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, negate

from staffgauge.operators.joins import lookup_join
from staffgauge.operators.ranking import top_n_per_group
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.staffing import build_roster_with_copies, get_matchable_stores


def aggregate_weight_usage(
    df: DataFrame, scope: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Compute the ``row_count`` and first roster row (``first_row``) per job title, group and FTE weight."""
    return df.groupBy(*scope, "job_title", "job_group", "nominal_fte").agg(
        expr(f"sum({copies}) AS row_count"), expr("min(src_row) AS first_row")
    )


@single_run
def detail_weight_usage(feeds: Feeds) -> DataFrame:
    """Compute ``aggregate_weight_usage`` for the person detail table without building that table."""
    stores_per_key = (
        get_matchable_stores(feeds).groupBy("store_key").agg(expr("count(*) AS stores"))
    )
    return aggregate_weight_usage(
        lookup_join(build_roster_with_copies(feeds), stores_per_key, "store_key"),
        copies="copies * coalesce(stores, 1)",
    )


def unmapped_titles(
    usage: DataFrame, scope: Sequence[str] = (), count: int = 20
) -> DataFrame:
    """Return the most frequent titles missing from the catalog, which default to full time."""
    unmapped = usage.filter("job_group IS NULL AND job_title != ''").select(
        *scope, "job_title", "row_count"
    )
    return top_n_per_group(
        unmapped, [negate("row_count"), "job_title"], count, scope
    ).select(*unmapped.columns, "rank_no")


def common_fte_values(
    usage: DataFrame, scope: Sequence[str] = (), count: int = 15
) -> DataFrame:
    """Return the most frequent nominal FTE values."""
    return top_n_per_group(
        _fte_histogram(usage, scope), [negate("row_count"), "nominal_fte"], count, scope
    )


def mapping_examples(
    usage: DataFrame, scope: Sequence[str] = (), count: int = 25
) -> DataFrame:
    """Return the first combinations of title, group and weight in roster order, for manual review."""
    return top_n_per_group(usage.drop("row_count"), ["first_row"], count, scope)


def fte_profile(usage: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of nominal FTE.

    The statistics come from the histogram, which has at most one bin per row of the catalog and the factor sheet.
    """
    histogram_by_run = _fte_histogram(usage, scope).groupBy(*scope)
    stats = histogram_by_run.agg(
        expr("coalesce(sum(row_count), 0) AS n"),
        expr("double(sum(nominal_fte * row_count)) / sum(row_count) AS mean"),
        expr(
            "percentile(nominal_fte, array(0, 0.25, 0.5, 0.75, 1), row_count) AS quartiles"
        ),
        expr(
            "sort_array(collect_list(struct(double(nominal_fte) AS fte, row_count))) AS bins"
        ),
    )
    sum_squared_deviations = "aggregate(bins, 0D, (total, bin) -> total + bin.row_count * pow(bin.fte - mean, 2))"
    quartile_columns = ("min_fte", "p25_fte", "p50_fte", "p75_fte", "max_fte")
    return stats.selectExpr(
        *scope,
        "n AS row_count",
        "mean AS mean_fte",
        f"IF(n > 1, sqrt({sum_squared_deviations} / (n - 1)), NULL) AS stddev_fte",
        *(
            f"quartiles[{index}] AS {name}"
            for index, name in enumerate(quartile_columns)
        ),
    )


DIAGNOSTICS = {
    "unmapped_titles": unmapped_titles,
    "fte_profile": fte_profile,
    "common_fte_values": common_fte_values,
    "mapping_examples": mapping_examples,
}


def _fte_histogram(usage: DataFrame, scope: Sequence[str]) -> DataFrame:
    return usage.groupBy(*scope, "nominal_fte").agg(
        F.sum("row_count").alias("row_count")
    )
