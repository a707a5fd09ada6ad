"""Data quality reports for job titles: inconsistent FTE weights, source conflicts and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staffgauge.functions.numbers import hours_to_fte, weekly_hours
from staffgauge.functions.text import fold_accents, normalize_text
from staffgauge.operators.columns import with_parsed
from staffgauge.operators.components import connected_components
from staffgauge.operators.joins import lookup_join
from staffgauge.operators.reduce import union_tables
from staffgauge.operators.similarity import find_one_edit_edges
from staffgauge.plans.feeds import Feeds, single_run
from staffgauge.plans.staffing import build_weighted_roster, with_nominal_fte
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import cut_lineage


def with_title_hours(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``weekly_hours``, parsed from ``job_title``, and the equivalent ``title_fte``."""
    parsed = with_parsed(df, weekly_hours=weekly_hours("job_title", rules))
    return parsed.withColumn("title_fte", hours_to_fte(col("weekly_hours"), rules))


@single_run
def weight_disagreements(feeds: Feeds) -> DataFrame:
    """Return titles whose FTE weight does not match their stated hours. A positive excess overstates capacity."""
    titles = (
        build_weighted_roster(feeds)
        .groupBy("job_title", "nominal_fte", "weight_source")
        .count()
    )
    mismatches = with_title_hours(titles, feeds.rules).filter(
        "weekly_hours IS NOT NULL AND nominal_fte != title_fte"
    )
    return mismatches.selectExpr(
        "job_title",
        "weekly_hours",
        "title_fte",
        "nominal_fte",
        "weight_source",
        "count AS roster_rows",
        "(nominal_fte - title_fte) * count AS excess_fte",
    )


@single_run
def source_conflicts(feeds: Feeds) -> DataFrame:
    """Return pairs of conflicting roster and HR titles, with the FTE change caused by preferring the HR title."""
    hr_titles = feeds.hr_titles.selectExpr("person_id", "job_title AS hr_title")
    joined = lookup_join(
        feeds.roster.selectExpr("person_id", "job_title AS roster_title"),
        hr_titles,
        "person_id",
    )
    conflicts = (
        joined.filter(
            "roster_title != '' AND hr_title != '' AND roster_title != hr_title"
        )
        .groupBy("roster_title", "hr_title")
        .agg(
            expr("count(*) AS roster_rows"), expr("count(DISTINCT person_id) AS people")
        )
    )
    for source in ("roster", "hr"):
        weighted = with_nominal_fte(
            conflicts.withColumn("job_title", col(f"{source}_title")), feeds
        )
        conflicts = weighted.selectExpr(
            *conflicts.columns, f"nominal_fte AS {source}_weight"
        )
    return conflicts.withColumn(
        "effect_fte", expr("(hr_weight - roster_weight) * roster_rows")
    )


def cluster_title_variants(*tables: DataFrame) -> DataFrame:
    """Cluster titles that differ by accents or chains of single edits. The most frequent title labels each cluster.

    Titles with different digits are never linked, so a 20-hour job is not clustered with a 30-hour one.
    """
    raw_counts = (
        union_tables(table.select("job_title") for table in tables)
        .groupBy("job_title")
        .count()
    )
    counts = raw_counts.groupBy(normalize_text("job_title").alias("job_title")).agg(
        expr("sum(count) AS row_count")
    )
    accent_folded = counts.filter("job_title != ''").withColumn(
        "folded", fold_accents("job_title")
    )
    titles = cut_lineage(
        accent_folded.selectExpr(
            "*", "md5(folded) AS node", "regexp_replace(folded, '[^0-9]', '') AS digits"
        )
    )
    edges = find_one_edit_edges(titles, "node", "folded", "digits")
    members = titles.join(connected_components(edges), "node", "left").selectExpr(
        "job_title", "row_count", "coalesce(component, node) AS family"
    )
    clusters = members.groupBy("family").agg(
        expr("min(struct(-row_count, job_title)).job_title AS main_title"),
        expr("count(*) AS cluster_size"),
    )
    return lookup_join(members, clusters, "family").drop("family")
