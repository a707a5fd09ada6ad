"""Row-level lineage for each person's FTE, so that a disputed value can be corrected in the source export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from staffgauge.functions.numbers import parse_number
from staffgauge.operators.joins import fan_out, collect_salts, lookup_join
from staffgauge.operators.reduce import AggregateSpec, union_tables
from staffgauge.plans import staffing
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import is_current, is_long_medical
from staffgauge.scratch import land

# Source tables that contribute at most one row per roster row.
_SINGLE_ROW_SOURCES = (
    "roster",
    "hr_titles",
    "overrides",
    "leaves",
    "job_catalog",
    "group_factors",
)


def source_trace(feeds: Feeds, as_of: date) -> DataFrame:
    """Return one row per ``roster_row`` and matched source row, identified by ``table_name`` and ``src_row``.

    Sources are the roster row itself, its stores, all of the person's hires and terminations, and the selected title,
    override, leave, catalog and factor rows. ``is_deciding`` marks the row that determined ``actual_fte``, defaulting
    to the roster row. Unlike the person detail, this grows with the sum of hires and terminations, not their product.
    """
    events = {"hires": feeds.hires, "terminations": feeds.terminations}
    id_cols = [*feeds.scope, "roster_row", "person_id", "actual_fte", "decided_by"]
    staff = _with_source_rows(
        feeds, as_of, *(collect_salts(table, df) for table, df in events.items())
    )
    staff = land(
        staff.select(*id_cols, "store_key", *_SINGLE_ROW_SOURCES, *events), "traced"
    )

    stores = staffing.get_matchable_stores(feeds).select(
        *feeds.scope, "store_key", "src_row"
    )
    multi_row_sources = {
        "store_budget": lookup_join(staff, stores, "store_key", feeds.scope, "inner")
    }
    for table, df in events.items():
        multi_row_sources[table] = fan_out(
            staff, df, [*feeds.scope, "person_id"], table, "src_row"
        )
    sources = [
        df.selectExpr(*id_cols, f"'{table}' AS table_name", "src_row")
        for table, df in multi_row_sources.items()
    ]
    sources.append(
        staff.unpivot(id_cols, list(_SINGLE_ROW_SOURCES), "table_name", "src_row")
    )
    return (
        union_tables(sources)
        .filter("src_row IS NOT NULL")
        .selectExpr(
            *feeds.scope,
            "roster_row",
            "table_name",
            "src_row",
            "person_id",
            "actual_fte",
            "table_name = decided_by AS is_deciding",
        )
    )


def _with_source_rows(
    feeds: Feeds, as_of: date, *agg_specs: AggregateSpec
) -> DataFrame:
    """Return the weighted roster with ``decided_by`` and a row number column per table in ``_SINGLE_ROW_SOURCES``."""
    valid_override_row = when(isnotnull(parse_number("override_fte")), col("src_row"))
    weighted_roster = staffing.build_weighted_roster(
        feeds,
        staffing.override_fact(feeds),
        staffing.leave_fact(feeds.leaves, is_current(as_of)),
        AggregateSpec("hr_titles", feeds.hr_rows["hr_titles"], col("src_row"), F.max),
        AggregateSpec(
            "overrides", feeds.hr_rows["overrides"], valid_override_row, F.max
        ),
        *agg_specs,
    )
    staff = staffing.apply_fte_rules(weighted_roster, feeds.rules)
    lookups = [
        ("job_catalog", feeds.job_catalog, "job_title"),
        ("group_factors", feeds.group_factors, "job_group"),
    ]
    for table, df, join_key in lookups:
        staff = lookup_join(
            staff,
            df.selectExpr(*feeds.scope, join_key, f"src_row AS {table}"),
            join_key,
            feeds.scope,
        )
    decided_by = (
        when(col("has_override"), "overrides")
        .when(is_long_medical(feeds.rules), "leaves")
        .when(isnotnull("group_factors"), "group_factors")
        .when(isnotnull("job_catalog"), "job_catalog")
        .otherwise("roster")
    )
    roster_row = col("src_row")
    return staff.withColumns(
        {
            "roster_row": roster_row,
            "roster": roster_row,
            "leaves": col("leave_row"),
            "decided_by": decided_by,
        }
    )
