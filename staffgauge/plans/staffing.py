"""Build the staffing report: an FTE weight per roster row, and each store's total compared with its budget.

The person detail repeats a roster row for each combination of the person's hire and termination rows. Reports that
only need totals avoid this fan-out by keeping one row per roster row and multiplying by ``copies``.
In both cases, person-level attributes are computed in a single aggregation and joined to the roster once.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from staffgauge.functions.numbers import parse_number
from staffgauge.functions.text import normalize_text
from staffgauge.operators.columns import unique_column_name, quoted
from staffgauge.operators.joins import fan_out, collect_salts, lookup_join
from staffgauge.operators.reduce import (
    AggregateSpec,
    aggregate_by_key,
    keep_last,
    row_count,
)
from staffgauge.plans.feeds import Feeds
from staffgauge.plans.leaves import (
    is_current,
    is_long_medical,
    leave_priority_struct,
    unpack_leave,
)
from staffgauge.rules import Rules
from staffgauge.scratch import land

ROSTER_COLUMNS = ("src_row", "person_id", "store_label", "store_key", "job_title")
# Columns that the person detail appends to the roster columns. leave_row and leave_start identify the
# selected leave, so that a late-arriving leave can be ranked against it without reading the leave history.
DETAIL_COLUMNS = (
    "store_code",
    "authorized_fte",
    "hired_at",
    "terminated_at",
    "job_title",
    "job_group",
    "catalog_fte",
    "nominal_fte",
    "leave_row",
    "leave_start",
    "leave_type",
    "leave_current",
    "leave_days",
    "is_medical",
    "is_vacation",
    "override_fte",
    "has_override",
    "actual_fte",
)
SUMMARY_COLUMNS = (
    "store_code",
    "store_name",
    "headcount",
    "authorized_fte",
    "actual_fte",
    "gap_fte",
)


def with_nominal_fte(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``nominal_fte`` for each ``job_title``: the group factor, falling back to the catalog weight, then to 1."""
    weights = feeds.job_catalog.drop("src_row").join(
        feeds.group_factors.drop("src_row"), [*feeds.scope, "job_group"], "left"
    )
    source = """CASE WHEN group_fte IS NOT NULL THEN 'group'
                     WHEN catalog_fte IS NOT NULL THEN 'catalog'
                     ELSE 'default' END"""
    return lookup_join(df, weights, "job_title", feeds.scope).withColumns(
        {
            "nominal_fte": expr("coalesce(group_fte, catalog_fte, 1)"),
            "weight_source": expr(source),
        }
    )


def build_weighted_roster(feeds: Feeds, *agg_specs: AggregateSpec) -> DataFrame:
    """Return the roster with each row's job title, FTE weight and the person-level aggregates in ``agg_specs``.

    The HR title takes precedence because the roster title is often blank or out of date.
    """
    title_source = feeds.hr_rows["hr_titles"], struct("src_row", "job_title")
    hr_title_spec = AggregateSpec(
        "hr_title", *title_source, lambda name: normalize_text(F.max(name)["job_title"])
    )
    person_attributes = aggregate_by_key(
        [*feeds.scope, "person_id"], [hr_title_spec, *agg_specs]
    )
    fallback = "job_title" if feeds.rules.roster_title_fallback else "''"
    enriched = lookup_join(
        _select_roster(feeds), person_attributes, "person_id", feeds.scope
    ).withColumn("job_title", expr(f"IF(hr_title != '', hr_title, {fallback})"))
    return with_nominal_fte(enriched.drop("hr_title"), feeds)


def build_roster_with_copies(feeds: Feeds, *agg_specs: AggregateSpec) -> DataFrame:
    """Return the weighted roster with ``copies``, the number of detail rows per roster row and matched store."""
    if feeds.rules.collapse_duplicates:
        return build_weighted_roster(feeds, *agg_specs).withColumn("copies", expr("1L"))
    count_specs = row_count("_hires", feeds.hires), row_count(
        "_terminations", feeds.terminations
    )
    return build_weighted_roster(feeds, *count_specs, *agg_specs).withColumn(
        "copies", expr("greatest(_hires, 1) * greatest(_terminations, 1)")
    )


def override_fact(feeds: Feeds) -> AggregateSpec:
    """Return the aggregate spec for a person's last valid ``override_fte``."""
    parsed_fte = parse_number("override_fte")
    valid_override = when(
        isnotnull(parsed_fte), struct("src_row", parsed_fte.alias("fte"))
    )
    return AggregateSpec(
        "override_fte",
        feeds.hr_rows["overrides"],
        valid_override,
        lambda name: F.max(name)["fte"],
    )


def leave_fact(
    leaves: DataFrame, current_flag: Column, name: str = "leave"
) -> AggregateSpec:
    """Return the aggregate spec for a person's highest-priority leave struct. ``current_flag`` marks current leaves."""
    return AggregateSpec(name, leaves, leave_priority_struct(current_flag), F.max)


def current_leave_fact(leaves: DataFrame, as_of: date, name: str) -> AggregateSpec:
    """Return a spec like ``leave_fact`` that yields null for people without a current leave on ``as_of``."""
    return AggregateSpec(
        name, leaves, when(is_current(as_of), leave_priority_struct(lit(True))), F.max
    )


def actual_fte(on_long_leave: Column) -> Column:
    """Return the override if set (even to zero), otherwise 0 on long medical leave, otherwise ``nominal_fte``."""
    return coalesce("override_fte", when(on_long_leave, 0), "nominal_fte")


def apply_fte_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Derive the leave columns and ``actual_fte`` from ``nominal_fte``, ``override_fte`` and the ``leave`` struct."""
    return unpack_leave(df, rules).withColumns(
        {
            "has_override": expr("override_fte IS NOT NULL"),
            "actual_fte": actual_fte(is_long_medical(rules)),
        }
    )


def get_staff_as_of(feeds: Feeds, as_of: date) -> DataFrame:
    """Return ``build_roster_with_copies`` with ``actual_fte`` evaluated on ``as_of``.

    Only current leaves affect FTE, so the rest of the leave history is filtered out before the shuffle.
    """
    leave_spec = leave_fact(feeds.leaves.filter(is_current(as_of)), lit(True))
    return apply_fte_rules(
        build_roster_with_copies(feeds, override_fact(feeds), leave_spec), feeds.rules
    )


def aggregate_assignments(feeds: Feeds) -> DataFrame:
    """Sum ``full_fte`` (ignoring leave) and ``fte_at_risk`` (lost on long medical leave) per store key and person."""
    staff = build_roster_with_copies(feeds, override_fact(feeds)).filter(
        "store_key != ''"
    )
    full_fte, on_leave_fte = (
        actual_fte(lit(on_leave)) * col("copies") for on_leave in (False, True)
    )
    return staff.groupBy(*feeds.scope, "store_key", "person_id").agg(
        F.sum(full_fte).alias("full_fte"),
        F.sum(full_fte - on_leave_fte).alias("fte_at_risk"),
    )


def build_base_detail(
    feeds: Feeds,
    *agg_specs: AggregateSpec,
    stores: DataFrame | None = None,
    eager: bool = False,
) -> DataFrame:
    """Build the person detail rows with all columns that are independent of the evaluation date.

    Extra roster columns can hold long free text, so they are joined last and shuffled only once.
    ``stores`` is an optional materialized copy of the run's stores. Use ``eager`` when the whole detail is needed:
    it materializes the weighted roster immediately, which avoids two shuffles for most rows.
    """
    events = {"hired_at": feeds.hires, "terminated_at": feeds.terminations}
    agg_specs = (override_fact(feeds), *agg_specs)
    if feeds.rules.collapse_duplicates:
        latest_specs = [
            AggregateSpec(time_col, df, col(time_col), F.max)
            for time_col, df in events.items()
        ]
        detail = build_weighted_roster(feeds, *latest_specs, *agg_specs)
    elif eager:
        detail = _fan_out_by_events(feeds, events, agg_specs)
    else:
        salt_specs = [
            collect_salts(f"_{time_col}_lanes", df) for time_col, df in events.items()
        ]
        detail = build_weighted_roster(feeds, *salt_specs, *agg_specs)
        for time_col, df in events.items():
            detail = fan_out(
                detail, df, [*feeds.scope, "person_id"], f"_{time_col}_lanes", time_col
            )
    stores = get_matchable_stores(feeds, stores).select(
        *feeds.scope, "store_key", "store_code", "authorized_fte"
    )
    detail = lookup_join(detail, stores, "store_key", feeds.scope).drop(
        "group_fte", "weight_source"
    )
    return _with_extra_columns(detail, feeds)


def merge_priority_leaves(
    df: DataFrame,
    leaves: DataFrame,
    as_of: date | None,
    scope: Sequence[str] = (),
    agg_specs: Sequence[AggregateSpec] = (),
) -> DataFrame:
    """Merge ``leaves`` into each row's existing ``leave`` struct, keeping the highest-priority leave.

    If ``as_of`` is None, no incoming leave is current. The person-level ``agg_specs`` are added in the same join.
    """
    new_col = unique_column_name("_rival", df)
    current_flag = is_current(as_of) if as_of else lit(False)
    updates = aggregate_by_key(
        [*scope, "person_id"], [leave_fact(leaves, current_flag, new_col), *agg_specs]
    )
    return (
        lookup_join(df, updates, "person_id", scope)
        .withColumn("leave", greatest("leave", new_col))
        .drop(new_col)
    )


def finalize_detail(df: DataFrame, rules: Rules) -> DataFrame:
    """Apply the FTE rules to base detail rows with a ``leave`` struct and select the person detail columns."""
    detail = apply_fte_rules(df, rules)
    passthrough_cols = [
        quoted(name)
        for name in detail.columns
        if name not in ("src_row", *DETAIL_COLUMNS)
    ]
    return detail.selectExpr("src_row", *passthrough_cols, *DETAIL_COLUMNS)


def person_detail(
    feeds: Feeds, as_of: date, stores: DataFrame | None = None, eager: bool = False
) -> DataFrame:
    """Return every roster row with its stores, hire and termination dates, weight, leave and resulting FTE.

    Rows without a matching store are kept, as are terminated people who are still on the roster.
    """
    leave_spec = leave_fact(feeds.leaves, is_current(as_of))
    return finalize_detail(
        build_base_detail(feeds, leave_spec, stores=stores, eager=eager), feeds.rules
    )


def get_matchable_stores(feeds: Feeds, stores: DataFrame | None = None) -> DataFrame:
    """Return the stores that staff can be matched to, taken from ``stores`` if given or else ``feeds.stores``.

    With ``collapse_duplicates``, only the last row per sheet and store key is kept.
    """
    stores = feeds.stores if stores is None else stores
    return (
        _deduplicate_by_keys(stores, [*feeds.scope, "sheet", "store_key"])
        if feeds.rules.collapse_duplicates
        else stores
    )


def aggregate_store_totals(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count distinct people and sum FTE weighted by ``copies`` per group. All blank IDs count as one person."""
    return df.groupBy(*keys).agg(
        expr("count(DISTINCT person_id) AS headcount"),
        expr("sum(actual_fte * copies) AS actual_fte"),
        *extra_aggs,
    )


def compare_to_budget(
    totals: DataFrame,
    stores: DataFrame,
    scope: Sequence[str] = (),
    key: str = "store_key",
) -> DataFrame:
    """Inner join totals to store budgets and add ``gap_fte``. A negative gap means the store is understaffed."""
    matched = lookup_join(totals, stores, key, scope, "inner")
    return matched.withColumn("gap_fte", expr("actual_fte - authorized_fte"))


def compute_store_gaps(feeds: Feeds, as_of: date) -> DataFrame:
    """Return every staffed store with its budget columns, headcount, actual FTE and gap.

    Staff is aggregated by store key before the budget join, so a very large store does not cause join skew.
    """
    totals = aggregate_store_totals(
        get_staff_as_of(feeds, as_of), [*feeds.scope, "store_key"]
    )
    return compare_to_budget(totals, get_matchable_stores(feeds), feeds.scope)


def store_summary(feeds: Feeds, as_of: date) -> DataFrame:
    """Return the report's store summary, excluding unstaffed stores and people without a matching store."""
    return compute_store_gaps(feeds, as_of).select(*feeds.scope, *SUMMARY_COLUMNS)


def summarize_detail(
    detail: DataFrame, stores: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``store_summary`` from an existing person detail."""
    keys = [*scope, "store_code"]
    # Blank IDs are read back from CSV as null but must still count as one person in the headcount.
    staff = detail.selectExpr(
        *keys, "coalesce(person_id, '') AS person_id", "actual_fte", "1 AS copies"
    )
    totals = aggregate_store_totals(staff, keys)
    budgets = stores.select(*keys, "store_name", "authorized_fte")
    return compare_to_budget(totals, budgets, scope, "store_code").select(
        *scope, *SUMMARY_COLUMNS
    )


def store_pivot(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum gap, actual and authorized FTE by store code and name."""
    measures = [
        F.sum(name).alias(name) for name in ("gap_fte", "actual_fte", "authorized_fte")
    ]
    return summary.groupBy(*scope, "store_code", "store_name").agg(*measures)


def _select_roster(feeds: Feeds) -> DataFrame:
    """Select the roster columns that the rules need, deduplicating rows if ``collapse_duplicates`` is set."""
    roster = feeds.roster.select(*feeds.roster_scope, *ROSTER_COLUMNS)
    if feeds.rules.collapse_duplicates:
        return _deduplicate_by_keys(
            roster, [*feeds.roster_scope, "person_id", "store_key"]
        )
    return roster


def _fan_out_by_events(
    feeds: Feeds, events: Mapping[str, DataFrame], agg_specs: Sequence[AggregateSpec]
) -> DataFrame:
    """Expand each weighted roster row into one row per combination of the person's event times.

    Single events come from the person-level aggregation, so only people with several of one type need the joins.
    """
    salt_cols = {time_col: f"_{time_col}_lanes" for time_col in events}
    salt_specs = [
        collect_salts(salt_cols[time_col], df, min_rows=2)
        for time_col, df in events.items()
    ]
    latest_specs = [
        AggregateSpec(time_col, df, col(time_col), F.max)
        for time_col, df in events.items()
    ]
    staff = land(
        build_weighted_roster(feeds, *salt_specs, *latest_specs, *agg_specs), "staff"
    )
    skip_fan_out = isnull(coalesce(*salt_cols.values()))
    expanded = staff.filter(~skip_fan_out)
    for time_col, df in events.items():
        expanded = expanded.withColumn(
            "_lone", when(isnull(salt_cols[time_col]), col(time_col))
        ).drop(time_col)
        expanded = fan_out(
            expanded, df, [*feeds.scope, "person_id"], salt_cols[time_col], time_col
        )
        expanded = expanded.withColumn(time_col, coalesce(time_col, "_lone")).drop(
            "_lone"
        )
    return staff.filter(skip_fan_out).drop(*salt_cols.values()).unionByName(expanded)


def _with_extra_columns(detail: DataFrame, feeds: Feeds) -> DataFrame:
    """Join the extra roster columns back on, prefixing names that collide with report columns with ``roster_``."""
    join_keys = [*feeds.roster_scope, "src_row"]
    roster = feeds.roster
    reserved = {*DETAIL_COLUMNS, "leave"} - {"job_title"}
    renames = {
        name: unique_column_name(f"roster_{name}", roster)
        for name in roster.columns
        if name.lower() in reserved
    }
    raw_roster = feeds.raw["roster"].withColumnsRenamed(
        renames | {"store_key": "roster_store_key"}
    )
    column_order = [renames.get(name, name) for name in roster.columns]
    joined = detail.join(
        raw_roster.drop("person_id", "store_label", "job_title"), join_keys
    )
    return joined.select(*map(quoted, dict.fromkeys([*column_order, *detail.columns])))


def _deduplicate_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in (*keys, "src_row")]
    return keep_last(df, keys, value_cols).select(*map(quoted, df.columns))
