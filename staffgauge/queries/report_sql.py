"""DuckDB SQL equivalents of the ``report`` queries. They build the full person detail and aggregate it."""

from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.queries.feeds_sql import CLEAN_TABLES, with_clean_ctes

_LONG_LEAVE = "coalesce(is_medical AND leave_current AND leave_days > 15, false)"

# CTEs that build the report for each date in ``days``.
REPORT_TABLES = {
    "days": f"SELECT DATE '{DEFAULT_AS_OF}' AS as_of",
    "weights": """
        SELECT r.*, job_group, catalog_fte, group_fte, coalesce(group_fte, catalog_fte, 1) AS nominal_fte,
               if(group_fte IS NOT NULL, 'group', if(catalog_fte IS NOT NULL, 'catalog', 'default')) AS weight_source
        FROM (SELECT roster.* REPLACE (coalesce(nullif(hr_titles.job_title, ''), roster.job_title) AS job_title)
              FROM roster LEFT JOIN hr_titles USING (person_id)) r
        LEFT JOIN catalog USING (job_title) LEFT JOIN factors USING (job_group)""",
    "chosen": """
        FROM (SELECT * REPLACE (as_of BETWEEN start_date AND coalesce(end_date, 'infinity') AS leave_current)
              FROM (SELECT *, unnest((SELECT list(as_of) FROM days)) AS as_of FROM leaves))
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_of, person_id
            ORDER BY leave_current DESC, leave_days DESC NULLS LAST, start_date DESC, src_row)""",
    "placed": """
        SELECT unnest((SELECT list(as_of) FROM days)) AS as_of, w.*, store_code, store_name, authorized_fte
        FROM weights w LEFT JOIN (FROM stores WHERE store_key != '') USING (store_key)""",
    "detail": f"""
        SELECT placed.*, hires.event_at AS hired_at, terminations.event_at AS terminated_at,
               leave_type, leave_current, leave_days, is_medical IS TRUE AS is_medical,
               is_vacation IS TRUE AS is_vacation, override_fte, override_fte IS NOT NULL AS has_override,
               {_LONG_LEAVE} AS on_long_leave, coalesce(override_fte, if(on_long_leave, 0, nominal_fte)) AS actual_fte
        FROM placed LEFT JOIN hires USING (person_id) LEFT JOIN terminations USING (person_id)
        LEFT JOIN overrides USING (person_id) LEFT JOIN chosen USING (as_of, person_id)""",
    "summary": """
        SELECT as_of, store_code, store_name, count(DISTINCT person_id) AS headcount, authorized_fte,
               sum(actual_fte) AS actual_fte, sum(detail.actual_fte) - authorized_fte AS gap_fte
        FROM detail WHERE store_code IS NOT NULL GROUP BY as_of, store_code, store_name, authorized_fte""",
}


def with_report_ctes(query: str, **ctes: str) -> str:
    """Prepend the clean-table and ``REPORT_TABLES`` CTEs to a query. ``ctes`` adds or overrides CTEs by name."""
    return with_clean_ctes(query, **REPORT_TABLES | ctes)


def date_range_sql(first: str, last: str) -> str:
    return f"SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS as_of"


DAILY_STAFFING_REPORT_SQL = with_report_ctes("FROM summary")
STORE_SUMMARY_SQL = with_report_ctes("SELECT * EXCLUDE as_of FROM summary")
STORE_PIVOT_SQL = with_report_ctes(
    "SELECT store_code, store_name, gap_fte, actual_fte, authorized_fte FROM summary"
)

PERSON_DETAIL_SQL = with_report_ctes("""
    SELECT src_row, person_id, store_label, store_key, full_name, shift_name, remarks, store_code,
           authorized_fte, hired_at, terminated_at, job_title, job_group, catalog_fte, nominal_fte, leave_type,
           leave_current, leave_days, is_medical, is_vacation, override_fte, has_override, actual_fte
    FROM detail""")

_TRACED_SOURCES = {
    "roster": "roster source USING (src_row)",
    "store_budget": "(FROM stores WHERE store_key != '') source USING (store_key)",
    "hires": "hires source USING (person_id)",
    "terminations": "terminations source USING (person_id)",
    "hr_titles": "hr_titles source USING (person_id)",
    "overrides": "overrides source USING (person_id)",
    "leaves": "chosen source USING (person_id)",
    "job_catalog": "catalog source USING (job_title)",
    "group_factors": "factors source USING (job_group)",
}
ROSTER_SOURCE_TRACE_SQL = with_report_ctes(
    " UNION ALL ".join(
        f"""SELECT staff.src_row AS roster_row, '{table_name}' AS table_name, source.src_row, staff.person_id, actual_fte,
                   decided_by = table_name AS is_deciding
            FROM staff JOIN {join_clause}"""
        for table_name, join_clause in _TRACED_SOURCES.items()
    ),
    staff="""
        SELECT DISTINCT src_row, person_id, store_key, job_title, job_group, actual_fte,
               CASE WHEN has_override THEN 'overrides' WHEN on_long_leave THEN 'leaves'
                    WHEN weight_source = 'group' THEN 'group_factors' WHEN weight_source = 'catalog' THEN 'job_catalog'
                    ELSE 'roster' END AS decided_by
        FROM detail""",
)

EXPORT_DETAIL_CSV_SQL = with_report_ctes("""
    SELECT src_row, nullif(person_id, '') AS person_id, nullif(full_name, '') AS full_name,
           nullif(remarks, '') AS remarks, store_code, hired_at, leave_current, nominal_fte, actual_fte
    FROM detail""")

ROSTER_WEIGHTS_SQL = with_report_ctes("""
    SELECT src_row, person_id, job_title, job_group, catalog_fte, group_fte, nominal_fte, weight_source
    FROM weights""")

FTE_PROFILE_SQL = with_report_ctes("""
    SELECT count(*) AS row_count, avg(fte) AS mean_fte, stddev_samp(fte) AS stddev_fte, min(fte) AS min_fte,
           quantile_cont(fte, 0.25) AS p25_fte, quantile_cont(fte, 0.5) AS p50_fte,
           quantile_cont(fte, 0.75) AS p75_fte, max(fte) AS max_fte
    FROM (SELECT nominal_fte::DOUBLE AS fte FROM detail)""")

UNMAPPED_TITLES_SQL = with_report_ctes(
    """
    SELECT job_title, count(*) AS row_count, (row_number() OVER (ORDER BY row_count DESC, job_title))::INT AS rank_no
    FROM detail ANTI JOIN catalog USING (job_title) WHERE job_title != '' GROUP BY job_title QUALIFY rank_no <= 20"""
)

COMMON_FTE_VALUES_SQL = with_report_ctes("""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, nominal_fte))::INT AS rank_no, nominal_fte,
           count(*) AS row_count
    FROM detail GROUP BY nominal_fte QUALIFY rank_no <= 15""")

MAPPING_EXAMPLES_SQL = with_report_ctes("""
    SELECT (row_number() OVER (ORDER BY min(src_row)))::INT AS rank_no, job_title, job_group, nominal_fte,
           min(src_row) AS first_row
    FROM weights GROUP BY job_title, job_group, nominal_fte QUALIFY rank_no <= 25""")

REPORT_CONTROL_TOTALS_SQL = with_report_ctes("""
    SELECT (SELECT count(*) FROM raw_roster) AS roster_rows, count(*) AS detail_rows,
           count(*) FILTER (store_code IS NULL) AS no_store_rows, count(override_fte) AS overridden_rows,
           count(*) FILTER (on_long_leave AND NOT has_override) AS zeroed_rows,
           coalesce(sum(actual_fte), 0) AS detail_fte,
           coalesce(sum(actual_fte) FILTER (store_code IS NULL), 0) AS no_store_fte,
           (SELECT count(*) FROM summary) AS stores, (SELECT count(*) FROM summary WHERE gap_fte < 0) AS under_budget,
           (SELECT coalesce(sum(headcount), 0)::BIGINT FROM summary) AS headcount,
           (SELECT coalesce(sum(actual_fte), 0) FROM summary) AS store_fte
    FROM detail""")

COLLAPSED_STORE_SUMMARY_SQL = with_report_ctes(
    """
    SELECT store_code, count(once.fte) AS headcount, actual_fte AS reported_fte,
           coalesce(sum(once.fte), 0) AS collapsed_fte, reported_fte - collapsed_fte AS inflation_fte,
           collapsed_fte - authorized_fte AS collapsed_gap_fte
    FROM summary LEFT JOIN once USING (store_code) GROUP BY store_code, actual_fte, authorized_fte""",
    once="""
        SELECT store_code, person_id, arg_max(actual_fte, src_row) AS fte FROM detail
        WHERE store_code IN (SELECT arg_max(store_code, src_row) FROM stores GROUP BY store_key) GROUP BY ALL""",
)

STORE_GAP_BRIDGE_SQL = with_report_ctes("""
    SELECT store_code, count(*) AS detail_rows, sum(d.nominal_fte) AS nominal_fte,
           sum(if(on_long_leave, d.nominal_fte, 0)) AS leave_loss_fte,
           coalesce(sum(override_fte::DECIMAL(20, 6) - if(on_long_leave, 0, d.nominal_fte)), 0) AS override_change_fte,
           s.actual_fte, s.authorized_fte, s.gap_fte
    FROM detail d JOIN summary s USING (store_code) GROUP BY ALL""")

STORE_JOB_MIX_SQL = with_report_ctes("""
    SELECT store_code, coalesce(job_group, '') AS job_group, count(DISTINCT person_id) AS headcount,
           sum(nominal_fte) AS nominal_fte, sum(d.actual_fte) AS actual_fte,
           sum(d.actual_fte) / nullif(any_value(s.actual_fte), 0) AS store_share
    FROM detail d JOIN summary s USING (store_code) GROUP BY 1, 2""")

UNDERSTAFFED_RANKING_SQL = with_report_ctes("""
    SELECT store_code, store_name, -gap_fte AS shortfall_fte, actual_fte / nullif(authorized_fte, 0) AS coverage,
           row_number() OVER worst AS rank_no, sum(gap_fte) OVER worst / sum(gap_fte) OVER () AS running_share
    FROM summary WHERE gap_fte < 0 WINDOW worst AS (ORDER BY gap_fte, store_code)""")

LEAVE_THRESHOLD_CURVE_SQL = with_report_ctes("""
    SELECT leave_days, count(DISTINCT person_id) AS people, sum(nominal_fte) AS nominal_fte,
           sum(sum(detail.nominal_fte)) OVER (ORDER BY leave_days DESC) AS removed_fte
    FROM detail
    WHERE store_code IS NOT NULL AND is_medical AND leave_current AND leave_days IS NOT NULL AND NOT has_override
    GROUP BY leave_days""")

DAILY_STORE_CAPACITY_SQL = with_report_ctes(
    """
    SELECT store_code, as_of, s.actual_fte, gap_fte, count(DISTINCT person_id) FILTER (on_long_leave) AS on_long_leave,
           count(DISTINCT person_id) FILTER (leave_current AND is_vacation) AS on_vacation
    FROM detail JOIN summary s USING (store_code, as_of) GROUP BY ALL""",
    days=date_range_sql("2026-01-01", "2026-03-31"),
)

UNDERSTAFFING_STREAKS_SQL = f"""
    SELECT store_code, min(as_of) AS first_day, max(as_of) AS last_day, count(*)::INT AS streak_days,
           min(gap_fte) AS worst_gap_fte, first(as_of ORDER BY gap_fte, as_of) AS worst_day,
           -sum(gap_fte) AS missing_fte_days
    FROM (SELECT *, count(*) FILTER (gap_fte >= 0) OVER (PARTITION BY store_code ORDER BY as_of) AS breaks
          FROM ({DAILY_STORE_CAPACITY_SQL}))
    WHERE gap_fte < 0 GROUP BY store_code, breaks"""

# CTE overrides that build the report for each archived export. ``store_name`` is reused for the budget sheet name.
_HISTORY_TABLES = {
    "roster": f"SELECT DISTINCT ON (export_date, src_row) * FROM ({CLEAN_TABLES['archive']})",
    "days": "SELECT DISTINCT export_date AS as_of FROM roster_archive",
    "placed": """
        SELECT export_date AS as_of, w.*, store_code, sheet AS store_name, authorized_fte
        FROM weights w ASOF JOIN month_sheets ON export_date >= budget_month
        JOIN sheet_stores USING (sheet, store_key) WHERE store_key != ''""",
}

STAFFING_HISTORY_SQL = with_report_ctes(
    """
    SELECT as_of AS export_date, store_code, store_name AS sheet, headcount, authorized_fte, actual_fte, gap_fte
    FROM summary""",
    **_HISTORY_TABLES,
)

GAP_CHANGE_ATTRIBUTION_SQL = with_report_ctes(
    """
    SELECT moves.*, coalesce(new.authorized_fte, 0) - coalesce(old.authorized_fte, 0) AS budget_change_fte,
           coalesce(new.gap_fte, 0) - coalesce(old.gap_fte, 0) AS gap_change_fte
    FROM moves LEFT JOIN summary new ON (new.as_of, new.store_code) = (export_date, moves.store_code)
    LEFT JOIN summary old ON (old.as_of, old.store_code) = (previous_date, moves.store_code)""",
    **_HISTORY_TABLES,
    steps="""
        SELECT as_of AS export_date, lag(as_of) OVER (ORDER BY as_of) AS previous_date FROM days
        WHERE as_of >= (SELECT min(budget_month) FROM month_sheets) QUALIFY previous_date IS NOT NULL""",
    posts="""
        SELECT as_of, store_code, person_id, sum(actual_fte) AS fte
        FROM detail WHERE store_code IS NOT NULL GROUP BY ALL""",
    paired="""
        SELECT export_date, store_code, previous_date, new.fte AS new_fte, old.fte AS old_fte,
               person_id = '' OR new.fte + old.fte IS NOT NULL AS stayed,
               (if(new.fte IS NULL, export_date, previous_date), person_id) IN (SELECT (as_of, person_id) FROM posts)
                   AS elsewhere
        FROM (FROM posts JOIN steps ON as_of = export_date) new
        FULL JOIN (FROM posts JOIN steps ON as_of = previous_date) old
            USING (export_date, previous_date, store_code, person_id)""",
    moves="""
        SELECT export_date, store_code, previous_date,
               coalesce(sum(new_fte) FILTER (NOT stayed AND NOT elsewhere), 0) AS joined_fte,
               coalesce(sum(new_fte) FILTER (NOT stayed AND elsewhere), 0) AS moved_in_fte,
               coalesce(sum(old_fte) FILTER (NOT stayed AND NOT elsewhere), 0) AS left_fte,
               coalesce(sum(old_fte) FILTER (NOT stayed AND elsewhere), 0) AS moved_out_fte,
               sum(if(stayed, coalesce(new_fte, 0) - coalesce(old_fte, 0), 0)) AS stayed_change_fte
        FROM paired GROUP BY ALL""",
)
