"""DuckDB SQL equivalents of the ``feeds`` queries."""

from staffgauge.queries import DEFAULT_AS_OF
from staffgauge.queries.terms_sql import (
    display_name_sql,
    strip_accents_sql,
    key,
    parse_timestamp_sql,
    sheet_month_sql,
    normalize_id_sql,
    normalize_text_sql,
    parse_number_sql,
    trim_sql,
    with_ctes,
)

_ID = f"{normalize_id_sql('person_id')} AS person_id"
_TITLE = f"{normalize_text_sql('job_title')} AS job_title"
_GROUP = f"{normalize_text_sql('job_group')} AS job_group"
_SHEET_IN_FORCE = f"""
    SELECT sheet FROM raw_store_budget GROUP BY sheet
    ORDER BY {sheet_month_sql("sheet")} DESC NULLS LAST, if({sheet_month_sql("sheet")} IS NULL, '', sheet) DESC,
             contains(sheet, '_') DESC, min(src_row)
    LIMIT 1"""
_BUDGET_IN_FORCE = f"(FROM raw_store_budget WHERE sheet = ({_SHEET_IN_FORCE}))"


def clean_roster_sql(source: str) -> str:
    return f"""
        SELECT *, {key("store_label")} AS store_key
        FROM (SELECT * REPLACE ({_ID}, {normalize_text_sql("store_label")} AS store_label, {_TITLE}) FROM {source})"""


def validated_budget_sql(source: str) -> str:
    return f"""
        SELECT *, {key("master_name")} AS store_key, {display_name_sql("master_name")} AS store_name,
               CASE WHEN regexp_full_match(store_code, '50[A-Z0-9]{{3}}') IS NOT TRUE THEN 'bad_key'
                    WHEN master_name = '' THEN 'blank_name'
                    WHEN authorized_fte IS NULL THEN 'bad_value'
                    WHEN authorized_fte NOT BETWEEN 0 AND 500 THEN 'out_of_range' END AS reason
        FROM (SELECT * REPLACE (upper({trim_sql("store_code")}) AS store_code,
                                {normalize_text_sql("master_name")} AS master_name,
                                {parse_number_sql("authorized_fte")} AS authorized_fte) FROM {source})"""


def validated_overrides_sql(source: str) -> str:
    return f"""
        SELECT *, CASE WHEN person_id = '' THEN 'bad_key' WHEN override_fte IS NULL THEN 'bad_value' END AS reason
        FROM (SELECT * REPLACE ({_ID}, {parse_number_sql("override_fte")} AS override_fte)
              FROM {source} WHERE {normalize_text_sql("override_fte")} != '')"""


def validated_leaves_sql(source: str) -> str:
    return f"""
        SELECT *, (end_date - start_date + 1)::INT AS leave_days,
               CASE WHEN person_id = '' THEN 'bad_key' WHEN start_date IS NULL THEN 'bad_value' END AS reason
        FROM (SELECT * REPLACE ({_ID}, {normalize_text_sql("leave_type")} AS leave_type,
                                ({parse_timestamp_sql("start_date", True)})::DATE AS start_date,
                                ({parse_timestamp_sql("end_date", True)})::DATE AS end_date) FROM {source})"""


def validated_catalog_sql(source: str, weight: str) -> str:
    return f"""
        SELECT *, CASE WHEN job_title = '' THEN 'bad_key'
                       WHEN catalog_fte IS NULL THEN 'bad_value'
                       WHEN catalog_fte NOT BETWEEN 0 AND 1.2 THEN 'out_of_range' END AS reason
        FROM (SELECT * REPLACE ({_TITLE}, {_GROUP}, {parse_number_sql(weight)} AS catalog_fte) FROM {source})"""


def last_valid_sql(validated_sql: str, keys: str, value_columns: str) -> str:
    return f"""
        SELECT {keys}, {value_columns} FROM ({validated_sql}) WHERE reason IS NULL
        QUALIFY src_row = max(src_row) OVER (PARTITION BY {keys})"""


def weekly_hours_sql(title: str) -> str:
    patterns = [
        r"PT *-? *(\d\d?)",
        r"PT *-? *(\d\d?)(?:HRS|HORAS)",
        r"PART *TIME *(\d\d?)",
    ]
    boundary = r"[^\pL\pN_]"
    hours_exprs = ", ".join(
        f"try_cast(regexp_extract({title}, '(?:^|{boundary}){pattern}(?:$|{boundary})', 1) AS INT)"
        for pattern in patterns
    )
    return f"CASE WHEN coalesce({hours_exprs}) BETWEEN 1 AND 44 THEN coalesce({hours_exprs}) END"


_SCREENED_TITLES = f"""
    SELECT *, if(person_id = '', 'bad_key', NULL) AS reason FROM (SELECT src_row, {_ID}, {_TITLE} FROM raw_hr)"""
_SCREENED_CATALOG = validated_catalog_sql(
    "raw_job_catalog", "replace(catalog_fte, ',', '.')"
)
_SCREENED_FACTORS = f"""
    SELECT *, CASE WHEN job_group IN ('', 'FTE AUTORIZADO', 'CARGO') THEN 'bad_key'
                   WHEN group_fte IS NULL THEN 'bad_value' END AS reason
    FROM (SELECT src_row, {_GROUP}, {parse_number_sql("group_fte")} AS group_fte FROM raw_group_factors)"""

CLEAN_ROSTER_SQL = f"""
    SELECT src_row, person_id, store_label, store_key, job_title, full_name, shift_name, remarks
    FROM ({clean_roster_sql("raw_roster")})"""

CLEAN_STORE_BUDGET_SQL = last_valid_sql(
    validated_budget_sql(_BUDGET_IN_FORCE),
    "store_code",
    "sheet, src_row, master_name, store_key, store_name, authorized_fte",
)

CLEAN_EMPLOYMENT_DATES_SQL = f"""
    SELECT 'hire' AS event_type, src_row, {_ID}, {parse_timestamp_sql("hired_at", False)} AS event_at FROM raw_hires
    UNION ALL
    SELECT 'termination', src_row, {_ID}, {parse_timestamp_sql("terminated_at", False)} FROM raw_terminations"""

CLEAN_HR_TITLES_SQL = last_valid_sql(
    _SCREENED_TITLES, "person_id", "job_title, src_row"
)
CLEAN_OVERRIDES_SQL = last_valid_sql(
    validated_overrides_sql("raw_hr"), "person_id", "override_fte, src_row"
)
CLEAN_OVERRIDE_LIST_SQL = last_valid_sql(
    validated_overrides_sql("raw_override_list"), "person_id", "override_fte, src_row"
)
CLEAN_JOB_CATALOG_SQL = last_valid_sql(
    _SCREENED_CATALOG, "job_title", "job_group, catalog_fte, src_row"
)
CLEAN_GROUP_FACTORS_SQL = last_valid_sql(
    _SCREENED_FACTORS, "job_group", "group_fte, src_row"
)

CLEAN_LEAVES_SQL = f"""
    SELECT src_row, person_id, leave_type, start_date, end_date, leave_days,
           contains(leave_type, 'LICEN') AS is_medical, contains(leave_type, 'VAC') AS is_vacation,
           DATE '{DEFAULT_AS_OF}' BETWEEN start_date AND coalesce(end_date, 'infinity') AS leave_current
    FROM ({validated_leaves_sql("raw_leaves")}) WHERE reason IS NULL"""

FEED_QUARANTINE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, src_row, coalesce(reason, 'superseded') AS reason,
           if(screened.reason IS NULL, winner, NULL) AS winner_row
    FROM (SELECT *, max(if(reason IS NULL, src_row, NULL)) OVER (PARTITION BY {keys}) AS winner
          FROM ({validated_sql})) screened
    WHERE screened.reason IS NOT NULL OR src_row != winner"""
    for table, validated_sql, keys in [
        ("store_budget", validated_budget_sql(_BUDGET_IN_FORCE), "store_code"),
        ("hr_titles", _SCREENED_TITLES, "person_id"),
        ("overrides", validated_overrides_sql("raw_hr"), "person_id"),
        ("leaves", validated_leaves_sql("raw_leaves"), "src_row"),
        ("job_catalog", _SCREENED_CATALOG, "job_title"),
        ("group_factors", _SCREENED_FACTORS, "job_group"),
    ]
)

STORE_LABEL_KEYS_SQL = f"""
    SELECT *, {strip_accents_sql("normal_text")} AS folded_text, {key("normal_text")} AS store_key,
           {display_name_sql("normal_text")} AS display_name
    FROM (SELECT raw_text, count(*) AS row_count, {normalize_text_sql("raw_text")} AS normal_text
          FROM (SELECT store_label AS raw_text FROM raw_roster
                UNION ALL SELECT store_label FROM roster_archive
                UNION ALL SELECT master_name FROM raw_store_budget)
          WHERE raw_text IS NOT NULL GROUP BY raw_text)"""

NUMBER_AUDIT_SQL = f"""
    SELECT table_name, raw_text, count(*) AS row_count, {parse_number_sql("raw_text")} AS strict_value,
           {parse_number_sql("replace(raw_text, ',', '.')")} AS comma_value
    FROM (SELECT 'raw_store_budget' AS table_name, authorized_fte AS raw_text FROM raw_store_budget
          UNION ALL SELECT 'raw_hr', override_fte FROM raw_hr
          UNION ALL SELECT 'raw_override_list', override_fte FROM raw_override_list
          UNION ALL SELECT 'raw_job_catalog', catalog_fte FROM raw_job_catalog
          UNION ALL SELECT 'raw_group_factors', group_fte FROM raw_group_factors)
    WHERE raw_text IS NOT NULL GROUP BY table_name, raw_text"""

DATE_AUDIT_SQL = f"""
    SELECT *, coalesce(day_first != month_first, false) AS is_ambiguous
    FROM (SELECT column_name, raw_text, count(*) AS row_count,
                 {parse_timestamp_sql("raw_text", True)} AS day_first, {parse_timestamp_sql("raw_text", False)} AS month_first
          FROM (SELECT 'hired_at' AS column_name, hired_at AS raw_text FROM raw_hires
                UNION ALL SELECT 'terminated_at', terminated_at FROM raw_terminations
                UNION ALL SELECT 'start_date', start_date FROM raw_leaves
                UNION ALL SELECT 'end_date', end_date FROM raw_leaves)
          WHERE raw_text IS NOT NULL GROUP BY column_name, raw_text)"""

TITLE_HOURS_FTE_SQL = f"""
    SELECT *, {weekly_hours_sql("job_title")} AS weekly_hours, coalesce(round(weekly_hours / 44, 6), 1) AS title_fte
    FROM (SELECT src_row, {_TITLE} FROM raw_hr)"""

PERSON_ID_COVERAGE_SQL = f"""
    SELECT {normalize_id_sql("spelling")} AS person_id,
           count(*) FILTER (feed = 1) AS roster_rows, count(*) FILTER (feed = 2) AS hr_rows,
           count(*) FILTER (feed = 3) AS hire_rows, count(*) FILTER (feed = 4) AS termination_rows,
           count(*) FILTER (feed = 5) AS leave_rows, count(DISTINCT spelling) AS spellings
    FROM (SELECT 1 AS feed, person_id AS spelling FROM raw_roster
          UNION ALL SELECT 2, person_id FROM raw_hr
          UNION ALL SELECT 3, person_id FROM raw_hires
          UNION ALL SELECT 4, person_id FROM raw_terminations
          UNION ALL SELECT 5, person_id FROM raw_leaves)
    WHERE {normalize_id_sql("spelling")} != '' GROUP BY 1"""

IDS_UNKNOWN_TO_HR_SQL = with_ctes(
    r"""
    SELECT person_id, roster_rows,
           CASE WHEN hr_person_id IS NOT NULL THEN 'leading_zeros'
                WHEN regexp_full_match(person_id, '\d+[\dK]')
                     AND (weighted + coalesce(try_cast(person_id[-1] AS INT), 10)) % 11 = 0
                THEN 'not_in_hr' ELSE 'bad_check_character' END AS cause,
           hr_person_id
    FROM unknown""",
    hr=f"SELECT person_id FROM ({CLEAN_HR_TITLES_SQL})",
    unknown=f"""
        SELECT person_id, roster_rows,
               (SELECT min(hr.person_id) FROM hr
                WHERE ltrim(hr.person_id, '0') = ltrim(r.person_id, '0')) AS hr_person_id,
               list_sum([try_cast(person_id[-2 - i] AS INT) * (2 + i % 6)
                         FOR i IN range(length(person_id) - 1)]) AS weighted
        FROM (SELECT person_id, count(*) AS roster_rows FROM ({CLEAN_ROSTER_SQL}) GROUP BY ALL) r
        WHERE person_id != '' AND person_id NOT IN (FROM hr)""",
)

OVERRIDE_RECONCILIATION_SQL = f"""
    SELECT person_id, hr.override_fte AS hr_fte, listed.override_fte AS list_fte,
           CASE WHEN hr_fte IS NULL THEN 'list_only' WHEN list_fte IS NULL THEN 'hr_only'
                WHEN hr_fte != list_fte THEN 'different' ELSE 'equal' END AS status
    FROM ({CLEAN_OVERRIDES_SQL}) hr FULL JOIN ({CLEAN_OVERRIDE_LIST_SQL}) listed USING (person_id)"""

_EVENTS = f"SELECT src_row, person_id, event_at FROM ({CLEAN_EMPLOYMENT_DATES_SQL}) WHERE person_id != ''"
# Cleaned tables, keyed by the CTE names that other modules reference.
CLEAN_TABLES = {
    "roster": CLEAN_ROSTER_SQL,
    "archive": clean_roster_sql("roster_archive"),
    "stores": CLEAN_STORE_BUDGET_SQL,
    "hires": f"{_EVENTS} AND event_type = 'hire'",
    "terminations": f"{_EVENTS} AND event_type = 'termination'",
    "hr_titles": CLEAN_HR_TITLES_SQL,
    "overrides": CLEAN_OVERRIDES_SQL,
    "leaves": CLEAN_LEAVES_SQL,
    "catalog": CLEAN_JOB_CATALOG_SQL,
    "factors": CLEAN_GROUP_FACTORS_SQL,
    "month_sheets": f"""
        SELECT {sheet_month_sql("sheet")} AS budget_month, max(sheet) AS sheet FROM raw_store_budget
        WHERE budget_month IS NOT NULL GROUP BY 1""",
    "sheet_stores": last_valid_sql(
        validated_budget_sql("raw_store_budget"),
        "sheet, store_code",
        "store_key, authorized_fte",
    ),
}


def with_clean_ctes(query: str, **ctes: str) -> str:
    """Prepend ``CLEAN_TABLES`` to a query as CTEs. Keyword arguments add or override CTEs."""
    return with_ctes(query, **CLEAN_TABLES | ctes)
