"""DuckDB SQL equivalents of the ``stores`` queries."""

from staffgauge.queries.feeds_sql import with_clean_ctes
from staffgauge.queries.terms_sql import key, normalize_text_sql

BUDGET_CHANGES_SQL = with_clean_ctes(
    """
    SELECT budget_month, store_code, previous_month, authorized_fte, previous_fte,
           coalesce(authorized_fte, 0) - coalesce(previous_fte, 0) AS change_fte,
           CASE WHEN authorized_fte = previous_fte THEN 'same' WHEN authorized_fte != previous_fte THEN 'changed'
                WHEN authorized_fte IS NULL THEN 'dropped' ELSE 'added' END AS status
    FROM (SELECT budget_month, previous_month, store_code, authorized_fte FROM steps JOIN sheet_stores USING (sheet))
    FULL JOIN (SELECT budget_month, previous_month, store_code, authorized_fte AS previous_fte
               FROM steps JOIN sheet_stores s ON s.sheet = previous_sheet)
    USING (budget_month, previous_month, store_code)""",
    steps="""
        SELECT *, lag(budget_month) OVER months AS previous_month, lag(sheet) OVER months AS previous_sheet
        FROM month_sheets WINDOW months AS (ORDER BY budget_month) QUALIFY previous_month IS NOT NULL""",
)

UNMATCHED_STORE_LABELS_SQL = with_clean_ctes(
    f"""
    SELECT store_key, first(store_label ORDER BY uses DESC, store_label) AS common_label, count(*) AS roster_rows,
           count(DISTINCT person_id) AS people,
           CASE WHEN store_key = '' THEN 'blank'
                WHEN store_key IN (SELECT {key(normalize_text_sql("master_name"))} FROM raw_store_budget) THEN 'not_in_force'
                ELSE 'unknown' END AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY store_label) AS uses FROM roster)
    WHERE store_key = '' OR store_key NOT IN (SELECT store_key FROM stores) GROUP BY store_key"""
)

UNSTAFFED_STORES_SQL = with_clean_ctes(
    """
    SELECT store_code, store_name, authorized_fte,
           (SELECT max(export_date) FROM archive a WHERE a.store_key = nullif(s.store_key, '')) AS last_staffed_on
    FROM stores s WHERE store_key = '' OR store_key NOT IN (SELECT store_key FROM roster)"""
)

STORE_KEY_COLLISIONS_SQL = with_clean_ctes("""
    SELECT store_code, store_key, store_name, authorized_fte, stores_sharing, src_row = last_row AS is_last,
           (SELECT count(*) FROM roster r WHERE r.store_key = s.store_key) AS roster_rows
    FROM stores s
    JOIN (SELECT store_key, count(*) AS stores_sharing, max(src_row) AS last_row FROM stores GROUP BY ALL)
    USING (store_key)
    WHERE stores_sharing > 1 AND store_key != ''""")
