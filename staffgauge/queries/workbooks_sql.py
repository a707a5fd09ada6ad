"""DuckDB SQL equivalents of the ``workbooks`` queries that only need file metadata."""

from staffgauge.queries.terms_sql import with_ctes
from staffgauge.sources.layouts import FEED_PATTERNS

LATEST_SNAPSHOT_SQL = with_ctes(
    """
    SELECT wanted.folder, feed, count(file_id) OVER own AS candidates, file_id, file_name, modified_at
    FROM wanted LEFT JOIN workbooks ON workbooks.folder = wanted.folder AND file_name GLOB pattern
    WINDOW own AS (PARTITION BY wanted.folder, feed)
    QUALIFY 1 = row_number() OVER (own ORDER BY modified_at DESC, file_name)""",
    wanted=f"""
        SELECT folder, unnest({list(FEED_PATTERNS)}) AS feed, unnest({list(FEED_PATTERNS.values())}) AS pattern
        FROM (SELECT DISTINCT folder FROM workbooks)""",
)
