"""DuckDB normalization and parsing expressions shared by the ``*_sql`` modules.

The SQL favors readability over speed. DuckDB has no NFKD, so ``strip_accents_sql`` is only correct for Latin text.
"""

from staffgauge.rules import SPANISH_MONTHS

_WHITESPACE_PATTERN = r"[\s\x0B\x85\p{Z}]"


def with_ctes(query: str, **ctes: str) -> str:
    """Prepend named CTEs to a query."""
    return (
        "WITH "
        + ", ".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + f" SELECT * FROM ({query})"
    )


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_id_sql(expr: str) -> str:
    return f"regexp_replace(upper(coalesce({expr}, '')), '[^0-9K]', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    return f"trim(regexp_replace(upper(coalesce({expr}, '')), '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def strip_accents_sql(normalized_expr: str) -> str:
    return f"strip_accents(translate({normalized_expr}, 'ºª', 'oa'))"


def key(normalized_expr: str) -> str:
    unprefixed_expr = f"regexp_replace({strip_accents_sql(normalized_expr)}, '^(OKM +)?(OXXO +)?(TIENDA +)?(LOCAL +)?', '')"
    return f"trim(regexp_replace({unprefixed_expr}, '[^A-Z0-9]+', ' ', 'g'))"


def display_name_sql(normalized_expr: str) -> str:
    return f"regexp_replace({normalized_expr}, '^(OKM )?(OXXO )?', '')"


def parse_number_sql(expr: str) -> str:
    expr = trim_sql(expr)
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DECIMAL(18, 6)) END"


def parse_timestamp_sql(expr: str, day_first: bool) -> str:
    expr, time_pattern = trim_sql(expr), r"([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    pattern = (
        rf"(\d{{4}}-\d\d?-\d\d?|\d\d?/\d\d?/\d{{4}}|\d\d?-\d\d?-\d{{4}}){time_pattern}"
    )

    def strptime_sql(date_format: str) -> str:
        return f"try_strptime(translate({expr}, '/T', '- '), ['{date_format}', '{date_format} %H:%M', '{date_format} %H:%M:%S'])"

    year_last_expr = strptime_sql("%d-%m-%Y" if day_first else "%m-%d-%Y")
    parsed_expr = rf"if(regexp_matches({expr}, '^\d{{4}}'), {strptime_sql('%Y-%m-%d')}, {year_last_expr})"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed_expr}) BETWEEN 1678 AND 2261 THEN {parsed_expr} END"


def sheet_month_sql(sheet_expr: str) -> str:
    month_expr = f"list_position({list(SPANISH_MONTHS)}, split_part(upper({sheet_expr}), '_', 1))"
    year_expr = f"split_part({sheet_expr}, '_', 2)"
    return rf"CASE WHEN regexp_full_match({year_expr}, '\d\d') THEN make_date(2000 + {year_expr}::INT, {month_expr}, 1) END"
