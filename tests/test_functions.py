"""Test column functions with examples, and with property-based checks against Python's unicodedata and decimal."""

import re
import unicodedata
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staffgauge.functions import dates, numbers, sheets, text
from tests.support import make_df, collect_rows

# Limit to characters assigned as of Unicode 3.2, which Python, Java and ICU handle identically.
STABLE_UNICODE_CHARS = st.characters(exclude_categories=["Cs", "Cn"]).filter(
    lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn"
)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def assert_function_results(
    spark, column_func, expected: dict, data_type: str = "string"
) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(collect_rows(df.select("value", column_func("value").alias("result"))))
        == expected
    )


def normalize_text(value: str) -> str:
    decomposed = unicodedata.normalize("NFKD", value)
    return decomposed.translate(
        {ord(mark): None for mark in filter(unicodedata.combining, decomposed)}
    )


def test_normalize_id(spark):
    assert_function_results(
        spark,
        text.normalize_id,
        {"1.000.002-k": "1000002K", "01-9": "019", "n/a": "", None: "", "１٢K3": "3"},
    )


def test_has_valid_check_character(spark):
    # These IDs are synthetic.
    cases = {
        "123456785": True,
        "123456784": False,
        "6K": True,
        "140": True,
        "019": True,
        "K6": False,
        "0": False,
        "": False,
    }
    assert_function_results(spark, text.has_valid_check_character, cases)


def test_normalize_text(spark):
    cases = {
        " jefe \t de\xa0área\n": "JEFE DE ÁREA",
        "straße": "STRASSE",
        "\u2003a\u3000\x85b": "A B",
        "\u200b": "\u200b",
        None: "",
    }
    assert_function_results(spark, text.normalize_text, cases)


def test_store_key(spark):
    cases = {
        "OXXO Ñuñoa": "NUNOA",
        "OKM Plaza–Sur": "PLAZA SUR",
        "OKM OXXO TIENDA LOCAL A": "A",
        "TIENDA OXXO A": "OXXO A",
        "OKM OKM A": "OKM A",
        "OXXO-A": "OXXO A",
        "Local Nº 5": "N 5",
        "Local": "LOCAL",
        "ＯＫＭ\u3000Ｓｕｒ²": "SUR2",
        "Ókm \u0301 (a)": "A",
        "- OKM A": "OKM A",
        "Łódź": "ODZ",
        "店": "",
        None: "",
    }
    assert_function_results(
        spark, lambda name: text.store_key(text.normalize_text(name)), cases
    )


def test_display_name(spark):
    cases = {
        "OXXO ÑUÑOA": "ÑUÑOA",
        "TIENDA VACÍA": "TIENDA VACÍA",
        "OKM OXXO A": "A",
        "OXXO OKM A": "OKM A",
        "OKM": "OKM",
    }
    assert_function_results(spark, text.display_name, cases)


def test_matches_glob_treats_only_asterisk_as_wildcard(spark):
    cases = {
        "a_b.xls": True,
        "a_b\n1.xlsx": True,
        "aXb.xls": False,
        "A_b.xls": False,
        "a_bXxls": False,
        "~a_b.xls": False,
    }
    assert_function_results(
        spark, lambda name: text.matches_glob(col(name), "a_b*.xls*"), cases
    )


def test_fold_accents_matches_python_for_stable_unicode_chars(spark):
    candidates = (chr(code_point) for code_point in range(0x1E000))
    characters = [
        c for c in candidates if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs")
    ]
    assert_function_results(
        spark,
        text.fold_accents,
        {character: normalize_text(character) for character in characters},
    )


@hypothesis_settings
@given(
    st.lists(
        st.text(STABLE_UNICODE_CHARS | st.sampled_from(" \t\xa0ñ\u0301"), max_size=12),
        min_size=25,
    )
)
def test_normalize_text_is_idempotent_and_fold_accents_matches_python(spark, values):
    normalized = {
        value: " ".join(re.findall(r"[\S\x1c-\x1f]+", value.upper()))
        for value in values
    }
    assert_function_results(
        spark, lambda value: text.normalize_text(text.normalize_text(value)), normalized
    )
    assert_function_results(
        spark, text.fold_accents, {value: normalize_text(value) for value in values}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        " 0.5\xa0": 0.5,
        ".5": 0.5,
        "5.": 5,
        "5E-1": 0.5,
        "+1": 1,
        "-0.0000005": -0.000001,
        "0.00000049": 0,
    }
    edge_cases = {
        "0e99": 0,
        "1e-99999999999": 0,
        "999999999999.9999994": 999999999999.999999,
        "0." + "3" * 60: 0.333333,
    }
    invalid = ["0,5", "NaN", "inf", "1d", "1_0", "1 0", "٣", ".", "1e", "50%", "", None]
    overflow = [
        "1e12",
        "999999999999.9999995",
        "1e99999999",
        "1e2147483647",
        "1e99999999999",
    ]
    assert_function_results(
        spark,
        numbers.parse_number,
        valid | edge_cases | dict.fromkeys(invalid + overflow),
    )
    assert_function_results(
        spark, numbers.parse_comma_number, {"0,68": 0.68, "0.68": 0.68, "1.234,5": None}
    )


@hypothesis_settings
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,6}(\.[0-9]{0,9})?([eE][+-]?[0-5])?", fullmatch=True
        ),
        min_size=25,
    )
)
def test_parse_number_rounds_to_six_decimal_places(spark, values):
    assert_function_results(
        spark,
        numbers.parse_number,
        {v: float(Decimal(v).quantize(Decimal("1e-6"), ROUND_HALF_UP)) for v in values},
    )


def test_extracts_weekly_hours_from_job_titles(spark):
    with_hours = {
        "CAJERO PT30": 30,
        "PT - 20": 20,
        "PT25HRS": 25,
        "PARTTIME30": 30,
        "PT 22,5": 22,
        "PT20HRS PT 30": 30,
        "PT 44": 44,
    }
    without_valid_hours = [
        "PT",
        "PT 0",
        "PT 45 PT 20",
        "PT 100",
        "APT30",
        "ÑPT30",
        "𝐀PT30",
        "PT30H",
        "PT30_",
        "PART-TIME 30",
        "PT--3",
    ]
    assert_function_results(
        spark, numbers.weekly_hours, with_hours | dict.fromkeys(without_valid_hours)
    )
    assert_function_results(
        spark,
        lambda title: numbers.hours_to_fte(numbers.weekly_hours(title)),
        {"PT25": 0.568182, "PT20": 0.454545, "": 1},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_and_timestamp_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "05/02/2026": datetime(2026, 2, 5),
        "\xa05-2-2026T9:05\n": datetime(2026, 2, 5, 9, 5),
        "2026-2-5 23:59:59": datetime(2026, 2, 5, 23, 59, 59),
        "29/2/2024": datetime(2024, 2, 29),
        "2025-09-07 00:30": datetime(2025, 9, 7, 0, 30),
    }
    invalid_dates = [
        "29/2/2025",
        "5/2/26",
        "5/2-2026",
        "2026/02/05",
        "2026-02",
        "2026",
        "0/1/2026",
        "today",
        "",
        None,
    ]
    invalid_times = [
        f"2026-02-05{time}"
        for time in (
            " 24:00",
            " 9:5",
            " 9",
            " 9:05:60",
            " 9:05Z",
            "  9:05",
            " 9:05:00.5",
            "\nx",
        )
    ]
    expected = valid | dict.fromkeys(invalid_dates + invalid_times)
    assert_function_results(
        spark, lambda value: dates.parse_timestamp(value, day_first=True), expected
    )
    assert_function_results(
        spark,
        lambda value: dates.parse_date(value, day_first=True),
        {k: v and v.date() for k, v in expected.items()},
    )
    month_first = {
        "05/02/2026": date(2026, 5, 2),
        "13/02/2026": None,
        "2026-02-05": date(2026, 2, 5),
    }
    assert_function_results(
        spark, lambda value: dates.parse_date(value, day_first=False), month_first
    )


def test_parse_date_accepts_only_supported_year_range(spark):
    cases = {
        f"1/1/{year:04}": date(year, 1, 1) if 1678 <= year <= 2261 else None
        for year in range(10_000)
    }
    assert_function_results(
        spark, lambda value: dates.parse_date(value, day_first=True), cases
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 16, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert_function_results(
        spark, dates.utc_day, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_parses_month_from_sheet_name(spark):
    months = {
        "enero_26": date(2026, 1, 1),
        "DICIEMBRE_00_V2": date(2000, 12, 1),
        "MAYO_26_": date(2026, 5, 1),
    }
    assert_function_results(
        spark,
        sheets.sheet_month,
        months
        | dict.fromkeys(
            ["MARZO_2026", " MAYO_26", "MAYO_26\n", "SETIEMBRE_25", "X", ""]
        ),
    )
