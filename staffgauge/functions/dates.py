"""Date parsing for cell text. All functions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    nullif,
    regexp_replace,
    try_to_date,
    unix_seconds,
)

from staffgauge.functions.text import SPACE

# Matches the years 1678 to 2261. Sentinel dates such as 31/12/9999 are out of range and parse as null.
_YEAR = r"(2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_YEAR_FIRST = rf"{_YEAR}-(\d\d?)-(\d\d?)"
_YEAR_LAST = rf"(\d\d?)([/-])(\d\d?)\5{_YEAR}"
_TIME = r"([ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?"
# Groups 1-3 or 4-7 capture the date and group 8 the time. Any other text matches with every group empty,
# so a single replacement converts any cell to either an ISO date or _NO_DATE.
_DATE_CELL_PATTERN = (
    rf"(?s)\A(?:{SPACE}*+(?:{_YEAR_FIRST}|{_YEAR_LAST}){_TIME}{SPACE}*+|.*+)\z"
)
_NO_DATE = "--"


def _to_iso_string(text: Column | str, day_first: bool) -> Column:
    return regexp_replace(
        text,
        _DATE_CELL_PATTERN,
        "$1$7-$2$6-$3$4$8" if day_first else "$1$7-$2$4-$3$6$8",
    )


def parse_timestamp(text: Column | str, *, day_first: bool) -> Column:
    """Parse ``yyyy-M-d``, ``a/b/yyyy`` or ``a-b-yyyy`` with an optional time; return null for anything else.

    ``day_first`` determines whether ``a`` is the day or the month. Each value is parsed independently, so the
    result never depends on the format of other rows.
    """
    return nullif(_to_iso_string(text, day_first), lit(_NO_DATE)).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column | str, *, day_first: bool) -> Column:
    """Parse the same formats as ``parse_timestamp`` and return only the date."""
    return try_to_date(_to_iso_string(text, day_first))


def inclusive_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days in an inclusive date range; the result is zero or negative if the bounds are reversed."""
    return datediff(end_date, start_date) + 1


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
