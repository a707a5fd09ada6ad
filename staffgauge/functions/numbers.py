"""Parse FTE values from cell text and job titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from staffgauge.functions.text import SPACE
from staffgauge.rules import DEFAULT_RULES, Rules

# Decimal sums are order-independent, so reports are reproducible across clusters.
FTE = "decimal(18,6)"
FTE_TOTAL_TYPE = "decimal(38,6)"

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_ZERO = r"[+-]?(?:0++\.?0*+|\.0++)"
# A cast would hang or fail on a six-digit exponent. Such a value either rounds to zero or overflows.
_ZERO_OR_UNDERFLOW = (
    rf"\A{SPACE}*+(?:{_ZERO}[eE][+-]?\d++|{_DIGITS}[eE]-0*+\d{{6,}}){SPACE}*\z"
)
_NUMBER = rf"\A{SPACE}*+({_DIGITS}(?:[eE][+-]?0*\d{{1,5}})?){SPACE}*\z"

# Patterns for the weekly hours in a job title, in order of precedence.
_HOURS_PATTERNS = (
    r"PT *-? *(\d\d?)",
    r"PT *-? *(\d\d?)(?:HRS|HORAS)",
    r"PART *TIME *(\d\d?)",
)
_WORD_CHARS = r"\p{L}\p{N}_"


def parse_number(text: Column | str) -> Column:
    """Parse a number in plain or scientific notation to six decimal places.

    Returns null for non-numeric text, commas, NaN and magnitudes of 10^12 or more.
    """
    number = regexp_extract(regexp_replace(text, _ZERO_OR_UNDERFLOW, "0"), _NUMBER, 1)
    return nullif(number, lit("")).try_cast(FTE)


def parse_comma_number(text: Column | str) -> Column:
    """Like ``parse_number``, but accept a decimal comma: ``0,68`` is valid and ``1.234,5`` is not."""
    return parse_number(replace(text, lit(","), lit(".")))


def weekly_hours(title: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract part-time hours from a normalized job title; null if missing or out of range for a working week."""
    matches = [
        regexp_extract(
            title, rf"(?:\A|[^{_WORD_CHARS}]){pattern}(?![{_WORD_CHARS}])", 1
        )
        for pattern in _HOURS_PATTERNS
    ]
    hours = get(array_remove(array(*matches), ""), 0).cast("int")
    return when(hours.between(1, rules.full_week_hours), hours)


def hours_to_fte(hours: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert weekly hours to a fraction of the full week, treating null hours as full time."""
    return coalesce(hours.cast(FTE) / rules.full_week_hours, lit(1)).cast(FTE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions in double precision, returning null if the denominator is zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
