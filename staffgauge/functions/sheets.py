"""Parse the sheet names of a budget workbook and select the latest sheet."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    expr,
    lit,
    make_date,
    regexp_extract,
    upper,
    when,
)

from staffgauge.rules import DEFAULT_RULES, Rules


def sheet_month(sheet: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Parse a sheet name such as ``Enero_26`` or ``ENERO_26_V2`` to the first day of its month; null if no match."""
    name = upper(sheet)
    pattern = r"\A([^_]*)_(\d\d)(?:_|\z)"
    month = array_position(
        lit(list(rules.month_names)), regexp_extract(name, pattern, 1)
    ).cast("int")
    year = regexp_extract(name, pattern, 2).try_cast("int") + 2000
    return when(month > 0, make_date(year, month, lit(1)))


def latest_budget_sheet() -> Column:
    """Return an aggregate over ``sheet``, ``sheet_index`` and ``budget_month`` that selects the sheet to use.

    Selects the latest month, even a future one, breaking ties by name descending (``ENERO_26_V2`` over ``ENERO_26``).
    Without monthly sheets, falls back to the first sheet with an underscore in its name, then to the first sheet.
    """
    return expr("""coalesce(
            (max(struct(budget_month, sheet)) FILTER (WHERE budget_month IS NOT NULL)).sheet,
            min(struct(NOT contains(sheet, '_'), sheet_index, sheet)).sheet
        )""")
