"""Budget sheet selection and month-over-month budget changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from staffgauge.functions.sheets import latest_budget_sheet, sheet_month
from staffgauge.operators.periods import align_with_previous_period
from staffgauge.plans.cleaning import clean_stores
from staffgauge.rules import DEFAULT_RULES, Rules


def select_latest_sheet_rows(
    raw_budget: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter an export of concatenated budget sheets to the rows of the latest sheet."""
    sheets = raw_budget.groupBy("sheet").agg(F.min("src_row").alias("sheet_index"))
    latest_sheet = sheets.withColumn("budget_month", sheet_month("sheet", rules)).agg(
        latest_budget_sheet().alias("sheet")
    )
    return raw_budget.join(broadcast(latest_sheet), "sheet", "left_semi")


def select_monthly_sheets(
    raw_budget: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select one sheet per ``budget_month``. Two-digit years limit the result to 1,200 rows."""
    sheets = (
        raw_budget.select("sheet")
        .distinct()
        .withColumn("budget_month", sheet_month("sheet", rules))
    )
    return (
        sheets.filter("budget_month IS NOT NULL")
        .groupBy("budget_month")
        .agg(F.max("sheet").alias("sheet"))
    )


def budget_changes(raw_budget: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare each store's authorized FTE in every budgeted month with the previous budgeted month."""
    monthly_sheets = select_monthly_sheets(raw_budget, rules)
    stores = clean_stores(
        raw_budget.join(broadcast(monthly_sheets), "sheet"), ["budget_month"], rules
    )
    comparison = (
        align_with_previous_period(
            stores, monthly_sheets, "budget_month", "previous_month"
        )
        .groupBy("budget_month", "store_code", "previous_month")
        .agg(
            expr("max(authorized_fte) FILTER (WHERE is_now) AS authorized_fte"),
            expr("max(authorized_fte) FILTER (WHERE NOT is_now) AS previous_fte"),
        )
    )
    return comparison.selectExpr(
        "*",
        "coalesce(authorized_fte, 0) - coalesce(previous_fte, 0) AS change_fte",
        """CASE WHEN previous_fte IS NULL THEN 'added'
                WHEN authorized_fte IS NULL THEN 'dropped'
                WHEN authorized_fte = previous_fte THEN 'same'
                ELSE 'changed' END AS status""",
    )
