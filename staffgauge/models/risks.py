"""Risk models for long medical leave and employee attrition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, log1p

from staffgauge.functions.dates import utc_day
from staffgauge.models.classifier import fit_binary_classifier
from staffgauge.operators.joins import lookup_join
from staffgauge.rules import DEFAULT_RULES, Rules
from staffgauge.scratch import land


def predict_long_leave_risk(
    leaves: DataFrame, split_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the risk of exceeding the long-leave limit for medical leaves that are open or start from ``split_date``.

    The model is trained on leaves that ended before ``split_date``. Features are the leave type and the number of
    long and short medical leaves the person completed before it began. The leave's own end date is never a feature.
    """
    is_long = f"leave_days > {rules.long_leave_days} AS is_long"
    valid_leaves = leaves.filter("is_medical AND (leave_days >= 1) IS NOT FALSE")
    medical_leaves = land(
        valid_leaves.selectExpr(
            "src_row", "person_id", "leave_type", "start_date", "end_date", is_long
        ),
        "medical",
    )
    # One row per person and day bounds each window partition by the number of dates, even for a shared ID.
    daily_counts = (
        medical_leaves.selectExpr(
            "person_id",
            "stack(2, start_date, NULL, end_date, is_long) AS (day, ended_long)",
        )
        .filter("day IS NOT NULL")
        .groupBy("person_id", "day")
        .agg(
            F.expr("count_if(ended_long) AS long"),
            F.expr("count_if(NOT ended_long) AS short"),
        )
    )
    prior_window = (
        Window.partitionBy("person_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = [
        _log_bucket(F.sum(name).over(prior_window)).alias(f"earlier_{name}")
        for name in ("long", "short")
    ]
    history = daily_counts.select(
        "person_id", col("day").alias("start_date"), *prior_counts
    )
    features_df = land(
        lookup_join(medical_leaves, history, "person_id", ["start_date"]), "features"
    )

    feature_cols = ["leave_type", "earlier_long", "earlier_short"]
    predict = fit_binary_classifier(
        features_df.filter(f"end_date < DATE '{split_date}'"), feature_cols, "is_long"
    )
    scored = predict(
        features_df.filter(f"end_date IS NULL OR start_date >= DATE '{split_date}'"),
        "long_probability",
    )
    return scored.select("src_row", "person_id", "is_long", "long_probability")


def predict_attrition_risk(
    spells: DataFrame, leaves: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict the probability that each person employed on ``cutoff`` is terminated within ``months``.

    The model is trained on the staff snapshot from ``months`` earlier, whose outcomes were known by ``cutoff``.
    Features are tenure, earlier spells and leaves recorded in the prior ``months``. ``has_left`` is for evaluation only.
    """
    cutoff_sql = f"DATE '{cutoff}'"
    snapshot_dates = F.expr(
        f"explode(array(add_months({cutoff_sql}, -{months}), {cutoff_sql}))"
    )
    staff = spells.withColumn("day", snapshot_dates).filter(
        "hired_on <= day AND (ended_on > day) IS NOT FALSE"
    )
    recent_leaves = (
        leaves.withColumn("day", snapshot_dates)
        .filter(
            utc_day("recorded_at").between(
                F.expr(f"add_months(day, -{months}) + 1"), col("day")
            )
        )
        .groupBy("day", "person_id")
        .agg(
            F.expr("count_if(is_medical) AS medical"),
            F.expr("count_if(NOT is_medical) AS other"),
        )
    )
    feature_exprs = {
        "tenure": _log_bucket(datediff("day", "hired_on")),
        "spells": _log_bucket(col("spell_no")),
        "medical_leaves": _log_bucket(col("medical")),
        "other_leaves": _log_bucket(col("other")),
    }
    features_df = land(
        lookup_join(staff, recent_leaves, "person_id", ["day"]).select(
            "day",
            "person_id",
            datediff("day", "hired_on").alias("tenure_days"),
            F.expr(
                f"ended_by = 'termination' AND ended_on <= add_months(day, {months}) AS has_left"
            ),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        ),
        "features",
    )
    predict = fit_binary_classifier(
        features_df.filter(f"day < {cutoff_sql}"), list(feature_exprs), "has_left"
    )
    scored = predict(features_df.filter(f"day = {cutoff_sql}"), "leave_probability")
    return scored.select("person_id", "tenure_days", "has_left", "leave_probability")


def _log_bucket(count: Column) -> Column:
    """Return ``log1p(count)`` rounded to one decimal place, treating null as 0."""
    return F.round(log1p(coalesce(count, lit(0))), 1)
