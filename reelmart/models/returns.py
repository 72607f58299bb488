"""Returning visitor prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, datediff, expr, lit

from reelmart.functions.engagement import valid_percent_viewed
from reelmart.models.logistic import fit_logistic_regression
from reelmart.plans.staging import get_valid_plays
from reelmart.storage.folders import materialize

FEATURES = (
    "days_away",
    "ln(days_away)",
    "ln(days_known)",
    "ln(active_days)",
    "active_days = 1",
    "ln(plays / active_days)",
    "ln(1 + recent_days)",
    "coalesce(avg_percent, 0.5)",
)


def score_returns(plays: DataFrame, cutoff: date, horizon_days: int = 14) -> DataFrame:
    """Predict each visitor's probability of playing again within `horizon_days` of `cutoff`.

    The model is trained on a snapshot from one horizon earlier, so all labels are known by `cutoff`.
    Later plays are only used to report the actual outcome in `returned`.
    """
    daily_activity = materialize(
        get_valid_plays(plays, "visitor_key")
        .groupBy("visitor_key", "date")
        .agg(count("*").alias("plays"), avg(valid_percent_viewed()).alias("percent"))
    )
    train_df = _build_features_as_of(
        daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_logistic_regression(train_df, FEATURES, "returned")
    return _build_features_as_of(daily_activity, cutoff, horizon_days).select(
        col("visitor_key").alias("visitor_id"),
        "returned",
        probability.alias("probability"),
    )


def _build_features_as_of(
    daily_activity: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `returned` label for visitors active before `as_of_date`."""
    history_filter = "FILTER (WHERE age > 0)"
    return (
        daily_activity.withColumn("age", datediff(lit(as_of_date), "date"))
        .where(col("age") > -horizon_days)
        .groupBy("visitor_key")
        .agg(
            expr("bool_or(age <= 0) AS returned"),
            expr(f"min(age) {history_filter} AS days_away"),
            expr(f"max(age) {history_filter} AS days_known"),
            expr(f"count(*) {history_filter} AS active_days"),
            expr(f"sum(plays) {history_filter} AS plays"),
            expr(f"sum(pow(0.5, age / 7)) {history_filter} AS recent_days"),
            expr(f"avg(percent) {history_filter} AS avg_percent"),
        )
        .where("active_days > 0")
    )
