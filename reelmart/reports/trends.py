"""Time series reports on each video's daily stats.

Every window runs over one row per video and day, so partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from reelmart.plans.staging import get_valid_stats, aggregate_stats


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-video window over day offsets `start` to `end`. Missing days don't extend the frame."""
    return Window.partitionBy("media_id").orderBy("day_number").rangeBetween(start, end)


def _daily_totals_with_day_number(stats: DataFrame) -> DataFrame:
    return aggregate_stats(stats).withColumn("day_number", unix_date("date"))


def compute_play_rate_trend(stats: DataFrame) -> DataFrame:
    """Compute the daily play rate, the trailing 7-day rate and the rate for the 7 days before that."""

    def play_rate_over(window: WindowSpec) -> Column:
        return try_divide(F.sum("plays").over(window), F.sum("loads").over(window))

    return _daily_totals_with_day_number(stats).select(
        "media_id",
        "date",
        "loads",
        "plays",
        try_divide("plays", "loads").alias("play_rate"),
        play_rate_over(_day_range_window(-6, 0)).alias("rate_7d"),
        play_rate_over(_day_range_window(-13, -7)).alias("prior_rate_7d"),
    )


def detect_play_anomalies(
    stats: DataFrame,
    baseline_days: int = 14,
    min_samples: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Return days whose play count is more than `threshold` standard deviations from the trailing mean."""
    baseline_window = _day_range_window(-baseline_days, -1)
    has_min_samples = count("plays").over(baseline_window) >= min_samples
    has_variance = F.min("plays").over(baseline_window) < F.max("plays").over(
        baseline_window
    )
    return (
        _daily_totals_with_day_number(stats)
        .select(
            "media_id",
            "date",
            "plays",
            avg("plays").over(baseline_window).alias("baseline_mean"),
            when(
                has_min_samples & has_variance,
                stddev_samp("plays").over(baseline_window),
            ).alias("baseline_sd"),
        )
        .withColumn("z_score", expr("try_divide(plays - baseline_mean, baseline_sd)"))
        .where(F.round(F.abs("z_score"), 6) > threshold)
        .withColumn("direction", expr("IF(z_score > 0, 'spike', 'drop')"))
    )


def find_idle_streaks(stats: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a video's stats report zero loads."""
    video_window = Window.partitionBy("media_id")
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("date") - row_number().over(video_window.orderBy("date"))
    return (
        get_valid_stats(stats)
        .groupBy("media_id", "date")
        .agg(expr("bool_and(load_count <=> 0) AS is_idle"))
        .withColumn("last_date", F.max("date").over(video_window))
        .where("is_idle")
        .withColumn("streak", streak_id)
        .groupBy("media_id", "streak")
        .agg(
            F.min("date").alias("idle_from"),
            F.max("date").alias("idle_to"),
            expr("int(count(*)) AS idle_days"),
            expr("bool_or(date = last_date) AS ongoing"),
        )
        .where(col("idle_days") >= min_days)
        .drop("streak")
    )
