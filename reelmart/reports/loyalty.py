"""Visitor activity and retention reports.

Plays are first reduced to distinct days, so a visitor's window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    try_divide,
)

from reelmart.functions.engagement import (
    SECONDS_PER_HOUR,
    sum_or_zero,
    valid_percent_viewed,
)
from reelmart.functions.times import week_start
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import get_valid_plays, with_channel, with_video_metadata

ROLLING_PERIODS = {"visitors_1d": 1, "visitors_7d": 7, "visitors_28d": 28}


def build_visitor_profiles(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Summarise each visitor's viewing frequency, watch time, recency and most played video."""
    activity = (
        get_valid_plays(plays, "visitor_key")
        .groupBy("visitor_key")
        .agg(
            count_distinct("date").alias("active_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )
    top_video_expr = (
        "min_by(media_id, IF(media_id IS NULL, NULL, struct(-plays, media_id)))"
    )
    viewing_totals = (
        with_video_metadata(
            plays.where("visitor_key IS NOT NULL"), metadata, "duration_secs"
        )
        .groupBy("visitor_key", "media_id")
        .agg(
            count("*").alias("plays"),
            F.sum(valid_percent_viewed()).alias("percent_sum"),
            count(valid_percent_viewed()).alias("percents"),
            F.sum(
                valid_percent_viewed() * col("duration_secs") / SECONDS_PER_HOUR
            ).alias("hours"),
        )
        .groupBy("visitor_key")
        .agg(
            F.sum("plays").alias("plays"),
            count("media_id").alias("videos"),
            try_divide(F.sum("percent_sum"), F.sum("percents")).alias("avg_percent"),
            sum_or_zero("hours").alias("watch_hrs"),
            expr(top_video_expr).alias("favourite_media_id"),
        )
    )
    return viewing_totals.join(activity, "visitor_key", "left").selectExpr(
        "visitor_key AS visitor_id",
        "plays",
        "videos",
        "coalesce(active_days, 0) AS active_days",
        "first_day",
        "last_day",
        "avg_percent",
        "watch_hrs",
        "favourite_media_id",
    )


def count_new_and_returning(plays: DataFrame) -> DataFrame:
    """Count each video's daily visitors as new, crossover (new to this video only) or returning."""
    visitor_videos = (
        get_valid_plays(plays, "visitor_key", "media_id")
        .groupBy("visitor_key", "media_id")
        .agg(F.min("date").alias("first_view"), collect_set("date").alias("days"))
    )
    return (
        OrderedRows.by(
            visitor_videos, ["visitor_key"], ["first_view", "media_id"], source=plays
        )
        .with_preceding("known_since", F.min, col("first_view"))
        .rows()
        .withColumn("date", explode("days"))
        .groupBy("media_id", "date")
        .agg(
            count("*").alias("visitors"),
            expr("count_if(date = least(known_since, first_view)) AS new_visitors"),
            expr("count_if(date > first_view) AS returning_visitors"),
        )
        .withColumn(
            "crossover_visitors", expr("visitors - new_visitors - returning_visitors")
        )
    )


def compute_cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by the week of their first play."""
    first_week = F.min("week").over(Window.partitionBy("visitor_key"))
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return (
        get_valid_plays(plays, "visitor_key")
        .select("visitor_key", week_start("date").alias("week"))
        .distinct()
        .withColumn("cohort_week", first_week)
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_number")
        )
        .agg(count("*").alias("active_visitors"))
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_size"),
            "active_visitors",
        )
        .withColumn("retention", expr("active_visitors / cohort_size"))
    )


def count_rolling_visitors(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count exact distinct visitors per channel and day over trailing 1, 7 and 28-day windows.

    On any day, only a visitor's most recent visit is counted. Each visit therefore only needs the
    number of days it remains the most recent, and visits can be pre-aggregated by that duration
    before being exploded into the days they cover.
    """
    next_visit_date = lead("date").over(
        Window.partitionBy("channel", "visitor_key").orderBy("date")
    )
    days_as_latest = least(
        datediff(next_visit_date, "date"), lit(max(ROLLING_PERIODS.values()))
    )
    visit_counts = (
        with_channel(get_valid_plays(plays, "visitor_key"), metadata)
        .select("channel", "visitor_key", "date")
        .distinct()
        .withColumn("latest_for", days_as_latest)
        .groupBy("channel", "date", "latest_for")
        .count()
    )
    # Extend rows up to the channel's next day with plays to fill gaps in the date range.
    channel_window = Window.partitionBy("channel")
    gap_days = datediff(lead("date").over(channel_window.orderBy("date")), "date")
    max_age = least(
        greatest("latest_for", gap_days) - 1,
        datediff(F.max("date").over(channel_window), "date"),
    )
    rolling_aggs = [
        expr(f"sum(IF(age < least(latest_for, {days}), count, 0)) AS {name}")
        for name, days in ROLLING_PERIODS.items()
    ]
    return (
        visit_counts.withColumn("last_age", max_age)
        .withColumn("age", expr("explode(sequence(0, last_age))"))
        .groupBy("channel", date_add("date", "age").alias("date"))
        .agg(*rolling_aggs)
        .withColumn("stickiness", try_divide("visitors_1d", "visitors_28d"))
    )
