"""Completeness checks for daily stats and reconciliation against received plays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    expr,
    greatest,
    lag,
    lit,
)

from reelmart.functions.times import parse_local_date
from reelmart.plans.staging import (
    get_latest_videos,
    get_valid_plays,
    get_valid_stats,
    aggregate_stats,
)


def reconcile_plays(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare host-reported play counts with distinct plays received, for each video and date in either input."""
    join_keys = ["media_id", "date"]
    reported_counts = aggregate_stats(stats).selectExpr(
        *join_keys, "plays AS reported_plays"
    )
    received_counts = (
        get_valid_plays(plays, "media_id")
        .groupBy(*join_keys)
        .agg(count_distinct("event_key").alias("event_plays"))
    )
    status_sql = """
        CASE WHEN reported_plays IS NULL THEN 'no_stats'
             WHEN difference = 0 THEN 'match'
             WHEN event_plays = 0 THEN 'no_events'
             WHEN difference < 0 THEN 'events_short'
             ELSE 'events_over' END
    """
    return (
        reported_counts.join(received_counts, join_keys, "full")
        .fillna({"event_plays": 0})
        .withColumn("difference", expr("event_plays - reported_plays"))
        .withColumn("status", expr(status_sql))
    )


def find_stats_gaps(
    tracked_videos: DataFrame,
    metadata: DataFrame,
    stats: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find date ranges without stats for each tracked video, from the later of upload and `start_date` to `end_date`.

    Gaps are found by comparing each covered date with the previous one, which avoids building a
    date spine per video. A sentinel row on the day after `end_date` closes any trailing gap.
    """
    upload_dates = get_latest_videos(metadata).select(
        "media_id", parse_local_date("created").alias("uploaded")
    )
    expected_starts = tracked_videos.join(upload_dates, "media_id", "left").select(
        "media_id", greatest("uploaded", lit(start_date)).alias("due_from")
    )
    covered_dates = (
        get_valid_stats(stats)
        .select("media_id", "date")
        .where(col("date") <= end_date)
        .distinct()
    )
    sentinel_rows = tracked_videos.select("media_id", lit(end_date + timedelta(days=1)))
    next_expected_date = date_add(
        lag("date").over(Window.partitionBy("media_id").orderBy("date")), 1
    )
    return (
        covered_dates.union(sentinel_rows)
        .join(expected_starts, "media_id")
        .withColumn("gap_start", greatest(next_expected_date, "due_from"))
        .where("gap_start < date")
        .selectExpr(
            "media_id",
            "gap_start",
            "date_sub(date, 1) AS gap_end",
            "datediff(date, gap_start) AS gap_days",
        )
    )
