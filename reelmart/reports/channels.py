"""Compare ad channels using the video host's daily stats. Videos without metadata are excluded.

Stats are aggregated by video and period before the metadata join to avoid skewed join keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    expr,
    floor,
    sqrt,
    try_divide,
    unix_date,
)

from reelmart.functions.engagement import CHANNELS, extract_creative
from reelmart.functions.times import week_start, parse_local_date
from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import get_latest_videos, get_valid_stats, aggregate_stats
from reelmart.storage.folders import materialize

CHANNEL_WEEK_KEYS = ["channel", "week_start"]
VIDEO_WEEK_KEYS = [*CHANNEL_WEEK_KEYS, "media_id"]


def _aggregate_by_video_week(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    weekly_stats = aggregate_stats(stats, week_start("date").alias("week_start"))
    return weekly_stats.join(
        get_latest_videos(metadata).select("media_id", "title", "channel"), "media_id"
    )


def compute_weekly_growth(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each channel's weekly totals, play share, week-over-week growth and cumulative watch hours."""
    channel_window = Window.partitionBy("channel").orderBy(unix_date("week_start"))
    previous_week_plays = F.sum("plays").over(channel_window.rangeBetween(-7, -7))
    total_week_plays = F.sum("plays").over(Window.partitionBy("week_start"))
    return (
        _aggregate_by_video_week(stats, metadata)
        .groupBy(*CHANNEL_WEEK_KEYS)
        .agg(
            *[F.sum(metric).alias(metric) for metric in ("loads", "plays", "watch_hrs")]
        )
        .withColumns(
            {
                "play_rate": try_divide("plays", "loads"),
                "play_share": try_divide("plays", total_week_plays),
                "plays_growth": try_divide(
                    col("plays") - previous_week_plays, previous_week_plays
                ),
                "running_hrs": F.sum("watch_hrs").over(channel_window),
            }
        )
    )


def rank_weekly_top_videos(
    stats: DataFrame, metadata: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most played videos per channel and week, with their rank in the previous week.

    The previous rank is unbounded, and ranking a channel's whole catalogue would run in a single task.
    Instead, each top video's previous rank is one plus the number of videos that outranked it that week.
    """
    weekly_stats = materialize(_aggregate_by_video_week(stats, metadata))
    previous_week_stats = weekly_stats.withColumn(
        "week_start", date_add("week_start", 7)
    )
    top_videos = top_per_group(
        weekly_stats, CHANNEL_WEEK_KEYS, [desc("plays"), "media_id"], top_n
    )
    top_with_previous = materialize(
        top_videos.join(
            previous_week_stats.selectExpr(*VIDEO_WEEK_KEYS, "plays AS earlier_plays"),
            VIDEO_WEEK_KEYS,
            "left",
        )
    )

    comparison_videos = previous_week_stats.selectExpr(
        *CHANNEL_WEEK_KEYS, "media_id AS rival_id", "plays AS rival_plays"
    )
    is_outranked = "rival_plays > earlier_plays OR (rival_plays = earlier_plays AND rival_id < media_id)"
    previous_ranks = (
        lookup(
            comparison_videos,
            top_with_previous.select(*VIDEO_WEEK_KEYS, "earlier_plays").dropna(),
            CHANNEL_WEEK_KEYS,
            "inner",
        )
        .groupBy(*VIDEO_WEEK_KEYS)
        .agg(expr(f"int(1 + count_if({is_outranked})) AS previous_rank"))
    )
    return top_with_previous.join(previous_ranks, VIDEO_WEEK_KEYS, "left").select(
        *CHANNEL_WEEK_KEYS,
        "rank",
        "media_id",
        "title",
        "plays",
        "watch_hrs",
        "previous_rank",
    )


def run_creative_z_test(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each creative's play rate on Facebook versus YouTube."""
    video_totals = (
        get_valid_stats(stats)
        .where("play_count BETWEEN 0 AND load_count")
        .groupBy("media_id")
        .agg(F.sum("load_count").alias("loads"), F.sum("play_count").alias("plays"))
    )
    channel_aggs = [
        expr(
            f"sum({metric}) FILTER (WHERE channel = '{channel}') AS {channel.lower()}_{metric}"
        )
        for channel in CHANNELS
        for metric in ("loads", "plays")
    ]
    rate_difference = expr(
        "facebook_plays / facebook_loads - youtube_plays / youtube_loads"
    )
    pooled_rate = expr(
        "(facebook_plays + youtube_plays) / (facebook_loads + youtube_loads)"
    )
    variance = (
        pooled_rate * (1 - pooled_rate) * expr("1 / facebook_loads + 1 / youtube_loads")
    )
    return (
        video_totals.join(get_latest_videos(metadata), "media_id")
        .groupBy(extract_creative("title").alias("creative"))
        .agg(*channel_aggs)
        .where("facebook_loads > 0 AND youtube_loads > 0")
        .withColumn("z_score", try_divide(rate_difference, sqrt(variance)))
    )


def build_launch_curve(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute average daily plays per video, by channel and video age in weeks."""
    age_days = datediff("date", parse_local_date("created"))
    return (
        aggregate_stats(stats)
        .join(get_latest_videos(metadata), "media_id")
        .where(age_days >= 0)
        .groupBy("channel", floor(age_days / 7).cast("int").alias("age_week"))
        .agg(
            count_distinct("media_id").alias("videos"),
            count("*").alias("video_days"),
            F.sum("plays").alias("plays"),
            avg("plays").alias("plays_per_video_day"),
        )
    )
