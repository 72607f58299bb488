"""Report jobs. Each reads the history tables in `data_dir` and returns its report."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import (
    audience,
    channels,
    depth,
    loyalty,
    placements,
    restated,
    sequences,
    trends,
)
from reelmart.sources.tables import Tables


def play_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each video's daily play rate with its trailing week and the previous week."""
    return trends.compute_play_rate_trend(Tables(spark, data_dir).stats)


def daily_play_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a video's plays spike or drop sharply relative to the previous two weeks."""
    return trends.detect_play_anomalies(Tables(spark, data_dir).stats)


def idle_video_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days with no loads, which can indicate a paused ad or a broken embed."""
    return trends.find_idle_streaks(Tables(spark, data_dir).stats)


def channel_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's weekly totals, play share, growth and cumulative watch hours."""
    tables = Tables(spark, data_dir)
    return channels.compute_weekly_growth(tables.stats, tables.metadata)


def top_videos_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played videos per channel and week."""
    tables = Tables(spark, data_dir)
    return channels.rank_weekly_top_videos(tables.stats, tables.metadata)


def creative_channel_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a creative's play rate differs between Facebook and YouTube."""
    tables = Tables(spark, data_dir)
    return channels.run_creative_z_test(tables.stats, tables.metadata)


def video_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays by channel and weeks since upload."""
    tables = Tables(spark, data_dir)
    return channels.build_launch_curve(tables.stats, tables.metadata)


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's funnel from page load to completion."""
    tables = Tables(spark, data_dir)
    return depth.build_funnel(tables.stats, tables.plays)


def audience_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's retention curve to show where viewers drop off."""
    tables = Tables(spark, data_dir)
    return depth.build_retention_curve(tables.plays, tables.metadata)


def watch_depth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of percent viewed per video, since the mean hides the distribution."""
    return depth.compute_depth_percentiles(Tables(spark, data_dir).plays)


def watch_time_as_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate plays and watch hours using each video's title and duration as of play time."""
    tables = Tables(spark, data_dir)
    return restated.compare_as_of_watch_hours(tables.plays, tables.metadata)


def embed_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plays by embedding site, with each site's most played page."""
    return placements.aggregate_by_site(Tables(spark, data_dir).plays)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ad campaigns by the tracking parameters of the embedding page."""
    return placements.aggregate_by_campaign(Tables(spark, data_dir).plays)


def campaign_cost_per_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's campaigns by cost per play and cost per completion."""
    tables = Tables(spark, data_dir)
    return placements.compute_campaign_costs(
        tables.ad_spend, tables.plays, tables.tracked
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up audience metrics by city, region and country, with a grand total."""
    return audience.build_geo_rollup(Tables(spark, data_dir).plays)


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down plays and completion rate by browser, platform and mobile flag."""
    return audience.build_device_breakdown(Tables(spark, data_dir).plays)


def channel_audience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each channel's audience by each visitor's latest country and device."""
    tables = Tables(spark, data_dir)
    return audience.compute_channel_mix(tables.plays, tables.metadata)


def viewing_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's plays by weekday and hour for ad scheduling."""
    tables = Tables(spark, data_dir)
    return audience.count_plays_by_hour_of_week(tables.plays, tables.metadata)


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per combination of channels to measure paid audience overlap."""
    tables = Tables(spark, data_dir)
    return audience.compute_channel_overlap(tables.plays, tables.metadata)


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each visitor's viewing activity."""
    tables = Tables(spark, data_dir)
    return loyalty.build_visitor_profiles(tables.plays, tables.metadata)


def new_vs_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each video's daily visitors into first-time, new to this video and returning."""
    return loyalty.count_new_and_returning(Tables(spark, data_dir).plays)


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of first-time visitors."""
    return loyalty.compute_cohort_retention(Tables(spark, data_dir).plays)


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's daily, 7-day and 28-day distinct visitors for every day."""
    tables = Tables(spark, data_dir)
    return loyalty.count_rolling_visitors(tables.plays, tables.metadata)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's plays with a 30-minute inactivity timeout."""
    return sequences.sessions(Tables(spark, data_dir).plays)


def repeat_view_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how percent viewed changes with repeat views of a video, by channel."""
    tables = Tables(spark, data_dir)
    return sequences.summarize_repeat_views(tables.plays, tables.metadata)


def next_video_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewer transitions from one video to the next for playlist ordering."""
    return sequences.count_video_transitions(Tables(spark, data_dir).plays)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each visitor's first completed play to the channels that led to it."""
    tables = Tables(spark, data_dir)
    return sequences.attribute_completions(tables.plays, tables.metadata)
