"""Staging transformations that deduplicate fetch histories and filter out invalid rows."""

from pyspark.sql import Column, DataFrame

from reelmart.functions.engagement import UNKNOWN_CHANNEL, extract_channel, sum_or_zero
from reelmart.functions.paths import extract_raw_media_id
from reelmart.functions.times import parse_date, parse_local_date
from reelmart.operators.keyed import latest_per_key
from reelmart.operators.lookup import lookup


def normalize_metadata(metadata: DataFrame) -> DataFrame:
    """Rename metadata columns to match the data model and add `channel`."""
    column_mapping = {
        "hashed_id": "media_id",
        "name": "title",
        "duration": "duration_secs",
    }
    return metadata.withColumnsRenamed(column_mapping).withColumn(
        "channel", extract_channel("title")
    )


def get_latest_videos(metadata: DataFrame) -> DataFrame:
    """Return the latest metadata record for each video."""
    return normalize_metadata(latest_per_key(metadata, ["hashed_id"], ["fetched_at"]))


def parse_stats(stats: DataFrame) -> DataFrame:
    """Extract `media_id` from the file path and parse `date`."""
    return stats.withColumns(
        {"media_id": extract_raw_media_id(), "date": parse_date("date")}
    )


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the latest parsed record for each stats file."""
    return parse_stats(latest_per_key(stats, ["file_path"], ["fetched_at"]))


def get_valid_stats(stats: DataFrame) -> DataFrame:
    """Return the latest stats records, dropping those without a media ID or a valid date."""
    return get_latest_stats(stats).where("media_id != '' AND date IS NOT NULL")


def aggregate_stats(stats: DataFrame, period: Column | str = "date") -> DataFrame:
    """Aggregate `loads`, `plays` and `watch_hrs` per video and period, treating nulls as 0."""
    return (
        get_valid_stats(stats)
        .groupBy("media_id", period)
        .agg(
            sum_or_zero("load_count").alias("loads"),
            sum_or_zero("play_count").alias("plays"),
            sum_or_zero("hours_watched").alias("watch_hrs"),
        )
    )


def get_valid_plays(plays: DataFrame, *required_cols: str) -> DataFrame:
    """Add `date` and drop plays with an invalid date or a null in any of `required_cols`."""
    return plays.withColumn("date", parse_local_date("received_at")).dropna(
        subset=["date", *required_cols]
    )


def get_latest_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record for each play, selecting `columns` first to reduce shuffle size."""
    projected_df = plays.select("event_key", "fetched_at", *columns)
    return latest_per_key(projected_df, ["event_key"], ["fetched_at"]).drop(
        "fetched_at"
    )


def get_latest_spend(ad_spend: DataFrame) -> DataFrame:
    """Return the latest record for each account, channel, campaign and billing date."""
    return latest_per_key(
        ad_spend, ["account_id", "channel", "campaign", "date"], ["fetched_at"]
    )


def with_video_metadata(
    fact_df: DataFrame, metadata: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join `columns` from each video's latest metadata record."""
    return lookup(
        fact_df,
        get_latest_videos(metadata).select("media_id", *columns),
        ["media_id"],
        how,
    )


def with_channel(fact_df: DataFrame, metadata: DataFrame, *columns: str) -> DataFrame:
    """Join `channel` and any extra metadata `columns`. Videos without metadata get the Unknown channel."""
    return with_video_metadata(fact_df, metadata, "channel", *columns).fillna(
        {"channel": UNKNOWN_CHANNEL}
    )
