"""Measure how title and duration changes restate history in reports that use current video metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull

from reelmart.functions.engagement import SECONDS_PER_HOUR
from reelmart.functions.times import parse_timestamp
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import normalize_metadata


def compare_as_of_watch_hours(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compare each video's plays and watch hours by channel using point-in-time versus current metadata.

    This is an as-of join. Plays and metadata snapshots are unioned into one timeline, where each play
    takes the latest preceding snapshot, so the cost scales with the sum of the input sizes rather than
    their product. Plays that predate a video's first snapshot fall back to that snapshot.
    """
    snapshots = normalize_metadata(metadata).selectExpr(
        "media_id",
        "fetched_at AS moment",
        "struct(fetched_at, channel, duration_secs) AS state",
    )
    play_totals = (
        plays.where("percent_viewed BETWEEN 0 AND 1")
        .groupBy("media_id", parse_timestamp("received_at").alias("moment"))
        .agg(count("*").alias("plays"), F.sum("percent_viewed").alias("percent_sum"))
    )
    timeline = play_totals.dropna().unionByName(
        snapshots.distinct(), allowMissingColumns=True
    )
    media_ids = plays.select("media_id").union(snapshots.select("media_id"))
    channel_totals = (
        OrderedRows.by(
            timeline.withColumn("is_play", isnull("state")),
            ["media_id"],
            ["moment", "is_play"],
            media_ids,
        )
        .with_preceding("known", F.max, col("state"))
        .rows()
        .where("is_play")
        .groupBy("media_id", "known.channel")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("percent_sum").alias("percent_sum"),
            expr("sum(percent_sum * known.duration_secs) AS secs_then"),
        )
    )
    first_last_snapshots = snapshots.groupBy("media_id").agg(
        F.min("state").alias("oldest"), F.max("state").alias("newest")
    )
    as_of_watch_secs = expr(
        "sum(IF(channel IS NULL, percent_sum * oldest.duration_secs, secs_then))"
    )
    current_watch_secs = expr("sum(percent_sum * newest.duration_secs)")
    return (
        channel_totals.join(first_last_snapshots, "media_id")
        .groupBy(
            "media_id",
            coalesce("channel", "oldest.channel").alias("channel_then"),
            col("newest.channel").alias("channel_now"),
        )
        .agg(
            F.sum("plays").alias("plays"),
            (as_of_watch_secs / SECONDS_PER_HOUR).alias("hours_then"),
            (current_watch_secs / SECONDS_PER_HOUR).alias("hours_now"),
        )
    )
