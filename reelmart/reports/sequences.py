"""Reports on each visitor's play sequence: sessions, repeat views, video transitions and attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelmart.functions.engagement import valid_percent_viewed
from reelmart.functions.times import to_microseconds
from reelmart.operators.lookup import lookup
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.journeys import (
    PLAY_ORDER,
    SESSION_GAP,
    micros_since,
    get_timestamped_plays,
    take_until_first_completion,
    get_video_transitions,
)
from reelmart.plans.staging import with_channel, with_video_metadata
from reelmart.storage.folders import materialize


def sessions(plays: DataFrame) -> DataFrame:
    """Sessionize each visitor's plays. A gap of more than 30 minutes starts a new session."""
    timestamped_plays = get_timestamped_plays(
        plays, "media_id", valid_percent_viewed().alias("percent")
    )
    new_session_flag = when(
        micros_since("last_played_at") <= to_microseconds(SESSION_GAP), 0
    ).otherwise(1)
    session_number = (coalesce("opened_before", lit(0)) + new_session_flag).cast("int")
    return (
        OrderedRows.by(timestamped_plays, ["visitor_key"], PLAY_ORDER, source=plays)
        .with_preceding("last_played_at", F.max, col("played_at"))
        .with_preceding("opened_before", F.sum, new_session_flag)
        .rows()
        .groupBy(
            col("visitor_key").alias("visitor_id"),
            session_number.alias("session_number"),
        )
        .agg(
            F.min("played_at").alias("started_at"),
            F.max("played_at").alias("ended_at"),
            count("*").alias("plays"),
            count_distinct("media_id").alias("videos"),
            min_by("media_id", struct(*PLAY_ORDER)).alias("entry_media_id"),
            max_by("media_id", struct(*PLAY_ORDER)).alias("exit_media_id"),
            avg("percent").alias("avg_percent"),
        )
    )


def summarize_repeat_views(
    plays: DataFrame, metadata: DataFrame, max_view_number: int = 10
) -> DataFrame:
    """Summarize percent viewed by channel and a visitor's nth view of a video, with n capped at `max_view_number`."""
    percent = valid_percent_viewed().alias("percent")
    views = get_timestamped_plays(
        with_video_metadata(plays, metadata, "channel"), "media_id", "channel", percent
    )
    numbered_views = (
        OrderedRows.by(
            views.where("channel IS NOT NULL"),
            ["visitor_key", "media_id"],
            PLAY_ORDER,
            source=plays,
        )
        .with_preceding("earlier_views", F.sum, lit(1))
        .rows()
    )
    view_number = expr(
        f"int(least(coalesce(earlier_views, 0) + 1, {max_view_number})) AS view_number"
    )
    return numbered_views.groupBy("channel", view_number).agg(
        count("*").alias("plays"),
        count_distinct("visitor_key").alias("visitors"),
        avg("percent").alias("avg_percent"),
    )


def count_video_transitions(plays: DataFrame) -> DataFrame:
    """Count direct transitions from each video to each other video."""
    pair_columns = ["from_media_id", "to_media_id"]
    transition_counts = materialize(
        get_video_transitions(plays)
        .groupBy(*pair_columns)
        .agg(
            count("*").alias("transitions"),
            count_distinct("visitor_key").alias("visitors"),
            (avg("gap_micros") / 1e6).alias("mean_gap_secs"),
        )
    )
    outgoing_totals = transition_counts.groupBy("from_media_id").agg(
        F.sum("transitions").alias("departures")
    )
    return lookup(transition_counts, outgoing_totals, ["from_media_id"]).selectExpr(
        *pair_columns,
        "transitions",
        "visitors",
        "transitions / departures AS share",
        "mean_gap_secs",
    )


def attribute_completions(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attribute visitors' first completions to channels using first-touch, last-touch and linear models."""
    # There is one row per visitor and channel here, so each window partition has at most three rows.
    visitor_window = Window.partitionBy("visitor_key")
    return (
        take_until_first_completion(
            with_channel(plays, metadata), "channel", source=plays
        )
        .groupBy("visitor_key", "channel")
        .agg(
            count("*").alias("touches"),
            bool_or(isnull("previous_step")).alias("opens"),
            bool_or("completed").alias("closes"),
        )
        .withColumns(
            {
                "converted": bool_or("closes").over(visitor_window),
                "credit": col("touches") / F.sum("touches").over(visitor_window),
            }
        )
        .where("converted")
        .groupBy("channel")
        .agg(
            count_if("opens").alias("first_touch"),
            count_if("closes").alias("last_touch"),
            F.sum("credit").alias("linear_credit"),
        )
    )
