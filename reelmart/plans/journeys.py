"""Visitor journeys: each visitor's plays in chronological order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from reelmart.functions.engagement import is_completed
from reelmart.functions.times import parse_timestamp, to_microseconds
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import get_latest_plays

PLAY_ORDER = ("played_at", "event_key")

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def get_timestamped_plays(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per play with `played_at`, dropping those without a visitor or a valid timestamp."""
    played_at = parse_timestamp("received_at").alias("played_at")
    latest_plays = get_latest_plays(plays, "visitor_key", played_at, *columns)
    return latest_plays.where("visitor_key IS NOT NULL AND played_at IS NOT NULL")


def micros_since(start_col: str) -> Column:
    """Return the microseconds elapsed from the timestamp in `start_col` to `played_at`."""
    return unix_micros("played_at") - unix_micros(start_col)


def get_video_transitions(
    plays: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row for each pair of a visitor's consecutive plays of different videos within `max_gap`."""
    timestamped_plays = get_timestamped_plays(plays, "media_id").where(
        "media_id IS NOT NULL"
    )
    return (
        OrderedRows.by(timestamped_plays, ["visitor_key"], PLAY_ORDER, source=plays)
        .with_previous("media_id")
        .rows()
        .select(
            "visitor_key",
            col("previous.media_id").alias("from_media_id"),
            col("media_id").alias("to_media_id"),
            micros_since("previous.played_at").alias("gap_micros"),
        )
        .where(
            f"from_media_id != to_media_id AND gap_micros <= {to_microseconds(max_gap)}"
        )
    )


def take_until_first_completion(
    plays: DataFrame, step_col: str, source: DataFrame
) -> DataFrame:
    """Return each visitor's plays through the first `completed` one, or all of them if none completed.

    Plays with a null `step_col` are skipped. `previous_step` holds that column's value from the
    previous play. `source` is the same plays as stored, before any joins.
    """
    timestamped_plays = get_timestamped_plays(
        plays, step_col, is_completed().alias("completed")
    ).dropna(subset=[step_col])
    # The max over preceding rows is a completed play if one exists, otherwise the previous play.
    return (
        OrderedRows.by(timestamped_plays, ["visitor_key"], PLAY_ORDER, source)
        .with_preceding("earlier", F.max, struct("completed", *PLAY_ORDER, step_col))
        .rows()
        .where("earlier.completed IS NOT TRUE")
        .selectExpr(
            "visitor_key", step_col, f"earlier.{step_col} AS previous_step", "completed"
        )
    )
