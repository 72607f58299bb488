"""Burst detection for visitors who start plays faster than a human could."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from reelmart.functions.times import to_microseconds
from reelmart.operators.lookup import lookup
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.journeys import get_timestamped_plays
from reelmart.plans.staging import with_channel


def compute_peak_bursts(plays: DataFrame, window: timedelta) -> DataFrame:
    """Return each visitor's peak play count within a sliding `window`, inclusive at both ends.

    Each play emits +1 when it starts and -1 once it leaves the window. A running sum gives every
    burst size in linear time, whereas a sliding window frame would be quadratic in the burst size.
    """
    deltas = get_timestamped_plays(plays).selectExpr(
        "visitor_key",
        "event_key",
        f"stack(2, unix_micros(played_at), 1, unix_micros(played_at) + {to_microseconds(window) + 1}, -1) AS (at, step)",
    )
    return (
        OrderedRows.by(
            deltas, ["visitor_key"], ["at", "step", "event_key"], source=plays
        )
        .with_preceding("in_window", F.sum, col("step"))
        .rows()
        .where("step = 1")
        .withColumn("size", expr("coalesce(in_window, 0) + 1"))
        .groupBy(col("visitor_key").alias("visitor_id"))
        .agg(
            F.max("size").alias("peak_plays"),
            expr("timestamp_micros(min_by(at, struct(-size, at))) AS peak_at"),
            count("*").alias("total_plays"),
        )
    )


def compute_net_plays(
    plays: DataFrame, metadata: DataFrame, flagged_visitors: DataFrame
) -> DataFrame:
    """Compute net plays per channel, excluding duplicates and plays by `flagged_visitors`.

    All records of a play are attributed to the channel and visitor of its latest record.
    """
    visitor_flags = flagged_visitors.selectExpr(
        "visitor_id AS visitor_key", "true AS is_flagged"
    )
    plays_with_flags = lookup(plays, visitor_flags, ["visitor_key"])
    return (
        with_channel(plays_with_flags, metadata)
        .groupBy("event_key")
        .agg(
            count("*").alias("rows"),
            max_by(struct("channel", "is_flagged"), "fetched_at").alias("last"),
        )
        .groupBy("last.channel")
        .agg(
            F.sum("rows").alias("gross_plays"),
            expr("sum(rows - 1) AS repeats"),
            count("last.is_flagged").alias("burst_plays"),
        )
        .withColumn("net_plays", expr("gross_plays - repeats - burst_plays"))
        .withColumn("net_share", expr("net_plays / gross_plays"))
    )
