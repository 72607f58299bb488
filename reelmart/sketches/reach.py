"""Distinct visitor counts from HyperLogLog sketches, which are compact, mergeable and exact while sparse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from reelmart.plans.staging import get_valid_plays, with_channel

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
PRECISION = 14


def visitor_sketch() -> Column:
    """Aggregate non-null visitor keys into an HLL sketch. Keys are prefixed so that empty strings are counted."""
    return hll_sketch_agg(concat(lit(":"), "visitor_key"), PRECISION)


def estimate_daily_visitors(plays: DataFrame) -> DataFrame:
    """Compute exact play counts and approximate distinct visitors per video and day in a single shuffle."""
    return (
        get_valid_plays(plays, "media_id")
        .groupBy("media_id", "date")
        .agg(
            count("*").alias("plays"),
            hll_sketch_estimate(visitor_sketch()).alias("approx_visitors"),
        )
    )


def build_channel_day_sketches(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per channel and day with its play count and visitor `sketch`."""
    return (
        with_channel(get_valid_plays(plays, "visitor_key"), metadata)
        .groupBy("channel", "date")
        .agg(count("*").alias("plays"), visitor_sketch().alias("sketch"))
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly, monthly and all-time reach, per channel and overall (`All`)."""
    periods_expr = "stack(3, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'all_time', first_day)"
    return (
        sketches.withColumn("first_day", sketches.agg(F.min("date")).scalar())
        .withColumn("channel", explode(array("channel", lit("All"))))
        .selectExpr(
            "channel", "plays", "sketch", f"{periods_expr} AS (period, period_start)"
        )
        .groupBy("channel", "period", "period_start")
        .agg(
            F.sum("plays").alias("plays"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reach"),
        )
    )
