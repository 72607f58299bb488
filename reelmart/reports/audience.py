"""Audience reports by location, device, hour and channel.

Distinct visitor counts always include the visitor in the grouping key, which avoids skew by
spreading even the largest country or channel across all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    sort_array,
    struct,
    try_divide,
    when,
)

from reelmart.functions.engagement import (
    SECONDS_PER_HOUR,
    is_completed,
    sum_or_zero,
    valid_percent_viewed,
)
from reelmart.functions.times import parse_timestamp, utc_hour_of_week
from reelmart.plans.staging import with_channel

HOURS_PER_WEEK = 7 * 24


def build_geo_rollup(plays: DataFrame) -> DataFrame:
    """Roll up plays, visitors and mean percent viewed by city, region and country, with a grand total."""
    geo_cols = ["country", "region", "city"]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total' END"
    return (
        _aggregate_by_visitor(plays, geo_cols)
        .rollup(*geo_cols)
        .agg(
            expr(level_expr).alias("level"),
            F.sum("plays").alias("plays"),
            count_distinct("visitor_key").alias("visitors"),
            try_divide(F.sum("percent_sum"), F.sum("percents")).alias("avg_percent"),
        )
        .select("level", *geo_cols, "plays", "visitors", "avg_percent")
        .where("plays > 0 OR level = 'total'")
    )


def build_device_breakdown(plays: DataFrame) -> DataFrame:
    """Aggregate plays, visitors and completion rate by browser, platform and mobile flag, with all subtotals.

    `rolled_up` is a bitmask of the dimensions a row aggregates over: browser (4), platform (2), mobile (1).
    """
    device_cols = ["browser", "platform", "is_mobile"]
    flattened_plays = plays.select("*", "user_agent_details.*").withColumnRenamed(
        "mobile", "is_mobile"
    )
    return (
        _aggregate_by_visitor(flattened_plays, device_cols)
        .cube(*device_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            count_distinct("visitor_key").alias("visitors"),
            try_divide(F.sum("completions"), F.sum("percents")).alias(
                "completion_rate"
            ),
        )
        .select("rolled_up", *device_cols, "plays", "visitors", "completion_rate")
        .where("plays > 0 OR rolled_up = 7")
    )


def _aggregate_by_visitor(plays: DataFrame, group_cols: list[str]) -> DataFrame:
    """Pre-aggregate plays by visitor before a rollup or cube multiplies the rows.

    A placeholder row with zero plays makes Spark return a grand total even for empty input.
    """
    totals = plays.groupBy(*group_cols, "visitor_key").agg(
        count("*").alias("plays"),
        count_if(is_completed()).alias("completions"),
        F.sum(valid_percent_viewed()).alias("percent_sum"),
        count(valid_percent_viewed()).alias("percents"),
    )
    placeholder = plays.sparkSession.range(1, numPartitions=1).selectExpr("0L AS plays")
    return totals.unionByName(placeholder, allowMissingColumns=True)


def compute_channel_mix(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Break down each channel's audience by the country and device of each visitor's latest play."""
    is_mobile = col("user_agent_details.mobile").alias("is_mobile")
    visitor_snapshot = struct(
        parse_timestamp("received_at"), "fetched_at", "event_key", "country", is_mobile
    )
    watch_hours = valid_percent_viewed() * col("duration_secs") / SECONDS_PER_HOUR
    # Each visitor has one row per channel, so the first window's partitions hold at most three rows.
    return (
        with_channel(plays, metadata, "duration_secs")
        .groupBy("visitor_key", "channel")
        .agg(
            count("*").alias("plays"),
            F.sum(watch_hours).alias("watch_hrs"),
            F.max(when(isnotnull("visitor_key"), visitor_snapshot)).alias("latest"),
        )
        .withColumn("latest", F.max("latest").over(Window.partitionBy("visitor_key")))
        .groupBy("channel", "latest.country", "latest.is_mobile")
        .agg(
            F.sum("plays").alias("plays"),
            count("visitor_key").alias("visitors"),
            sum_or_zero("watch_hrs").alias("watch_hrs"),
        )
        .withColumn(
            "play_share",
            col("plays") / F.sum("plays").over(Window.partitionBy("channel")),
        )
    )


def count_plays_by_hour_of_week(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count each channel's plays for all 168 hours of the UTC week, including hours with no plays."""
    plays_with_hour = plays.withColumn(
        "week_hour", utc_hour_of_week(parse_timestamp("received_at"))
    )
    return (
        with_channel(plays_with_hour.where("week_hour IS NOT NULL"), metadata)
        .groupBy("channel", "week_hour")
        .agg(
            count("*").alias("plays"),
            count_distinct("visitor_key").alias("visitors"),
            avg(valid_percent_viewed()).alias("avg_percent"),
        )
        .groupBy("channel")
        .agg(
            F.sum("plays").alias("channel_plays"),
            expr(
                "map_from_entries(collect_list((week_hour, (plays, visitors, avg_percent)))) AS cells"
            ),
        )
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS week_hour")
        .selectExpr(
            "channel",
            "int(week_hour DIV 24 + 1) AS weekday",
            "week_hour % 24 AS hour",
            "coalesce(cells[week_hour].plays, 0) AS plays",
            "coalesce(cells[week_hour].visitors, 0) AS visitors",
            "coalesce(cells[week_hour].plays, 0) / channel_plays AS play_share",
            "cells[week_hour].avg_percent AS avg_percent",
        )
    )


def compute_channel_overlap(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count visitors by the exact combination of channels that reached them. Returns at most seven rows."""
    return (
        with_channel(plays.where("visitor_key IS NOT NULL"), metadata)
        .groupBy("visitor_key")
        .agg(count("*").alias("plays"), collect_set("channel").alias("channels"))
        .groupBy(array_join(sort_array("channels"), "+").alias("channels"))
        .agg(count("*").alias("visitors"), F.sum("plays").alias("plays"))
        .withColumn("visitor_share", expr("visitors / sum(visitors) OVER ()"))
    )
