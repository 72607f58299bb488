"""Watch depth reports per video: funnels, retention curves and percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide

from reelmart.functions.engagement import COMPLETION_THRESHOLD, sum_or_zero
from reelmart.functions.times import parse_local_date
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import get_latest_videos, get_latest_plays, aggregate_stats
from reelmart.storage.folders import materialize

VALID_DEPTH_FILTER = "media_id IS NOT NULL AND percent_viewed BETWEEN 0 AND 1"

# Minimum fraction of the video that a play must reach for each funnel stage.
FUNNEL_STAGES = {
    "started": 0.0,
    "reached_25": 0.25,
    "reached_50": 0.5,
    "reached_75": 0.75,
    "completed": COMPLETION_THRESHOLD,
}
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
CURVE_STEP = 5


def build_funnel(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Build each video's funnel from loads to completions, using only days that have stats."""
    stage_aggs = [
        count_if(col("percent_viewed") >= threshold).alias(name)
        for name, threshold in FUNNEL_STAGES.items()
    ]
    daily_stage_counts = (
        get_latest_plays(
            plays,
            "media_id",
            parse_local_date("received_at").alias("date"),
            "percent_viewed",
        )
        .where(VALID_DEPTH_FILTER)
        .groupBy("media_id", "date")
        .agg(*stage_aggs)
    )
    return (
        aggregate_stats(stats)
        .join(daily_stage_counts, ["media_id", "date"], "left")
        .groupBy("media_id")
        .agg(
            *[
                sum_or_zero(metric).alias(metric)
                for metric in ("loads", "plays", *FUNNEL_STAGES)
            ]
        )
        .withColumn("completions_per_load", try_divide("completed", "loads"))
    )


def build_retention_curve(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count the plays that reach each 5% mark of a video, and the drop-off since the previous mark."""
    count_exprs = ", ".join(
        f"count_if(percent_viewed >= {mark / 100}D)"
        for mark in range(0, 101, CURVE_STEP)
    )
    return (
        plays.where(VALID_DEPTH_FILTER)
        .groupBy("media_id")
        .agg(expr(f"array({count_exprs}) AS curve"))
        .join(get_latest_videos(metadata), "media_id", "left")
        .selectExpr(
            "media_id", "curve", "duration_secs", "posexplode(curve) AS (step, reached)"
        )
        .selectExpr(
            "media_id",
            f"step * {CURVE_STEP} AS mark",
            "reached",
            "reached / curve[0] AS retention",
            "curve[greatest(step - 1, 0)] - reached AS dropped",
            f"step * {CURVE_STEP} / 100 * duration_secs AS position_secs",
        )
    )


def compute_depth_percentiles(plays: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of percent viewed for each video.

    Spark's `percentile` collects a group's values in one task's memory. Instead, count the plays below
    and above each distinct value, which reduces every percentile to a simple aggregation.
    """
    value_counts = materialize(
        plays.where(VALID_DEPTH_FILTER).groupBy("media_id", "percent_viewed").count()
    )
    return (
        OrderedRows.by(value_counts, ["media_id"], ["percent_viewed"])
        .with_preceding("below", F.sum, col("count"))
        .backwards()
        .with_preceding("above", F.sum, col("count"))
        .rows()
        .fillna({"below": 0, "above": 0})
        .withColumn("plays", expr("below + count + above"))
        .groupBy("media_id", "plays")
        .agg(
            expr("sum(percent_viewed * count) / plays AS mean_percent"),
            expr("sum(IF(percent_viewed = 0, count, 0)) / plays AS zero_share"),
            *[
                _percentile(quantile).alias(name)
                for name, quantile in PERCENTILES.items()
            ],
        )
    )


def _percentile(quantile: float) -> Column:
    position = f"{quantile}D * (plays - 1)"
    lower = expr(f"max(IF(below <= floor({position}), percent_viewed, NULL))")
    upper = expr(f"max(IF(below <= ceil({position}), percent_viewed, NULL))")
    return lower + (upper - lower) * expr(f"{position} - floor({position})")
