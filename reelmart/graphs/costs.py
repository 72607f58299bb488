"""Cost per play, completion and household for each ad channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from reelmart.functions.engagement import extract_channel, is_completed
from reelmart.plans.staging import get_latest_spend, get_latest_plays, with_channel

COST_COLUMNS_BY_METRIC = {
    "plays": "cost_per_play",
    "completions": "cost_per_completion",
    "households": "cost_per_household",
}


def compute_channel_costs(
    ad_spend: DataFrame, plays: DataFrame, metadata: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute each channel's spend, net of credits, per play, completion and household.

    Uses the most recently fetched version of each spend line and play.
    """
    spend_lines = get_latest_spend(ad_spend)
    spend = spend_lines.groupBy(extract_channel("channel").alias("channel")).agg(
        (F.sum("spend_cents") / 100).alias("spend")
    )

    latest_plays = get_latest_plays(
        plays,
        "media_id",
        col("visitor_key").alias("visitor_id"),
        is_completed().alias("completed"),
    )
    metrics = (
        with_channel(latest_plays, metadata)
        .groupBy("channel", "visitor_id")
        .agg(count("*").alias("plays"), count_if("completed").alias("completions"))
        .join(households, "visitor_id", "left")
        .groupBy("channel")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("completions").alias("completions"),
            count_distinct("household_id").alias("households"),
        )
    )
    costs = [
        try_divide("spend", metric).alias(cost_col)
        for metric, cost_col in COST_COLUMNS_BY_METRIC.items()
    ]
    return (
        spend.join(metrics, "channel", "full")
        .fillna(0, list(COST_COLUMNS_BY_METRIC))
        .select("*", *costs)
    )
