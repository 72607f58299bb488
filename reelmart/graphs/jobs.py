"""Graph jobs. Each reads the play history in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.graphs.co_viewing import co_viewed
from reelmart.graphs.costs import compute_channel_costs
from reelmart.graphs.households import compute_channel_reach, assign_households
from reelmart.graphs.paths import (
    compute_completion_probabilities,
    compute_journey_pagerank,
)
from reelmart.sources.tables import Tables


def co_viewed_videos(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """List each video's top co-viewed videos by number of shared visitors."""
    return co_viewed(Tables(spark, data_dir).plays, size)


def visitor_households(
    spark: SparkSession, data_dir: str, gateway_size: int = 20
) -> DataFrame:
    """Group visitors who share IP addresses into households, for measuring household reach."""
    return assign_households(Tables(spark, data_dir).plays, gateway_size)


def household_reach(
    spark: SparkSession, data_dir: str, gateway_size: int = 20
) -> DataFrame:
    """Compute each channel's reach and frequency by household instead of by browser."""
    tables = Tables(spark, data_dir)
    return compute_channel_reach(
        tables.plays, tables.metadata, assign_households(tables.plays, gateway_size)
    )


def channel_cost_per_completion(
    spark: SparkSession, data_dir: str, gateway_size: int = 20
) -> DataFrame:
    """Compare the ad channels by spend per play, per completion and per household reached."""
    tables = Tables(spark, data_dir)
    return compute_channel_costs(
        tables.ad_spend,
        tables.plays,
        tables.metadata,
        assign_households(tables.plays, gateway_size),
    )


def video_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score videos by PageRank over viewers' video-to-video transitions."""
    return compute_journey_pagerank(Tables(spark, data_dir).plays)


def completion_path_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each video by the probability that its viewer eventually completes a play."""
    return compute_completion_probabilities(Tables(spark, data_dir).plays)
