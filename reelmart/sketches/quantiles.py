"""Approximate watch time quantiles, computed by merging per-partition summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, percentile_approx

from reelmart.plans.staging import with_video_metadata

QUANTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}


def estimate_watch_time_quantiles(
    plays: DataFrame, metadata: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles per channel and country. Each is an observed value within `rank_error` of the target rank."""
    watch_secs = col("percent_viewed") * col("duration_secs")
    estimates = percentile_approx(
        watch_secs, list(QUANTILES.values()), round(1 / rank_error)
    )
    quantile_columns = [
        get("estimates", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        with_video_metadata(plays, metadata, "channel", "duration_secs", how="inner")
        .where("percent_viewed BETWEEN 0 AND 1 AND duration_secs >= 0")
        .groupBy("channel", "country")
        .agg(count("*").alias("plays"), estimates.alias("estimates"))
        .select("channel", "country", "plays", *quantile_columns)
    )
