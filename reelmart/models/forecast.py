"""Daily play count forecasts per video."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
)

from reelmart.plans.staging import aggregate_stats
from reelmart.storage.folders import materialize

HALF_LIFE_DAYS = 5

# Offset of the Anscombe transform, which stabilises variance across small and large counts.
ROOT_OFFSET = 0.375


def forecast_plays(
    stats: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` using earlier data, and return forecasts with actuals.

    The forecast is a video's level times a day-of-week factor. Most videos have too few plays to
    estimate weekly seasonality, so the factors are shared. The level is an exponentially weighted
    mean, computed on a square-root scale so that one spike doesn't inflate it for a week.
    """
    daily_plays = materialize(
        aggregate_stats(stats).select("media_id", "date", "plays")
    )
    history = daily_plays.where(col("date") < start_date).withColumn(
        "plays", greatest("plays", lit(0))
    )
    seasonal_factor = _weekday_factor(history)

    # The lower bound prevents all weights of a long-inactive video from underflowing to zero.
    weight = greatest(
        F.pow(0.5, datediff(lit(start_date), "date") / HALF_LIFE_DAYS), lit(1e-100)
    )
    mean_sqrt = F.sum(
        weight * sqrt(col("plays") / seasonal_factor + ROOT_OFFSET)
    ) / F.sum(weight)
    levels = history.groupBy("media_id").agg(
        greatest(mean_sqrt * mean_sqrt - ROOT_OFFSET, lit(0.0)).alias("level")
    )

    forecast_dates = explode(
        sequence(lit(start_date), lit(start_date + timedelta(days=horizon_days - 1)))
    )
    return (
        levels.withColumn("date", forecast_dates)
        .join(
            daily_plays.where(col("date") >= start_date), ["media_id", "date"], "left"
        )
        .select(
            "media_id",
            "date",
            (col("level") * seasonal_factor).alias("forecast_plays"),
            col("plays").alias("actual_plays"),
        )
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return the seasonal factor for `date`: its weekday's mean plays relative to an average day."""
    weekday_means = dict(history.groupBy(F.weekday("date")).avg("plays").collect())
    overall_mean = sum(weekday_means.values()) / max(len(weekday_means), 1)
    factors = [
        (weekday_means.get(weekday, overall_mean) + 0.1) / (overall_mean + 0.1)
        for weekday in range(7)
    ]
    return get(lit(factors), F.weekday("date"))
