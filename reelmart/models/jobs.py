"""Model jobs. Jobs that take a `cutoff` train only on data before that date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart import defaults
from reelmart.models.completion import score_completions
from reelmart.models.forecast import forecast_plays
from reelmart.models.invalid_traffic import score_traffic
from reelmart.models.recommender import recommend
from reelmart.models.returns import score_returns
from reelmart.models.segments import segment_visitors
from reelmart.sources.tables import Tables


def play_completion_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Train a play completion model and score the plays on or after `cutoff`."""
    tables = Tables(spark, data_dir)
    return score_completions(tables.plays, tables.metadata, cutoff)


def visitor_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Predict which known visitors will play again within two weeks, for retargeting."""
    return score_returns(Tables(spark, data_dir).plays, cutoff)


def daily_plays_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.LAST_WEEK_START
) -> DataFrame:
    """Forecast each video's plays for the seven days from `cutoff`."""
    return forecast_plays(Tables(spark, data_dir).stats, cutoff)


def video_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF, size: int = 5
) -> DataFrame:
    """Recommend unseen videos to each visitor."""
    return recommend(Tables(spark, data_dir).plays, cutoff, size)


def visitor_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster visitors by viewing frequency, percent viewed and device type."""
    return segment_visitors(Tables(spark, data_dir).plays, segments)


def invalid_traffic_scores(
    spark: SparkSession, data_dir: str, flag_from: float = 10.0
) -> DataFrame:
    """Score visitors and IP addresses for automated or fraudulent ad traffic."""
    return score_traffic(Tables(spark, data_dir).plays, flag_from)
