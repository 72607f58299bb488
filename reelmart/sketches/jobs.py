"""Jobs that compute approximate metrics from the history tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.sketches import reach
from reelmart.sketches.heavy_urls import find_heavy_hitter_urls
from reelmart.sketches.quantiles import estimate_watch_time_quantiles
from reelmart.sketches.similar_audiences import similar_audiences
from reelmart.sources.tables import Tables
from reelmart.storage.folders import table_folder
from reelmart.storage.parquet import write_table


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per video and day."""
    return reach.estimate_daily_visitors(Tables(spark, data_dir).plays)


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one visitor sketch per channel and day, then merge them to estimate reach over longer periods."""
    tables = Tables(spark, data_dir)
    sketches = reach.build_channel_day_sketches(tables.plays, tables.metadata)
    return reach.roll_up_reach(
        write_table(sketches, table_folder(spark, out_dir, "reach_sketches"))
    )


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of seconds watched per channel and country."""
    tables = Tables(spark, data_dir)
    return estimate_watch_time_quantiles(tables.plays, tables.metadata)


def approx_heavy_embed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the embed URLs that account for at least 0.2% of all plays."""
    return find_heavy_hitter_urls(Tables(spark, data_dir).plays)


def approx_similar_audiences(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """Find video pairs whose audiences have a Jaccard similarity of at least `threshold`."""
    return similar_audiences(Tables(spark, data_dir).plays, threshold)
