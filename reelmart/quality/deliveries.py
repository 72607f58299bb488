"""Feed delivery checks: duplicate plays, late-arriving plays and restated stats."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    min_by,
)

from reelmart.functions.times import to_utc_date, parse_local_date
from reelmart.operators.ordered import OrderedRows


def count_duplicate_events(plays: DataFrame) -> DataFrame:
    """Count distinct events, exact duplicates and redeliveries per video."""
    event_counts = plays.groupBy("media_id", "event_key").agg(
        count("*").alias("copies"),
        count_distinct("fetched_at").alias("deliveries"),
        expr(
            "NOT min_by(percent_viewed, fetched_at) <=> max_by(percent_viewed, fetched_at) AS revised"
        ),
    )
    return event_counts.groupBy("media_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_events"),
        expr("sum(copies - deliveries) AS exact_copies"),
        expr("sum(deliveries - 1) AS redeliveries"),
        count_if("revised").alias("revised_events"),
        expr("sum(copies) / count(*) AS inflation"),
    )


def compute_arrival_lag(plays: DataFrame) -> DataFrame:
    """Compute the distribution of first-arrival lag, in days, for each event date."""
    first_arrivals = plays.groupBy("event_key").agg(
        min_by(parse_local_date("received_at"), "fetched_at").alias("date"),
        F.min("fetched_at").alias("fetched_at"),
    )
    lag_days = greatest(datediff(to_utc_date("fetched_at"), "date"), lit(0))
    date_window = Window.partitionBy("date")
    cumulative_share = F.sum("events").over(date_window.orderBy("lag_days")) / F.sum(
        "events"
    ).over(date_window)
    return (
        first_arrivals.where("date IS NOT NULL")
        .groupBy("date", lag_days.alias("lag_days"))
        .agg(count("*").alias("events"))
        .withColumn("cumulative_share", cumulative_share)
    )


def find_restatements(stats: DataFrame) -> DataFrame:
    """Return fetches whose metrics differ from the previous fetch of the same stats file, with the deltas."""
    metric_cols = ["load_count", "play_count", "hours_watched"]
    fetches = stats.select("file_path", "fetched_at", *metric_cols).distinct()
    unchanged_sql = " AND ".join(f"{name} <=> previous.{name}" for name in metric_cols)
    return (
        OrderedRows.by(fetches, ["file_path"], ["fetched_at"], source=stats)
        .with_previous(*metric_cols)
        .rows()
        .where(f"previous IS NOT NULL AND NOT ({unchanged_sql})")
        .selectExpr(
            "file_path",
            "fetched_at",
            "previous.fetched_at AS previous_fetched_at",
            "load_count - previous.load_count AS load_change",
            "play_count - previous.play_count AS play_change",
            "hours_watched - previous.hours_watched AS hours_change",
        )
    )
