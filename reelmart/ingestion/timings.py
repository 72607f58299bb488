"""Timing metrics for ingestion runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from reelmart.ingestion.paging import REQUEST
from reelmart.operators.lookup import lookup

RUN_KEYS = ["account_id", "start_date", "run_day"]


def compute_run_timings(calls: DataFrame, tracked_videos: DataFrame) -> DataFrame:
    """Compute timings per run and video, plus a total row per run with a null `media_id`.

    A run is one account's fetch of one date range, so a manual fetch of a different range is reported
    separately. `elapsed_secs` spans from the start of the first request to the end of the last, and
    `request_secs` sums the durations of all attempts. `retry_secs` is the time lost to failed attempts
    and backoff, measured from the start of each request's first attempt to the start of its last.
    """
    start_micros = unix_micros("requested_at")
    duration_micros = coalesce("elapsed_ms", lit(0)).cast("bigint") * 1000
    requests = (
        calls.select(*REQUEST, "attempt", "requested_at", "elapsed_ms")
        .distinct()
        .groupBy(*REQUEST)
        .agg(
            F.min(start_micros).alias("began"),
            F.max(start_micros + duration_micros).alias("ended"),
            F.sum(duration_micros).alias("took"),
            (F.max(start_micros) - F.min(start_micros)).alias("lost"),
            count("*").alias("calls"),
            count_if(col("attempt") > 1).alias("retries"),
        )
    )
    return (
        lookup(
            requests.withColumnRenamed("end_date", "run_day"),
            tracked_videos,
            ["media_id"],
        )
        .groupingSets([[*RUN_KEYS, "media_id"], RUN_KEYS], *RUN_KEYS, "media_id")
        .agg(
            timestamp_micros(F.min("began")).alias("started_at"),
            ((F.max("ended") - F.min("began")) / 1e6).alias("elapsed_secs"),
            (F.sum("took") / 1e6).alias("request_secs"),
            (F.sum("lost") / 1e6).alias("retry_secs"),
            F.sum("calls").alias("calls"),
            F.sum("retries").alias("retries"),
        )
    )
