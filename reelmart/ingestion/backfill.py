"""Backfill date ranges with missing stats, without updating any watermarks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, when

from reelmart.functions.paths import day_folder
from reelmart.ingestion.api import Api
from reelmart.ingestion.landing import complete_records, endpoint_dataset, land_records
from reelmart.ingestion.paging import needed_requests, needed_tries
from reelmart.rawzone.layout import EVENTS, STATS
from reelmart.rawzone.records import typed_records
from reelmart.rawzone.zone import RawZone
from reelmart.schemas import STATS_RECORD
from reelmart.storage.folders import materialize

logger = logging.getLogger(__name__)

GAP_KEYS = ["media_id", "start_date", "end_date"]


def backfill(zone: RawZone, api: Api, gaps: DataFrame) -> DataFrame:
    """Land the stats and events of each gap (`media_id`, `gap_start`, `gap_end`), and return its status and counts.

    Records dated outside their gap are quarantined, since they would overwrite a fully fetched day.
    Each endpoint and gap is landed independently, so one failure doesn't block the others.
    """
    date_ranges = materialize(
        gaps.select("media_id", "gap_start", "gap_end").toDF(*GAP_KEYS)
    )
    fetches = date_ranges.withColumn("endpoint", explode(lit(["stats", "events"])))
    calls = api.call(fetches)
    requests = needed_requests(calls, fetches)
    date_in_gap = expr("IF(date BETWEEN start_date AND end_date, date, NULL)")
    records = materialize(
        complete_records(needed_tries(calls, requests)).withColumn("date", date_in_gap)
    )
    land_records(zone, records)

    failed_gaps = (
        requests.where("ending != 'complete'")
        .selectExpr(*GAP_KEYS, "true AS failed")
        .distinct()
    )
    if not failed_gaps.isEmpty():
        logger.error("some gaps could not be fetched")
    status = """
        CASE WHEN failed THEN 'failed' WHEN days_filled > datediff(end_date, start_date) THEN 'filled'
             ELSE 'incomplete' END AS status
    """
    totals = _count_landed_records(zone, records)
    report = (
        date_ranges.join(failed_gaps, GAP_KEYS, "left")
        .join(totals, GAP_KEYS, "left")
        .fillna(0)
    )
    metric_cols = totals.drop(*GAP_KEYS).columns
    return materialize(
        report.selectExpr(
            "media_id",
            "start_date AS gap_start",
            "end_date AS gap_end",
            status,
            *metric_cols
        )
    )


def _count_landed_records(zone: RawZone, records: DataFrame) -> DataFrame:
    folders = (
        records.select(day_folder(endpoint_dataset()).alias("folder"), *GAP_KEYS)
        .dropna()
        .distinct()
    )
    is_stats = col("dataset") == STATS
    return (
        typed_records(zone.documents_in(folders), STATS_RECORD, "dataset", *GAP_KEYS)
        .groupBy(*GAP_KEYS)
        .agg(
            count_if(is_stats).alias("days_filled"),
            F.sum(when(is_stats, col("load_count"))).alias("loads"),
            F.sum(when(is_stats, col("play_count"))).alias("plays"),
            count_if(col("dataset") == EVENTS).alias("events_landed"),
        )
    )
