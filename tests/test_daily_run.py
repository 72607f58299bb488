"""Tests that daily incremental updates to the gold layer match a full rebuild from each account's folders."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from reelmart.functions.paths import decode_folder_media_id
from reelmart.gold import jobs
from reelmart.plans.star import DAILY_FACT, EVENT_FACT
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_daily_stats,
    make_raw_file_row,
    make_valid_fetches,
    tracked,
    make_watermark_rows,
)

METADATA_PATH = "metadata/media_id={}/date=2026-03-01/metadata.json"
STATS_PATH = "stats_by_date/media_id={}/date=2026-04-0{}/stats.json"
EVENTS_PATH = "events/media_id={}/date=2026-04-0{}/events.json"


def make_timestamp(day: int) -> str:
    return f"2026-04-0{day}T10:00:00Z"


def test_data_landed_by_failed_account_is_included_in_next_successful_run(
    large_spark, make_data
):
    next_day_fetches = make_valid_fetches("v1", "2026-05-09", end="2026-05-09")
    data_dir = make_data(
        tracked_media=tracked(v1=1),
        ingest_watermarks=make_watermark_rows({1: "2026-05-07"}),
        raw_files=[make_raw_file_row(STATS_PATH.format("v1", 1), make_daily_stats())],
        api_responses=make_valid_fetches("v1")[:2] + next_day_fetches,
    )
    totals = jobs.daily_run_incremental_gold(large_spark, data_dir, runs=2).where(
        col("table_name") == DAILY_FACT.name
    )
    assert_same_rows(
        totals.select("run_day", "row_count", "visitors"),
        [(date(2026, 5, 8), 1, None), (date(2026, 5, 9), 3, 1)],
    )
