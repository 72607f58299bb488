"""Jobs that build, update and serve the star schema.

They write to `gold_dir`, which defaults to a new directory on shared storage. Jobs with a `cutoff`
run an initial load of the rows fetched before that date, if needed, and then apply the remaining rows.
"""

import logging
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart import defaults
from reelmart.gold.changes import diff_gold_tables
from reelmart.gold.current import CurrentGoldTables
from reelmart.gold.daily_refresh import IncrementalDailyFact
from reelmart.gold.daily_run import AccountGold
from reelmart.gold.decode import zone_feed
from reelmart.gold.expiry import ERASED_TABLES, VisitorExpiry
from reelmart.gold.history import build_media_history
from reelmart.gold.merges import MergedEventFact, UpsertedVisitorDimension
from reelmart.gold.publishing import GoldVersions, IsolatedBuild
from reelmart.gold.serving import ServingDatabase, preview_tables
from reelmart.gold.store import (
    GoldStore,
    account_totals,
    control_totals,
    open_gold,
    stored_or_planned,
)
from reelmart.ingestion.run import ingest_tracked
from reelmart.plans.channels import channel_days, summarise_channels
from reelmart.plans.staging import get_latest_stats, get_latest_videos
from reelmart.plans.star import DAILY_FACT, DIM_MEDIA, DIM_VISITOR, EVENT_FACT, Feed
from reelmart.rawzone.layout import EVENTS, QUARANTINE
from reelmart.rawzone.plays import play_records
from reelmart.rawzone.zone import RawZone, open_zone
from reelmart.sources.tables import Tables
from reelmart.storage.folders import new_folder, materialize, table_folder
from reelmart.storage.parquet import write_table

logger = logging.getLogger(__name__)


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ad channels by active days, plays, loads, mean play rate and hours watched."""
    tables = Tables(spark, data_dir)
    return summarise_channels(
        channel_days(get_latest_stats(tables.stats), get_latest_videos(tables.metadata))
    )


def dim_media(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the video dimension."""
    return GoldStore(spark, gold_dir).build(DIM_MEDIA, Feed.of(Tables(spark, data_dir)))


def dim_visitor(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the visitor dimension."""
    return GoldStore(spark, gold_dir).build(
        DIM_VISITOR, Feed.of(Tables(spark, data_dir))
    )


def fact_visitor_events(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the event fact table, with one row per play."""
    return GoldStore(spark, gold_dir).build(
        EVENT_FACT, Feed.of(Tables(spark, data_dir))
    )


def fact_media_engagement_daily(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the daily fact table, with one row per video and day."""
    return GoldStore(spark, gold_dir).build(
        DAILY_FACT, Feed.of(Tables(spark, data_dir))
    )


def dim_media_history(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each video's title, channel and duration."""
    history = build_media_history(Tables(spark, data_dir).metadata)
    return write_table(history, table_folder(spark, gold_dir, "dim_media_history"))


def gold_build(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Build all four tables from the raw JSON zone, and return their control totals by video."""
    gold = GoldStore(spark, gold_dir)
    feed = zone_feed(
        open_zone(Tables(spark, data_dir), raw_dir), gold.corrupt_files_dir
    )
    return control_totals(gold.build_all(feed), per_video=True)


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    gold_dir: str | None = None,
    run_day: date | None = None,
    api_url: str | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Run the full daily pipeline: ingest, update the star schema and summarise by account and channel.

    Accounts whose ingestion failed keep their existing gold data and are excluded from the summary. Only
    raw directories not yet reflected in gold are parsed. Without `api_url`, recorded API calls are replayed.
    """
    tables = Tables(spark, data_dir)
    gold = AccountGold(spark, gold_dir)
    return gold.summary(
        _run_day(
            tables, open_zone(tables, raw_dir), gold, run_day, api_url, lookback_days
        )
    )


def daily_run_incremental_gold(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    gold_dir: str | None = None,
    run_day: date = defaults.RUN_DAY,
    runs: int = 3,
    api_url: str | None = None,
    lookback_days: int | None = None,
) -> DataFrame:
    """Run the daily job for consecutive days from `run_day`, and return control totals by run and account.

    If the gold tables don't exist yet, they are first bootstrapped from the current raw zone.
    """
    tables = Tables(spark, data_dir)
    gold = AccountGold(spark, gold_dir)
    zone = open_zone(tables, raw_dir)
    if not gold.exists():
        gold.update(zone, tables.tracked)
    reports = []
    for day in (run_day + timedelta(days=offset) for offset in range(runs)):
        _run_day(tables, zone, gold, day, api_url, lookback_days)
        reports.append(account_totals(gold).select(lit(day).alias("run_day"), "*"))
    return reduce(DataFrame.union, reports)


def gold_build_missing(spark: SparkSession, data_dir: str, gold_dir: str) -> DataFrame:
    """Build each missing gold table independently, and return the status of every table."""
    statuses = IsolatedBuild(GoldStore(spark, gold_dir)).run_all(
        Feed.of(Tables(spark, data_dir))
    )
    rows = [(table.name, status) for table, status in statuses.items()]
    return spark.createDataFrame(rows, "table_name string, status string")


def gold_publish(
    spark: SparkSession, data_dir: str, gold_dir: str, version: int
) -> DataFrame:
    """Atomically publish all four tables as a new version, and return their control totals."""
    versions = GoldVersions(spark, gold_dir)
    versions.publish(version, Feed.of(Tables(spark, data_dir)))
    return control_totals(versions.open(version).read_all(), per_video=False)


def gold_version_changes(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    before: int = 1,
    after: int = 2,
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Count the rows that were added, removed and changed in each table between two published versions.

    Without `gold_dir`, rows fetched before `cutoff` are published as version 1, and all rows as version 2.
    """
    versions = GoldVersions(spark, gold_dir or new_folder(spark, "gold"))
    if not gold_dir:
        versions.publish(1, Feed.of(Tables(spark, data_dir, before=cutoff)))
        versions.publish(2, Feed.of(Tables(spark, data_dir)))
    return diff_gold_tables(versions.open(before), versions.open(after))


def fact_events_merge(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Merge newly fetched plays into the event fact table, keeping one row per play."""
    events = MergedEventFact(spark, table_folder(spark, gold_dir, "merged_events"))
    videos = get_latest_videos(Tables(spark, data_dir).metadata)
    if events.table.log.last() is None:
        events.merge(Tables(spark, data_dir, before=cutoff).plays, videos)
    events.merge(Tables(spark, data_dir, since=cutoff).plays, videos)
    return events.read()


def dim_visitor_upsert(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Upsert visitors into the dimension, using the attributes of their latest play."""
    visitors = UpsertedVisitorDimension(
        spark, table_folder(spark, gold_dir, "current_visitors")
    )
    if visitors.table.log.last() is None:
        visitors.upsert(Tables(spark, data_dir, before=cutoff).plays)
    visitors.upsert(Tables(spark, data_dir, since=cutoff).plays)
    return visitors.read()


def daily_fact_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    cutoff: date = defaults.LAST_WEEK_START,
) -> DataFrame:
    """Incrementally refresh the daily fact table, and return the changes since its initial load."""
    daily_fact = IncrementalDailyFact(
        spark, table_folder(spark, gold_dir, "incremental_daily")
    )
    initial = Tables(spark, data_dir, before=cutoff)
    incremental = Tables(spark, data_dir, since=cutoff)
    if daily_fact.log.last() is None:
        daily_fact.refresh(initial)
    daily_fact.refresh(initial, incremental)
    return daily_fact.read_changes(cutoff)


def reprocess_date_range(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    start: date = date(2026, 4, 11),
    end: date = date(2026, 4, 17),
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Rebuild a date range of the event fact table, and return its totals by video and day."""
    gold = GoldStore(spark, gold_dir)
    if not gold.has(EVENT_FACT):
        gold.build(EVENT_FACT, Feed.of(Tables(spark, data_dir, before=cutoff)))
    gold.reprocess_events(Feed.of(Tables(spark, data_dir)), start, end)
    return gold.event_totals()


def serving_views(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and verify a SQL view over each table, building the tables first if any are missing."""
    gold = open_gold(spark, gold_dir)
    if isinstance(gold, GoldStore) and gold.missing():
        gold.build_all(Feed.of(Tables(spark, data_dir)))
    serving = ServingDatabase(spark, database)
    serving.create_views(gold)
    for row in serving.channel_summary().collect():
        logger.info("served: %s", row.asDict())
    return serving.describe_views()


def serving_view_freshness(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUTOFF
) -> DataFrame:
    """Rebuild the daily fact table, and return its view's totals before and after the rebuild."""
    gold = GoldStore(spark)
    serving = ServingDatabase(spark)
    gold.build(DAILY_FACT, Feed.of(Tables(spark, data_dir, before=cutoff)))
    serving.create_views(gold, [DAILY_FACT])
    totals_before = materialize(serving.daily_totals()).selectExpr(
        "'before' AS phase", "*"
    )
    gold.build(DAILY_FACT, Feed.of(Tables(spark, data_dir)))
    return totals_before.union(serving.daily_totals().selectExpr("'after'", "*"))


def serving_current_tables(
    spark: SparkSession,
    data_dir: str,
    gold_dir: str | None = None,
    database: str | None = None,
    cutoff: date = defaults.CUTOFF,
    second_cutoff: date = defaults.LAST_WEEK_START,
) -> DataFrame:
    """Update the four tables in three batches and report by channel after each, creating the views only once."""
    gold = CurrentGoldTables(spark, gold_dir)
    serving = ServingDatabase(spark, database)
    reports = []
    for batch_id, (since, before) in enumerate(
        pairwise([None, cutoff, second_cutoff, None]), start=1
    ):
        gold.apply(batch_id, Tables(spark, data_dir, before=before, since=since))
        if not reports:
            serving.create_views(gold)
        reports.append(
            materialize(serving.channel_report()).select(
                lit(batch_id).alias("batch"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def visitor_data_expiry(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    gold_dir: str | None = None,
    seen_since: date = date(2026, 4, 1),
) -> DataFrame:
    """Erase the PII of visitors with no plays since `seen_since`, and return the remaining counts per store.

    First lands the play history if the raw zone has no plays, and builds any missing gold tables.
    """
    tables = Tables(spark, data_dir)
    zone = RawZone(spark, raw_dir)
    gold = GoldStore(spark, gold_dir)
    if AccountGold(spark, gold.root).exists():
        raise ValueError(
            f"{gold.root} keeps replaced batches; erase the raw zone and let the daily job fill a new folder"
        )
    expiry = VisitorExpiry(zone, gold)
    expiry.recover()
    if not zone.has(EVENTS) and not zone.has(QUARANTINE):
        zone.land(play_records(tables.plays))
    for table in gold.missing(ERASED_TABLES):
        gold.build(table, Feed.of(tables))
    expiry.erase(seen_since)
    return expiry.census()


def gold_previews(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None, size: int = 10
) -> DataFrame:
    """Preview up to `size` rows of each table, either read from `gold_dir` or computed from the source data."""
    tables = stored_or_planned(Tables(spark, data_dir), gold_dir)
    return preview_tables({table.name: df for table, df in tables.items()}, size)


def _run_day(
    tables: Tables,
    zone: RawZone,
    gold: AccountGold,
    day: date | None,
    api_url: str | None,
    lookback_days: int | None,
) -> DataFrame:
    """Ingest one day, update the gold tables and return the accounts whose ingestion failed."""
    report = ingest_tracked(tables, zone, day, api_url, lookback_days)
    failed_accounts = report.where("status = 'failed'").select("account_id")
    gold.update(zone, tables.tracked, spared=failed_accounts)
    return failed_accounts
