"""The star schema: media and visitor dimensions, an event fact table and a daily per-video fact table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, struct

from reelmart.functions.engagement import SECONDS_PER_HOUR, play_rate
from reelmart.functions.times import parse_timestamp, parse_local_date
from reelmart.operators.keyed import latest_per_key, most_frequent
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import get_latest_stats, get_latest_videos, get_valid_plays
from reelmart.sources.tables import Tables

# Maps each visitor dimension column to its source field in a play record.
VISITOR_ATTRIBUTES = {
    "ip_address": "ip",
    "country": "country",
    "region": "region",
    "city": "city",
    "browser": "user_agent_details.browser",
    "platform": "user_agent_details.platform",
    "is_mobile": "user_agent_details.mobile",
}
OBSERVATION_ORDER = ("seen_at", "fetched_at", "event_key")


class Feed(NamedTuple):
    """Inputs to the star schema: latest videos, latest stats and all plays.

    `scope` lists the tenant key columns shared by all three. Keys and joins are scoped to a
    tenant, so one job can build the tables for any number of tenants.
    """

    videos: DataFrame
    stats: DataFrame
    plays: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(cls, tables: Tables) -> "Feed":
        return cls(
            get_latest_videos(tables.metadata),
            get_latest_stats(tables.stats),
            tables.plays,
        )


def build_media_dimension(
    videos: DataFrame, plays: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per video that has metadata, including its most played embed URL."""
    return with_top_page(
        videos,
        plays.groupBy(*tenant_keys, "media_id", "embed_url").count(),
        tenant_keys,
    )


def with_top_page(
    videos: DataFrame, page_counts: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the media dimension from a precomputed play `count` per video and `embed_url`."""
    join_keys = [*tenant_keys, "media_id"]
    top_pages = page_counts.groupBy(*join_keys).agg(
        most_frequent("embed_url", "count").alias("embed_url")
    )
    created_at = parse_timestamp("created").alias("created_at")
    return videos.join(top_pages, join_keys, "left").select(
        *join_keys, "title", "duration_secs", created_at, "channel", "embed_url"
    )


def get_visitor_observations(
    plays: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each play's visitor attributes as a `sighting` struct that sorts chronologically."""
    attributes = [col(field).alias(name) for name, field in VISITOR_ATTRIBUTES.items()]
    observation = struct(
        parse_timestamp("received_at").alias("seen_at"),
        "fetched_at",
        "event_key",
        *attributes
    )
    return plays.select(
        *tenant_keys,
        col("visitor_key").alias("visitor_id"),
        observation.alias("sighting")
    )


def build_visitor_dimension(
    plays: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per visitor ID, including null, with the location and device of the latest play."""
    observations = get_visitor_observations(plays, tenant_keys).select(
        *tenant_keys, "visitor_id", "sighting.*"
    )
    latest_df = latest_per_key(
        observations,
        [*tenant_keys, "visitor_id"],
        [*OBSERVATION_ORDER, *VISITOR_ATTRIBUTES],
    )
    return latest_df.drop(*OBSERVATION_ORDER)


def event_columns() -> list[Column | str]:
    """Return the event fact columns derived from the play record alone."""
    return [
        "media_id",
        "event_key",
        col("visitor_key").alias("visitor_id"),
        parse_timestamp("received_at").alias("received_at"),
        parse_local_date("received_at").alias("date"),
        col("percent_viewed").alias("watched_percent_visitor"),
        col("embed_url").alias("url"),
    ]


def with_watch_hours(
    events: DataFrame, videos: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Add each event's watch time in hours; null if the video duration is unknown."""
    join_keys = [*tenant_keys, "media_id"]
    watch_hours = (
        col("watched_percent_visitor") * col("duration_secs") / SECONDS_PER_HOUR
    )
    return (
        lookup(events, videos.select(*join_keys, "duration_secs"), join_keys)
        .withColumn("total_watch_time_hrs_visitor", F.round(watch_hours, 6))
        .drop("duration_secs")
    )


def build_event_fact(
    plays: DataFrame, videos: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one typed row per delivered play, without filtering or deduplication."""
    return with_watch_hours(
        plays.select(*tenant_keys, *event_columns()), videos, tenant_keys
    )


def daily_columns() -> list[Column | str]:
    """Return the daily fact columns, derived from a stats row and its two play aggregates."""
    return [
        "media_id",
        "date",
        col("load_count").alias("load_count_daily"),
        col("play_count").alias("play_count_daily"),
        "visitor_count_daily",
        play_rate("play_count", "load_count").alias("play_rate"),
        col("hours_watched").alias("total_watch_time_hrs_daily"),
        "avg_watched_percent_daily",
    ]


def build_daily_fact(
    stats: DataFrame, plays: DataFrame, tenant_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stats record, with that day's distinct visitor count and average percent viewed.

    Days without loads are kept for trend analysis. Days with plays but no stats are excluded.
    """
    join_keys = [*tenant_keys, "media_id", "date"]
    play_metrics = (
        get_valid_plays(plays, "media_id")
        .groupBy(*join_keys)
        .agg(
            count_distinct("visitor_key").alias("visitor_count_daily"),
            avg("percent_viewed").alias("avg_watched_percent_daily"),
        )
    )
    return stats.join(play_metrics, join_keys, "left").select(
        *tenant_keys, *daily_columns()
    )


class StarTable(NamedTuple):
    """A star schema table definition. `identity` is its business key; `measure` is summed for its control total."""

    name: str
    schema: str
    plan: Callable[[Feed], DataFrame]
    identity: tuple[str, ...]
    by_date: bool = False
    measure: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]


DIM_MEDIA = StarTable(
    "dim_media",
    "media_id string, title string, duration_secs double, created_at timestamp, channel string,"
    " embed_url string",
    lambda feed: build_media_dimension(feed.videos, feed.plays, feed.scope),
    identity=("media_id",),
    measure="duration_secs",
)
DIM_VISITOR = StarTable(
    "dim_visitor",
    "visitor_id string, ip_address string, country string, region string, city string,"
    " browser string, platform string, is_mobile boolean",
    lambda feed: build_visitor_dimension(feed.plays, feed.scope),
    identity=("visitor_id",),
)
EVENT_FACT = StarTable(
    "fact_visitor_events",
    "media_id string, event_key string, visitor_id string, received_at timestamp, date date,"
    " watched_percent_visitor double, url string, total_watch_time_hrs_visitor double",
    lambda feed: build_event_fact(feed.plays, feed.videos, feed.scope),
    identity=("event_key",),
    by_date=True,
    measure="total_watch_time_hrs_visitor",
)
DAILY_FACT = StarTable(
    "fact_media_engagement_daily",
    "media_id string, date date, load_count_daily bigint, play_count_daily bigint,"
    " visitor_count_daily bigint, play_rate double, total_watch_time_hrs_daily double,"
    " avg_watched_percent_daily double",
    lambda feed: build_daily_fact(feed.stats, feed.plays, feed.scope),
    identity=("media_id", "date"),
    by_date=True,
    measure="total_watch_time_hrs_daily",
)
STAR_TABLES = (DIM_MEDIA, DIM_VISITOR, EVENT_FACT, DAILY_FACT)
