"""Gold tables and the channel summary, updated incrementally from streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.functions.times import parse_timestamp
from reelmart.gold.daily_refresh import IncrementalDailyFact
from reelmart.operators.keyed import latest_per_key, most_frequent
from reelmart.plans import star
from reelmart.plans.channels import channel_days, summarise_channels
from reelmart.plans.staging import get_latest_stats
from reelmart.sources.tables import PLAYS, STATS
from reelmart.storage.commits import (
    CommittedTable,
    UpsertTable,
    collect_distinct_dates,
    is_one_of_dates,
)
from reelmart.storage.folders import cached
from reelmart.streaming.table import StreamingTable


class EventFact(StreamingTable):
    """The event fact table, to which each batch of plays is appended. `videos` supplies the durations."""

    def __init__(self, spark: SparkSession, videos: DataFrame, root: str | None = None):
        super().__init__(spark, root)
        self.videos = videos
        self.table = CommittedTable(
            spark,
            f"{self.root}/{star.EVENT_FACT.name}",
            star.EVENT_FACT.schema,
            by_date=True,
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.append(batch, star.build_event_fact(batch_df, self.videos))

    def read(self) -> DataFrame:
        return self.table.read()


class DailyEngagement(StreamingTable):
    """The daily fact table, built from the stats and plays streams. New rows on either refresh their date."""

    inputs = (
        STATS,
        PLAYS.only("media_id", "visitor_key", "received_at", "percent_viewed"),
    )

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.daily = IncrementalDailyFact(spark, self.root)

    def prepare(self, stats: DataFrame, plays: DataFrame) -> DataFrame:
        """Union the two streams to avoid a stream-stream join, whose state could never be evicted."""
        stats = stats.selectExpr("struct(*) AS stats")
        plays = plays.selectExpr("struct(*) AS play")
        return stats.unionByName(plays, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        stats, plays = (
            batch_df.where(f"{source} IS NOT NULL").select(f"{source}.*")
            for source in ("stats", "play")
        )
        self.daily.apply(batch, stats, plays)

    def read(self) -> DataFrame:
        return self.daily.read()


class ChannelSummary(StreamingTable):
    """The channel summary, built from the stats stream. `videos` supplies the channels.

    Each batch replaces the stats of re-fetched files, recomputes the affected dates, and aggregates
    the small table of totals per channel and date. This retracts a date's previous values without
    the floating-point drift that subtracting them would cause.
    """

    inputs = (STATS,)

    def __init__(self, spark: SparkSession, videos: DataFrame, root: str | None = None):
        super().__init__(spark, root)
        self.videos = videos
        self.stats = CommittedTable(
            spark,
            f"{self.root}/stats",
            "file_path string, media_id string, date date, load_count bigint, play_count bigint,"
            " hours_watched double, fetched_at timestamp",
            by_date=True,
        )
        self.days = CommittedTable(
            spark,
            f"{self.root}/channel_days",
            "channel string, date date, plays bigint, loads bigint, hours double, rate_units double,"
            " rates bigint",
        )
        self.summary = CommittedTable(
            spark,
            f"{self.root}/channel_summary",
            "channel string, active_days bigint, total_plays bigint, total_loads bigint,"
            " avg_play_rate double, total_watch_hrs double",
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        new_stats = get_latest_stats(batch_df)
        affected_dates = collect_distinct_dates(
            new_stats, self.stats.read().join(new_stats, "file_path", "semi")
        )
        latest_stats = latest_per_key(
            self.stats.read(affected_dates).unionByName(new_stats),
            ["file_path"],
            ["fetched_at"],
        )
        with cached(latest_stats) as stats:
            unchanged_totals = self.days.read().where(~is_one_of_dates(affected_dates))
            self.days.replace(
                batch, unchanged_totals.unionByName(channel_days(stats, self.videos))
            )
            self.summary.replace(batch, summarise_channels(self.days.read()))
            # Commit the stats last so that a replayed batch computes the same affected dates.
            self.stats.replace(batch, stats, affected_dates)

    def read(self) -> DataFrame:
        return self.summary.read()


class FirstSeenVisitors(StreamingTable):
    """Each visitor's first play, updated when an earlier play arrives late."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.table = UpsertTable(
            spark,
            f"{self.root}/visitors",
            "visitor_id string, first_play struct<first_seen_at: timestamp, fetched_at: timestamp,"
            " event_key: string, first_media_id: string, first_url: string, country: string,"
            " is_mobile: boolean>, last_seen_at timestamp",
            lambda df: df.groupBy("visitor_id").agg(
                F.min("first_play").alias("first_play"),
                F.max("last_seen_at").alias("last_seen_at"),
            ),
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        parsed_plays = plays.withColumn("played_at", parse_timestamp("received_at"))
        return parsed_plays.dropna(subset=["visitor_key", "played_at"]).selectExpr(
            "visitor_key AS visitor_id",
            "struct(played_at AS first_seen_at, fetched_at, event_key, media_id AS first_media_id,"
            " embed_url AS first_url, country, user_agent_details.mobile AS is_mobile) AS first_play",
            "played_at AS last_seen_at",
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.upsert(batch, batch_df)

    def read(self) -> DataFrame:
        visitors = self.table.read().select(
            "visitor_id", "first_play.*", "last_seen_at"
        )
        return visitors.drop("fetched_at", "event_key")


class TopEmbedUrls(StreamingTable):
    """Each video's most frequent embed URL, based on running counts that each batch increments."""

    inputs = (PLAYS.only("media_id", "embed_url"),)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.counts = UpsertTable(
            spark,
            f"{self.root}/url_counts",
            "media_id string, embed_url string, plays bigint",
            lambda df: df.groupBy("media_id", "embed_url").agg(
                F.sum("plays").alias("plays")
            ),
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.where("media_id IS NOT NULL").selectExpr(
            "media_id", "embed_url", "1L AS plays"
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.counts.upsert(batch, batch_df)

    def read(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("media_id")
            .agg(
                most_frequent("embed_url", "plays").alias("embed_url"),
                F.max("plays").alias("url_plays"),
                F.sum("plays").alias("total_plays"),
                count("*").alias("distinct_urls"),
            )
        )
