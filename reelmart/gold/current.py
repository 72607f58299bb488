"""The four gold tables, updated incrementally from batches of newly fetched rows and served as SQL views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.gold.daily_refresh import IncrementalDailyFact
from reelmart.gold.merges import MergedEventFact, UpsertedVisitorDimension
from reelmart.operators.keyed import latest_per_key
from reelmart.plans import star
from reelmart.plans.staging import get_latest_videos
from reelmart.plans.star import (
    DAILY_FACT,
    DIM_MEDIA,
    DIM_VISITOR,
    EVENT_FACT,
    StarTable,
)
from reelmart.schemas import MEDIA_METADATA
from reelmart.session import run_concurrently
from reelmart.sources.tables import Tables
from reelmart.storage.commits import (
    TableChange,
    CommitLog,
    CommittedTable,
    UpsertTable,
    commit,
)
from reelmart.storage.folders import new_folder


class CurrentMediaDimension:
    """Media dimension built from each video's latest metadata and stored play counts per embed page."""

    def __init__(self, spark: SparkSession, root: str):
        log = CommitLog(spark, f"{root}/_commits")
        self.metadata = CommittedTable(
            spark, f"{root}/metadata", MEDIA_METADATA.toDDL(), log=log
        )
        self.pages = UpsertTable(
            spark,
            f"{root}/pages",
            "media_id string, embed_url string, count bigint",
            lambda df: df.groupBy("media_id", "embed_url").agg(
                F.sum("count").alias("count")
            ),
            log=log,
        )
        self.table = CommittedTable(
            spark, f"{root}/{DIM_MEDIA.name}", DIM_MEDIA.schema, log=log
        )

    def apply(self, batch_id: int, metadata: DataFrame, plays: DataFrame) -> None:
        latest = latest_per_key(
            self.metadata.read().unionByName(metadata), ["hashed_id"], ["fetched_at"]
        )
        play_counts = plays.groupBy("media_id", "embed_url").count()
        dimension = star.with_top_page(
            get_latest_videos(latest),
            self.pages.fold(self.pages.unfolded().union(play_counts)),
        )
        commit(
            batch_id,
            TableChange(self.metadata, latest, None),
            TableChange(self.pages, play_counts),
            TableChange(self.table, dimension, None),
        )


class CurrentGoldTables:
    """Incrementally maintained gold tables under `root`, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "gold")
        self.media = CurrentMediaDimension(spark, f"{self.root}/current/media")
        self.visitors = UpsertedVisitorDimension(spark, f"{self.root}/current/visitors")
        self.events = MergedEventFact(spark, f"{self.root}/current/events")
        self.daily = IncrementalDailyFact(spark, f"{self.root}/current/daily")

    def apply(self, batch_id: int, inputs: Tables) -> None:
        """Apply a batch to all tables, skipping those that have already committed it."""
        self.media.apply(batch_id, inputs.metadata, inputs.plays)
        updates = [
            lambda: self.visitors.upsert(inputs.plays, batch_id),
            lambda: self.events.merge(inputs.plays, self.media.table.read(), batch_id),
            lambda: self.daily.apply(batch_id, inputs.stats, inputs.plays),
        ]
        run_concurrently(self.spark, lambda update: update(), updates)

    def sql(self, table: StarTable) -> str:
        """Return a SQL query that always selects the table's current rows."""
        backing_tables = {
            DIM_MEDIA: self.media.table,
            DIM_VISITOR: self.visitors,
            EVENT_FACT: self.events.table,
            DAILY_FACT: self.daily,
        }
        return backing_tables[table].sql()
