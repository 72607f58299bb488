"""Incremental upserts for the event fact table and the visitor dimension.

Both keep the most recently fetched version of a record, so merges are idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from reelmart.operators.bloom import RepeatedKeys, possibly_among
from reelmart.plans import star
from reelmart.storage.commits import (
    TableChange,
    CommittedTable,
    UpsertTable,
    commit,
    collect_distinct_dates,
)
from reelmart.storage.folders import materialize

# Aggregations that reduce stored rows to one per visitor, and the dimension columns selected from the result.
VISITOR_AGGREGATIONS = (
    "min(first_seen_at) AS first_seen_at",
    "max(sighting) AS sighting",
)
VISITOR_COLUMNS = (
    "visitor_id",
    *[f"sighting.{name}" for name in star.VISITOR_ATTRIBUTES],
    "first_seen_at",
    "sighting.seen_at AS last_seen_at",
)


class MergedEventFact:
    """Event fact table with one row per play. A redelivered play updates its row instead of duplicating it."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{star.EVENT_FACT.schema}, first_fetched_at timestamp, last_fetched_at timestamp"
        self.table = CommittedTable(spark, path, schema, by_date=True)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self, plays: DataFrame, videos: DataFrame, batch_id: int | None = None
    ) -> None:
        """Append new plays, and rewrite only the date partitions that contain a matching key.

        Most plays are delivered once, so only potential duplicates are shuffled by key.
        """
        batch_id = self.table.log.next_number() if batch_id is None else batch_id
        if self.table.log.has(batch_id):
            return
        fetched_at_cols = [
            col("fetched_at").alias(name)
            for name in ("first_fetched_at", "last_fetched_at")
        ]
        incoming = star.with_watch_hours(
            plays.select(*star.event_columns(), *fetched_at_cols), videos
        )
        if not self.table.live_folders():
            potential_duplicates, unique = RepeatedKeys(
                plays.select("event_key")
            ).split(incoming)
            self.table.append(
                batch_id,
                _merge_latest_events(self.read(), potential_duplicates).unionByName(
                    unique
                ),
            )
            return

        # A redelivery can change a play's date, so look for its key in every partition.
        # The Bloom filter drops stored keys that can't be in the batch before the join.
        stored_keys = possibly_among(
            self.read().select("event_key", "date"), plays, "event_key"
        )
        matched_keys = materialize(
            stored_keys.join(plays.select("event_key").distinct(), "event_key", "semi")
        )
        affected_dates = collect_distinct_dates(matched_keys)
        stored = self.table.read(affected_dates)
        duplicate_keys = RepeatedKeys(
            plays.select("event_key").union(matched_keys.select("event_key"))
        )
        potential_duplicates, unique = duplicate_keys.split(incoming)
        potential_matches, unchanged = duplicate_keys.split(
            stored.where("event_key IS NOT NULL")
        )
        merged = _merge_latest_events(
            potential_matches, potential_duplicates
        ).unionByName(unique)
        commit(
            batch_id,
            TableChange(
                self.table,
                merged,
                affected_dates,
                [unchanged, stored.where("event_key IS NULL")],
            ),
        )


def _merge_latest_events(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest row for each event key.

    The stored row wins ties, because a duplicate's watch hours may be based on a different video duration.
    """
    value_cols = [
        name
        for name in incoming.columns
        if name not in ("event_key", "first_fetched_at")
    ]
    return (
        stored.withColumn("is_stored", lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("event_key")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            max_by(struct(*value_cols), struct("last_fetched_at", "is_stored")).alias(
                "latest"
            ),
        )
        .select("event_key", "first_fetched_at", "latest.*")
    )


class UpsertedVisitorDimension:
    """Visitor dimension with the location and device of each visitor's latest play.

    An upsert writes only the visitors in its batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        attributes_ddl = star.DIM_VISITOR.schema.partition(",")[2]
        self.table = UpsertTable(
            spark,
            path,
            "visitor_id string, first_seen_at timestamp,"
            f" sighting struct<seen_at timestamp, fetched_at timestamp, event_key string, {attributes_ddl}>",
            lambda df: df.groupBy("visitor_id").agg(*map(expr, VISITOR_AGGREGATIONS)),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*VISITOR_COLUMNS)

    def sql(self) -> str:
        """Return SQL that selects the latest row for each visitor.

        Deduplicating with `row_number` lets a query shuffle only the attributes it uses. Tied rows are duplicates.
        """
        order_by = ", ".join(f"{name} DESC" for name in star.OBSERVATION_ORDER)
        return f"""
            SELECT visitor_id, {', '.join(star.VISITOR_ATTRIBUTES)}, earliest AS first_seen_at, seen_at AS last_seen_at
            FROM (
                SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY {order_by}) AS age,
                       min(first_seen_at) OVER (PARTITION BY visitor_id) AS earliest
                FROM (SELECT visitor_id, first_seen_at, sighting.* FROM ({self.table.sql()}))
            )
            WHERE age = 1
        """

    def upsert(self, plays: DataFrame, batch_id: int | None = None) -> None:
        observations = star.get_visitor_observations(
            plays.where("visitor_key IS NOT NULL")
        )
        batch_id = self.table.log.next_number() if batch_id is None else batch_id
        self.table.upsert(
            batch_id, observations.withColumn("first_seen_at", col("sighting.seen_at"))
        )
