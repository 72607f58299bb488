"""SQL views over the gold files. They aren't materialized, so the next query sees any rebuild or update."""

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, posexplode, struct, to_json

from reelmart.functions.times import JSON_TIMESTAMP_OPTIONS
from reelmart.operators.lookup import can_broadcast
from reelmart.plans.star import (
    DAILY_FACT,
    DIM_MEDIA,
    DIM_VISITOR,
    EVENT_FACT,
    STAR_TABLES,
    StarTable,
)
from reelmart.session import run_concurrently
from reelmart.storage.parquet import quote_identifier

CHANNEL_SUMMARY_SQL = """
    SELECT {hint} channel,
           count(DISTINCT date) AS active_days,
           sum(play_count_daily) AS total_plays,
           sum(load_count_daily) AS total_loads,
           round(avg(rint(play_rate * 10000))) / 10000 AS avg_play_rate,
           round(round(sum(total_watch_time_hrs_daily), 9), 2) AS total_watch_hrs
    FROM IDENTIFIER(:daily) JOIN IDENTIFIER(:media) AS media USING (media_id)
    GROUP BY channel
"""

CHANNEL_REPORT_SQL = f"""
    SELECT summary.*, zeroifnull(events) AS events, zeroifnull(visitors) AS visitors,
           zeroifnull(mobile_visitors) AS mobile_visitors
    FROM ({CHANNEL_SUMMARY_SQL}) AS summary LEFT JOIN (
        SELECT channel, sum(events) AS events, count(visitor_id) AS visitors, count_if(is_mobile) AS mobile_visitors
        FROM (
            SELECT {{hint}} channel, visitor_id, count(*) AS events
            FROM IDENTIFIER(:events) JOIN IDENTIFIER(:media) AS media USING (media_id)
            GROUP BY channel, visitor_id
        ) LEFT JOIN IDENTIFIER(:visitors) USING (visitor_id)
        GROUP BY channel
    ) AS audience ON summary.channel = audience.channel
"""
TABLES_BY_ALIAS = {
    "media": DIM_MEDIA,
    "visitors": DIM_VISITOR,
    "events": EVENT_FACT,
    "daily": DAILY_FACT,
}


class ServingTables(Protocol):
    """Gold tables under `root`, each readable through a SQL query that stays valid as the data changes."""

    root: str

    def sql(self, table: StarTable) -> str: ...


class ServingDatabase:
    """A database in the session catalog. A unique name is generated if none is given."""

    def __init__(self, spark: SparkSession, name: str | None = None):
        self.spark = spark
        self.name = quote_identifier(name or f"gold_{uuid.uuid4().hex}")

    def create_views(
        self, gold: ServingTables, tables: Iterable[StarTable] = STAR_TABLES
    ) -> None:
        """Create the database if it doesn't exist, and create or replace a view over each table."""
        location = f"{gold.root}/catalog".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{location}'"
        )
        run_concurrently(
            self.spark, lambda table: self._create_view(gold, table), tables
        )

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{quote_identifier(name)}")

    def describe_views(self) -> DataFrame:
        """Return the name, columns and row count of each view in the database."""
        views = (
            self.spark.sql(f"SHOW VIEWS IN {self.name}")
            .where("NOT isTemporary")
            .collect()
        )
        descriptions = run_concurrently(
            self.spark, lambda row: self._describe(row.viewName), views
        )
        return reduce(DataFrame.union, descriptions)

    def channel_summary(self) -> DataFrame:
        return self._query(CHANNEL_SUMMARY_SQL)

    def channel_report(self) -> DataFrame:
        """Return the channel summary with event, visitor and mobile visitor counts."""
        return self._query(CHANNEL_REPORT_SQL)

    def daily_totals(self) -> DataFrame:
        """Return the current row, play and visitor totals per date from the daily fact view."""
        return (
            self.view(DAILY_FACT.name)
            .groupBy("date")
            .agg(
                count("*").alias("row_count"),
                F.sum("play_count_daily").alias("plays"),
                F.sum("visitor_count_daily").alias("visitors"),
            )
        )

    def _query(self, sql: str) -> DataFrame:
        """Run a query against the views, broadcasting the media dimension if it is small enough.

        Spark estimates a view's size from all its files, including superseded ones, so without the hint
        it would shuffle the fact tables to join a few videos.
        """
        should_broadcast = can_broadcast(
            self.view(DIM_MEDIA.name).select("media_id", "channel")
        )
        views = {
            alias: f"{self.name}.{table.name}"
            for alias, table in TABLES_BY_ALIAS.items()
        }
        return self.spark.sql(
            sql.format(hint="/*+ BROADCAST(media) */" if should_broadcast else ""),
            views,
        )

    def _create_view(self, gold: ServingTables, table: StarTable) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{table.name} AS {gold.sql(table)}"
        )

    def _describe(self, name: str) -> DataFrame:
        view = self.view(name)
        return view.agg(
            lit(name).alias("view_name"),
            lit(",".join(sorted(view.columns))).alias("column_names"),
            count("*").alias("row_count"),
        )


def preview_tables(tables: Mapping[str, DataFrame], max_rows: int) -> DataFrame:
    """Return up to `max_rows` arbitrary rows per table, as JSON so that different schemas fit one DataFrame."""
    row_json = to_json(struct("*"), JSON_TIMESTAMP_OPTIONS)
    previews = [
        df.limit(max_rows).agg(
            lit(name).alias("view_name"), collect_list(row_json).alias("shown")
        )
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, previews)
        .select("view_name", posexplode("shown"))
        .selectExpr("view_name", "pos + 1 AS position", "col AS row_json")
    )
