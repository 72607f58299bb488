"""Incremental refresh of the daily fact table from batches of newly fetched stats and plays."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from reelmart.functions.times import utc_midnight
from reelmart.operators.lookup import lookup
from reelmart.plans import star
from reelmart.plans.staging import get_valid_plays, parse_stats
from reelmart.sources.tables import PLAYS, STATS, InputTable, Tables
from reelmart.storage.commits import (
    TableChange,
    CommitLog,
    CommittedTable,
    Days,
    commit,
    collect_distinct_dates,
)
from reelmart.storage.folders import cached, materialize

VIDEO_DAY_KEYS = ["media_id", "date"]
COLUMNS = ["file_path", *star.DAILY_FACT.columns]


class IncrementalDailyFact:
    """Daily fact table keyed by stats file. Each batch recomputes only the affected (video, date) pairs.

    Distinct visitor counts are not additive, so plays are stored pre-aggregated by date, video,
    visitor and `source` file. `first_fetched_at` is the first fetch time of a row's stats, and
    `touched_at` is the latest fetch time of those stats or of any play for that video and date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, f"{root}/_commits")
        self.sources = CommittedTable(
            spark, f"{root}/sources", "source bigint", log=self.log
        )
        self.viewers = CommittedTable(
            spark,
            f"{root}/daily_viewers",
            "media_id string, date date, visitor_key string, source bigint, percent_sum double, percents bigint,"
            " play_fetched_at timestamp",
            by_date=True,
            log=self.log,
        )
        self.fact = CommittedTable(
            spark,
            f"{root}/{star.DAILY_FACT.name}",
            f"file_path string, {star.DAILY_FACT.schema}, fetched_at timestamp, first_fetched_at timestamp,"
            " touched_at timestamp",
            by_date=True,
            log=self.log,
        )

    def read(self) -> DataFrame:
        return self.fact.read().select(*COLUMNS)

    def sql(self) -> str:
        return f"SELECT {', '.join(COLUMNS)} FROM ({self.fact.sql()})"

    def read_changes(self, since: date) -> DataFrame:
        """Return the table with a `change` column (inserted, refreshed or kept) for fetches on or after `since`."""
        is_inserted, is_refreshed = [
            col(name) >= utc_midnight(since)
            for name in ("first_fetched_at", "touched_at")
        ]
        change_type = (
            when(is_inserted, "inserted")
            .when(is_refreshed, "refreshed")
            .otherwise("kept")
        )
        return self.fact.read().select(*COLUMNS, change_type.alias("change"))

    def refresh(self, *inputs: Tables) -> None:
        """Sync the table with the given slices of the history, reading only unprocessed files.

        Changes are detected by file rather than by fetch time, so late-arriving rows are always included.
        Plays from files that have since been rewritten or deleted are retracted.
        """
        listings = [
            _source_file_ids(tables, table)
            for tables in inputs
            for table in (STATS, PLAYS)
        ]
        current_ids = reduce(DataFrame.union, listings)
        all_ids = current_ids.selectExpr("source", "1 AS side").union(
            self.sources.read().selectExpr("source", "-1")
        )
        changes = (
            all_ids.groupBy("source")
            .agg(F.sum("side").alias("side"))
            .where("side != 0")
            .collect()
        )
        new_ids, removed_ids = [
            [row.source for row in changes if row.side * sign > 0] for sign in (1, -1)
        ]

        def read_new(table: InputTable) -> DataFrame:
            source_dfs = [
                tables.read(table).withColumn("source", _source_file_id(tables, table))
                for tables in inputs
            ]
            return reduce(DataFrame.union, source_dfs).where(
                col("source").isin(new_ids)
            )

        if changes:
            self._commit(
                self.log.next_number(),
                read_new(STATS),
                read_new(PLAYS),
                removed_ids,
                self._noted(new_ids, removed_ids),
            )

    def apply(self, batch_id: int, stats: DataFrame, plays: DataFrame) -> None:
        """Apply a batch idempotently, for callers that track their own input."""
        if not self.log.has(batch_id):
            self._commit(
                batch_id, stats, plays.withColumn("source", lit(0).cast("bigint")), []
            )

    def _noted(self, new_ids: list[int], removed_ids: list[int]) -> TableChange:
        new_df = self.log.spark.range(1).select(
            explode(lit(new_ids).cast("array<bigint>"))
        )
        return TableChange(
            self.sources,
            self.sources.read().where(~col("source").isin(removed_ids)).union(new_df),
            None,
        )

    def _commit(
        self,
        batch_id: int,
        stats: DataFrame,
        plays: DataFrame,
        removed_ids: list[int],
        *extra_changes: TableChange,
    ) -> None:
        aggregated_plays = (
            get_valid_plays(plays, "media_id")
            .groupBy(*VIDEO_DAY_KEYS, "visitor_key", "source")
            .agg(
                F.sum("percent_viewed").alias("percent_sum"),
                count("percent_viewed").alias("percents"),
                F.max("fetched_at").alias("play_fetched_at"),
            )
        )
        is_removed = col("source").isin(removed_ids)
        with cached(parse_stats(stats)) as new_stats, cached(
            aggregated_plays
        ) as new_viewers:
            retracted_viewers = self.viewers.read(None if removed_ids else []).where(
                is_removed
            )
            retracted_days = collect_distinct_dates(retracted_viewers)
            # A corrected file may have a different date, so its row must be removed from the old partition.
            refetched_df = self.fact.read().join(new_stats, "file_path", "semi")
            affected_days = {
                *retracted_days,
                *collect_distinct_dates(new_viewers, new_stats, refetched_df),
            }

            def get_updated_viewers(days: Days) -> DataFrame:
                return self.viewers.read(days).where(~is_removed).union(new_viewers)

            affected_keys = reduce(
                DataFrame.union,
                [
                    df.select(*VIDEO_DAY_KEYS)
                    for df in (new_viewers, new_stats, retracted_viewers)
                ],
            )
            metrics = _aggregate_audience_metrics(
                get_updated_viewers(affected_days),
                materialize(affected_keys.distinct()),
            )
            merged_df = _merge_latest_fetches(
                self.fact.read(affected_days), new_stats
            ).join(metrics, VIDEO_DAY_KEYS, "left")
            updated_cols = {
                "visitor_count_daily": expr(
                    "IF(is_touched, visitors, visitor_count_daily)"
                ),
                "avg_watched_percent_daily": expr(
                    "IF(is_touched, percent, avg_watched_percent_daily)"
                ),
                "touched_at": expr(
                    "IF(is_touched, greatest(fetched_at, play_fetched_at), touched_at)"
                ),
            }
            fact_change = TableChange(
                self.fact, merged_df.withColumns(updated_cols), affected_days
            )
            commit(
                batch_id,
                fact_change,
                TableChange(
                    self.viewers, get_updated_viewers(retracted_days), retracted_days
                ),
                *extra_changes,
            )


def _source_file_id(tables: Tables, table: InputTable) -> Column:
    """Return a hash identifying a file version within a history slice. Filtering on it lets Spark prune files."""
    relative_path = substring_index("_metadata.file_path", f"/{table.name}.parquet", -1)
    label = lit(f"{table.name} {tables.since} {tables.before}")
    return xxhash64(
        label, relative_path, "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("source")


def _source_file_ids(tables: Tables, table: InputTable) -> DataFrame:
    files = (
        tables.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(tables.path(table))
    )
    return files.select(_source_file_id(tables, table))


def _merge_latest_fetches(existing_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Merge new stats into existing rows, keeping each file's latest fetch and earliest `first_fetched_at`."""
    null_metrics = {
        "visitor_count_daily": lit(None),
        "avg_watched_percent_daily": lit(None),
    }
    timestamp_cols = [
        col("fetched_at").alias(name)
        for name in ("fetched_at", "touched_at", "first_fetched_at")
    ]
    incoming_df = stats.withColumns(null_metrics).select(
        "file_path", *star.daily_columns(), *timestamp_cols
    )
    latest = max_by(struct(*incoming_df.columns[1:-1]), "fetched_at").alias("latest")
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("file_path")
        .agg(latest, F.min("first_fetched_at").alias("first_fetched_at"))
        .select("file_path", "latest.*", "first_fetched_at")
    )


def _aggregate_audience_metrics(
    viewers: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    """Compute audience metrics for each affected (video, date) pair. Metrics are null if it has no plays."""
    metrics = (
        lookup(viewers, affected_keys, VIDEO_DAY_KEYS, "semi")
        .groupBy(*VIDEO_DAY_KEYS)
        .agg(
            count_distinct("visitor_key").alias("visitors"),
            try_divide(F.sum("percent_sum"), F.sum("percents")).alias("percent"),
            F.max("play_fetched_at").alias("play_fetched_at"),
        )
    )
    return affected_keys.withColumn("is_touched", lit(True)).join(
        metrics, VIDEO_DAY_KEYS, "left"
    )
