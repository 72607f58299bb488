"""Windowed monitors for trending videos and API health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, avg, col, count, desc, expr, window

from reelmart.functions.times import parse_timestamp, truncate_to_minute, to_utc_date
from reelmart.ingestion.paging import REQUEST
from reelmart.operators.keyed import latest_per_key, top_per_group
from reelmart.operators.lookup import lookup
from reelmart.sources.stats_api import RATE_LIMITED, SERVER_ERRORS, TRANSIENT_STATUSES
from reelmart.sources.tables import API_CALLS, PLAYS
from reelmart.storage.commits import CommittedTable, UpsertTable
from reelmart.storage.folders import force_evaluation
from reelmart.streaming.table import StreamingTable

ENDPOINT_MINUTE_KEYS = ["endpoint", "minute_start"]

# Every call falls into exactly one of these classes.
CALL_CLASSES = {
    "ok_calls": "http_status = 200",
    "rate_limited": f"http_status = {RATE_LIMITED}",
    "server_errors": f"http_status IN {SERVER_ERRORS}",
    "no_response": "http_status IS NULL",
    "other_errors": f"http_status NOT IN {(200, *TRANSIENT_STATUSES)}",
}


class TrendingVideos(StreamingTable):
    """The top `size` videos by play count in each 24-hour window, sliding every six hours.

    Counts only increase, so a window's new top videos are among its previous top videos and those
    the batch updated. Only these are stored, along with a total row whose `media_id` is null.

    No watermark drops late plays, so the counts stay in Spark's on-disk state store indefinitely.
    """

    inputs = (PLAYS.only("media_id", "received_at"),)

    def __init__(self, spark: SparkSession, root: str | None = None, size: int = 5):
        super().__init__(spark, root)
        self.size = size
        schema = "window_start timestamp, media_id string, plays bigint"
        self.leaders = UpsertTable(spark, f"{self.root}/leaders", schema, self._leading)

    def prepare(self, plays: DataFrame) -> DataFrame:
        parsed_plays = plays.select(
            parse_timestamp("received_at").alias("played_at"), "media_id"
        ).dropna()
        return (
            parsed_plays.withColumn("media_id", expr("explode(array(media_id, NULL))"))
            .groupBy(window("played_at", "24 hours", "6 hours"), "media_id")
            .count()
            .selectExpr("window.start AS window_start", "media_id", "count AS plays")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        if self.leaders.log.has(batch):
            # Spark only updates its state store when a batch is evaluated, so evaluate replayed batches too.
            force_evaluation(batch_df)
        else:
            self.leaders.upsert(batch, batch_df)

    def read(self) -> DataFrame:
        total_plays = F.max("plays").over(Window.partitionBy("window_start"))
        return (
            self.leaders.read()
            .withColumn("play_share", col("plays") / total_plays)
            .where("media_id IS NOT NULL")
            .selectExpr(
                "window_start", "rank - 1 AS rank", "media_id", "plays", "play_share"
            )
        )

    def _leading(self, counts: DataFrame) -> DataFrame:
        """Return each window's total row, which always ranks first, and its top videos."""
        latest_counts = counts.groupBy("window_start", "media_id").agg(
            F.max("plays").alias("plays")
        )
        order_by = [desc("plays"), asc_nulls_first("media_id")]
        return top_per_group(latest_counts, ["window_start"], order_by, self.size + 1)


class ApiHealth(StreamingTable):
    """Deduplicated call counts by outcome, with latency, per endpoint and minute.

    Duplicates can arrive arbitrarily late, so a stateful `dropDuplicates` would keep unbounded state
    on the executors. Instead, calls are stored by date and each batch recomputes the minutes it affects.
    """

    inputs = (API_CALLS.only(*REQUEST, "attempt", "elapsed_ms", "http_status"),)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.calls = CommittedTable(
            spark,
            f"{self.root}/calls",
            "media_id string, endpoint string, start_date date, end_date date, page int, attempt int,"
            " minute_start timestamp, elapsed_ms int, http_status int, date date",
            by_date=True,
        )
        call_classes_ddl = ", ".join(f"{name} bigint" for name in CALL_CLASSES)
        self.minutes = UpsertTable(
            spark,
            f"{self.root}/api_health",
            f"endpoint string, minute_start timestamp, calls bigint, {call_classes_ddl},"
            " mean_elapsed_ms double, max_elapsed_ms int",
            lambda df: latest_per_key(df, ENDPOINT_MINUTE_KEYS, ["calls"]),
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        bucketed_calls = calls.withColumns(
            {
                "minute_start": truncate_to_minute("requested_at"),
                "date": to_utc_date("requested_at"),
            }
        )
        return bucketed_calls.select(*self.calls.schema.names)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.calls.append(batch, batch_df.distinct())
        stored_calls = self.calls.read(self.calls.dates(batch))
        minute_metrics = (
            lookup(
                stored_calls,
                batch_df.select(*ENDPOINT_MINUTE_KEYS).distinct(),
                ENDPOINT_MINUTE_KEYS,
                "semi",
            )
            .distinct()
            .groupBy(*ENDPOINT_MINUTE_KEYS)
            .agg(
                count("*").alias("calls"),
                *[
                    expr(f"count_if({condition}) AS {name}")
                    for name, condition in CALL_CLASSES.items()
                ],
                avg("elapsed_ms").alias("mean_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )
        self.minutes.upsert(batch, minute_metrics)

    def read(self) -> DataFrame:
        return self.minutes.read()
