"""Streaming sessionization in which arbitrarily late plays can extend or merge viewing sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    explode,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from reelmart.functions.times import (
    parse_timestamp,
    to_microseconds,
    time_bucket,
    to_utc_date,
)
from reelmart.operators.lookup import lookup
from reelmart.operators.skew import build_hot_key_predicate
from reelmart.plans.journeys import SESSION_GAP
from reelmart.sources.tables import PLAYS
from reelmart.storage.commits import CommittedTable, UpsertTable, collect_distinct_dates
from reelmart.storage.folders import cached
from reelmart.streaming.table import StreamingTable

SPAN_COLUMNS = ["visitor_id", "started_at", "ended_at"]
SESSION_COLUMNS = [*SPAN_COLUMNS, "plays", "videos"]
VISITOR_SLOT_KEYS = ["visitor_id", "slot"]


class ViewingSessions(StreamingTable):
    """Viewing sessions, including open ones, stored in every UTC date partition they span.

    Spark's `session_window` only emits a session once a watermark has finalized it. Instead, each
    batch merges its plays' time spans with the stored sessions of adjacent dates and recomputes
    only the sessions that changed. It appends those, plus retractions (`weight` of -1) for the
    sessions they replace, so no other visitor's rows are written.
    """

    inputs = (PLAYS.only("event_key", "media_id", "visitor_key", "received_at"),)

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self.plays = CommittedTable(
            spark,
            f"{self.root}/plays",
            "visitor_id string, played_at timestamp, event_key string, media_id string, date date",
            by_date=True,
        )
        self.sessions = UpsertTable(
            spark,
            f"{self.root}/sessions",
            "visitor_id string, started_at timestamp, ended_at timestamp, plays bigint, videos bigint,"
            " date date, weight bigint",
            lambda df: df.groupBy(*SESSION_COLUMNS, "date")
            .agg(F.sum("weight").alias("weight"))
            .where("weight != 0"),
            by_date=True,
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        played_at = parse_timestamp("received_at").alias("played_at")
        parsed_plays = plays.select(
            col("visitor_key").alias("visitor_id"), played_at, "event_key", "media_id"
        )
        return parsed_plays.dropna(subset=["visitor_id", "played_at"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.plays.append(batch, batch_df.withColumn("date", to_utc_date("played_at")))
        if self.sessions.log.has(batch):
            return
        gap_bounds = [
            timestamp_micros(
                unix_micros("played_at") + sign * to_microseconds(SESSION_GAP)
            )
            for sign in (-1, 1)
        ]
        candidate_dates = collect_distinct_dates(
            batch_df.select(_explode_date_range(*gap_bounds))
        )
        stored_sessions = self.sessions.read(candidate_dates).join(
            batch_df.select("visitor_id").distinct(), "visitor_id", "semi"
        )
        with cached(
            stored_sessions.select(*SESSION_COLUMNS).distinct()
        ) as candidates, cached(
            self._changed_spans(batch_df, candidates)
        ) as changed_spans:
            affected_dates = collect_distinct_dates(
                changed_spans.select(_explode_date_range("started_at", "ended_at"))
            )
            session_slots = changed_spans.withColumn(
                "slot", explode(sequence(_slot("started_at"), _slot("ended_at")))
            )
            updated_sessions = _count_session_activity(
                self.plays.read(affected_dates), session_slots
            )
            replaced_sessions = candidates.withColumn("slot", _slot("started_at")).join(
                session_slots, VISITOR_SLOT_KEYS, "semi"
            )
            changelog = updated_sessions.selectExpr(
                *SESSION_COLUMNS, "1L AS weight"
            ).union(replaced_sessions.selectExpr(*SESSION_COLUMNS, "-1L"))
            self.sessions.upsert(
                batch,
                changelog.select("*", _explode_date_range("started_at", "ended_at")),
            )

    def read(self) -> DataFrame:
        return (
            self.sessions.read()
            .where(col("date") == to_utc_date("ended_at"))
            .select(*SESSION_COLUMNS)
        )

    def _changed_spans(self, plays: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return the start and end of every session that contains a new play."""
        new_spans = plays.groupBy("visitor_id", _slot("played_at")).agg(
            F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at")
        )
        spans = stored_sessions.selectExpr(*SPAN_COLUMNS, "false AS is_new").union(
            new_spans.selectExpr(*SPAN_COLUMNS, "true")
        )
        return (
            _number_sessions(spans)
            .groupBy("visitor_id", "session_number")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                bool_or("is_new").alias("is_changed"),
            )
            .where("is_changed")
            .select(*SPAN_COLUMNS)
        )


def _count_session_activity(plays: DataFrame, session_slots: DataFrame) -> DataFrame:
    """Count the distinct plays and videos of each session in `session_slots`, ignoring duplicates.

    Two distinct counts shuffle each play twice and each session again, while `collect_set` needs
    one shuffle. Only the sessions of hot-key visitors can be too large for `collect_set`.
    """
    session_plays = lookup(
        plays.withColumn("slot", _slot("played_at")),
        session_slots,
        VISITOR_SLOT_KEYS,
        "inner",
    )
    metric_columns = {"plays": "event_key", "videos": "media_id"}
    set_sizes = [
        size(collect_set(column)).cast("bigint").alias(name)
        for name, column in metric_columns.items()
    ]
    is_hot = build_hot_key_predicate(plays, ["visitor_id"])
    if is_hot is None:
        return session_plays.groupBy(*SPAN_COLUMNS).agg(*set_sizes)
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in metric_columns.items()
    ]
    return (
        session_plays.where(~is_hot)
        .groupBy(*SPAN_COLUMNS)
        .agg(*set_sizes)
        .union(session_plays.where(is_hot).groupBy(*SPAN_COLUMNS).agg(*distinct_counts))
    )


def _explode_date_range(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(to_utc_date(start), to_utc_date(end))).alias("date")


def _slot(timestamp_column: str) -> Column:
    """Return a time bucket too short to overlap two of a visitor's sessions, so it identifies at most one."""
    return time_bucket(timestamp_column, SESSION_GAP)


def _number_sessions(spans: DataFrame) -> DataFrame:
    """Assign one `session_number` to spans within `SESSION_GAP` of each other. A visitor has at most two spans per slot."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros("started_at") - unix_micros(
        max_previous_end
    ) <= to_microseconds(SESSION_GAP)
    flagged_spans = spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
    return flagged_spans.withColumn(
        "session_number", F.sum("opens").over(visitor_window)
    )
