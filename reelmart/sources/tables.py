"""Input tables, each stored as a Parquet file or folder in a common data folder."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.times import utc_midnight


class InputTable(NamedTuple):
    """An input table definition. `arrival` names the ingestion timestamp column."""

    name: str
    schema: StructType
    arrival: str | None = None

    def only(self, *columns: str) -> "InputTable":
        """Return a copy with the schema pruned to `columns` and the ingestion timestamp column."""
        fields = [
            field for field in self.schema if field.name in (*columns, self.arrival)
        ]
        return self._replace(schema=StructType(fields))


PLAYS = InputTable("play_events", schemas.PLAY_EVENTS, "fetched_at")
STATS = InputTable("media_stats", schemas.MEDIA_STATS, "fetched_at")
METADATA = InputTable("media_metadata", schemas.MEDIA_METADATA, "fetched_at")
FILE_WRITES = InputTable("raw_files", schemas.RAW_FILES, "written_at")
API_CALLS = InputTable("api_responses", schemas.API_RESPONSES, "requested_at")
TRACKED = InputTable("tracked_media", schemas.TRACKED_MEDIA)
WATERMARKS = InputTable("ingest_watermarks", schemas.INGEST_WATERMARKS)
BACKFILL_CALLS = InputTable("backfill_responses", schemas.API_RESPONSES, "requested_at")
AD_SPEND = InputTable("ad_spend", schemas.AD_SPEND, "fetched_at")
INPUT_TABLES = (
    PLAYS,
    STATS,
    METADATA,
    FILE_WRITES,
    API_CALLS,
    TRACKED,
    WATERMARKS,
    BACKFILL_CALLS,
    AD_SPEND,
)


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in `data_dir`, optionally filtered to UTC ingestion dates in [`since`, `before`)."""

    spark: SparkSession
    data_dir: str
    before: date | None = None
    since: date | None = None

    @property
    def plays(self) -> DataFrame:
        """One row per delivery of a play event. Events can be late, duplicated or updated."""
        return self.read(PLAYS)

    @property
    def stats(self) -> DataFrame:
        """One row per fetch of a video's daily stats file."""
        return self.read(STATS)

    @property
    def metadata(self) -> DataFrame:
        """One row per fetch of a video's metadata."""
        return self.read(METADATA)

    @property
    def file_writes(self) -> DataFrame:
        """One row per file write to the raw zone."""
        return self.read(FILE_WRITES)

    @property
    def api_calls(self) -> DataFrame:
        """One row per API request attempt."""
        return self.read(API_CALLS)

    @property
    def backfill_calls(self) -> DataFrame:
        """One row per API request attempt for a backfill window."""
        return self.read(BACKFILL_CALLS)

    @property
    def ad_spend(self) -> DataFrame:
        """One row per fetch of an account's ad spend for a channel, campaign and day."""
        return self.read(AD_SPEND)

    @property
    def tracked(self) -> DataFrame:
        """The videos to ingest and their accounts, deduplicated."""
        return self.read(TRACKED).distinct()

    @property
    def watermarks(self) -> DataFrame:
        """The raw content of each account's watermark file."""
        return self.read(WATERMARKS)

    def path(self, table: InputTable) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def read(self, table: InputTable) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        if table.arrival and self.before:
            df = df.where(col(table.arrival) < utc_midnight(self.before))
        if table.arrival and self.since:
            df = df.where(col(table.arrival) >= utc_midnight(self.since))
        return df
