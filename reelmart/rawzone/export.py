"""Raw zone export to the history tables used by reports, checks and models."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelmart.functions.documents import parse_records, cast_fields
from reelmart.operators.lookup import lookup
from reelmart.rawzone import layout
from reelmart.rawzone.zone import RawZone
from reelmart.schemas import EVENT_RECORD, METADATA_RECORD, STATS_RECORD
from reelmart.session import run_concurrently
from reelmart.sources.tables import METADATA, PLAYS, STATS, InputTable, Tables
from reelmart.storage.folders import materialize
from reelmart.storage.parquet import write_table


def export_history(zone: RawZone, target: Tables) -> DataFrame:
    """Write raw zone records to the history tables in `target` and return their row counts.

    `fetched_at` comes from each file's modification time, so the export is idempotent.
    """
    decoders = {
        METADATA: lambda: _break_timestamp_ties(
            _read_dataset_records(zone, layout.METADATA, METADATA_RECORD),
            METADATA_RECORD,
        ),
        STATS: lambda: _assign_unique_paths(
            _read_dataset_records(zone, layout.STATS, STATS_RECORD)
        ),
        PLAYS: lambda: _break_timestamp_ties(
            _read_dataset_records(zone, layout.EVENTS, EVENT_RECORD), EVENT_RECORD
        ),
    }

    def export_table(table: InputTable) -> DataFrame:
        written_df = write_table(
            decoders[table]().select(*table.schema.names), target.path(table)
        )
        return written_df.agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )

    return reduce(DataFrame.union, run_concurrently(zone.spark, export_table, decoders))


def _read_dataset_records(zone: RawZone, dataset: str, schema: StructType) -> DataFrame:
    records = posexplode(parse_records("content", schema)).alias("position", "record")
    exploded_df = zone.documents(dataset, timed=True).select(
        "file_path", col("written_at").alias("fetched_at"), records
    )
    return exploded_df.select(
        "file_path", "position", *cast_fields(col("record"), schema), "fetched_at"
    )


def _assign_unique_paths(stats: DataFrame) -> DataFrame:
    """Append `#<position>` to the path after a file's first record, as the history expects one record per path."""
    return stats.withColumn(
        "file_path", expr("concat_ws('#', file_path, nullif(position, 0))")
    )


def _break_timestamp_ties(records: DataFrame, schema: StructType) -> DataFrame:
    """Offset successive versions with the same ID (the first schema field) and `fetched_at` by a microsecond each.

    Readers treat rows with the same ID and timestamp as duplicates. Exact duplicates still share a timestamp.
    """
    dedup_keys = [schema.names[0], "fetched_at"]
    records = materialize(
        records.withColumn("version", xxhash64(to_json(struct(*schema.names))))
    )
    version_groups = records.dropna(subset=dedup_keys).groupBy(*dedup_keys, "version")
    last_positions = version_groups.agg(
        F.max(struct("file_path", "position")).alias("place")
    )
    offset_micros = (
        row_number().over(Window.partitionBy(*dedup_keys).orderBy("place")) - 1
    )
    offsets = materialize(
        last_positions.select(
            *dedup_keys, "version", offset_micros.alias("earlier")
        ).where("earlier > 0")
    )
    adjusted_timestamp = expr(
        "timestamp_micros(unix_micros(fetched_at) + coalesce(earlier, 0))"
    )
    return lookup(records, offsets, [*dedup_keys, "version"]).withColumn(
        "fetched_at", adjusted_timestamp
    )
