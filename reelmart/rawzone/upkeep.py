"""Raw zone maintenance: audits, partition-pruned reads, validated overwrites and compaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from reelmart.functions.engagement import sum_or_zero
from reelmart.functions.paths import (
    day_folder,
    extract_folder_date,
    decode_folder_media_id,
)
from reelmart.functions.times import parse_date, parse_local_date
from reelmart.rawzone.layout import DATASETS, EVENTS, METADATA, STATS, document_pattern
from reelmart.rawzone.records import (
    dataset_counts,
    flat_events,
    typed_records,
    with_record_count,
)
from reelmart.rawzone.zone import RawZone
from reelmart.schemas import STATS_RECORD, TEXT, struct_of
from reelmart.storage.folders import cached, materialize
from reelmart.storage.parquet import write_table

EVENT_KEY = struct_of(event_key=TEXT)

# Fields that determine a record's video and date partition across the three datasets.
PARTITION_FIELDS = struct_of(
    hashed_id=TEXT, created=TEXT, date=TEXT, media_id=TEXT, received_at=TEXT
)


def audit_raw_zone(zone: RawZone, quarantine_dir: str) -> DataFrame:
    """Count files and records per dataset, and copy corrupt files with their paths to a quarantine table."""
    counted_df = with_record_count(zone.documents(*DATASETS))
    files = materialize(
        counted_df.withColumn(
            "content", expr("IF(records IS NULL, make_valid_utf8(content), NULL)")
        )
    )
    write_table(
        files.where("records IS NULL").select("file_path", "content"), quarantine_dir
    )
    return dataset_counts(files)


def find_mispartitioned_records(zone: RawZone) -> DataFrame:
    """Find files containing records whose video or date doesn't match their partition.

    Partition-pruned reads miss these records, and re-ingesting their actual date doesn't replace them.
    """
    is_metadata, is_event = (col("dataset") == name for name in (METADATA, EVENTS))
    record_media_id = when(is_metadata, col("hashed_id")).when(
        is_event, col("media_id")
    )
    record_date = (
        when(is_metadata, parse_local_date("created"))
        .when(is_event, parse_local_date("received_at"))
        .otherwise(parse_date("date"))
    )
    return (
        typed_records(
            zone.documents(*DATASETS), PARTITION_FIELDS, "dataset", "file_path"
        )
        .groupBy("dataset", "file_path")
        .agg(
            count("*").alias("records"),
            count_if(record_media_id != decode_folder_media_id()).alias("wrong_video"),
            count_if(
                record_date.isNotNull() & ~record_date.eqNullSafe(extract_folder_date())
            ).alias("wrong_day"),
        )
        .where("wrong_video + wrong_day > 0")
    )


def read_stats_slice(
    zone: RawZone, videos: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Read the stats partitions for `videos` from `start_date` to `end_date`, inclusive."""
    dates = explode(sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY")))
    folders = videos.withColumn("date", dates).select(
        day_folder(lit(STATS)).alias("folder")
    )
    return typed_records(zone.documents_in(folders), STATS_RECORD, "file_path").select(
        decode_folder_media_id().alias("media_id"),
        extract_folder_date().alias("folder_date"),
        parse_date("date").alias("date"),
        "load_count",
        "play_count",
        "hours_watched",
    )


def filter_event_file_writes(file_writes: DataFrame) -> DataFrame:
    """Keep only writes to event documents, excluding artifacts such as `.tmp` files."""
    return file_writes.where(col("file_path").rlike(document_pattern(EVENTS)))


def apply_event_writes(zone: RawZone, file_writes: DataFrame) -> DataFrame:
    """Apply the latest valid write to each event file and return a summary per path.

    Corrupt writes are rejected so they can't overwrite valid data. `events_removed` counts plays
    present in an earlier valid write but missing from the stored file.
    """
    writes = materialize(
        with_record_count(filter_event_file_writes(file_writes).distinct())
    )
    valid_writes = writes.where("records IS NOT NULL")
    zone.restore(valid_writes)

    write_counts = writes.groupBy("file_path").agg(
        count("records").alias("writes_applied"),
        count_if(isnull("records")).alias("writes_refused"),
    )
    stored_files = zone.read_files(valid_writes.select("file_path").distinct())
    event_counts = (
        typed_records(valid_writes, EVENT_KEY, "file_path")
        .withColumn("is_stored", lit(0))
        .union(
            typed_records(stored_files, EVENT_KEY, "file_path").withColumn(
                "is_stored", lit(1)
            )
        )
        .groupBy("file_path", "event_key")
        .agg(F.sum("is_stored").alias("stored"))
        .groupBy("file_path")
        .agg(
            F.sum("stored").alias("records"),
            expr("count_if(stored = 0 AND event_key IS NOT NULL)").alias(
                "events_removed"
            ),
        )
    )
    return write_counts.join(event_counts, "file_path", "left").fillna(0)


def compact_events(zone: RawZone, table_dir: str) -> DataFrame:
    """Compact raw events into a typed, date-partitioned table, reading each file once. Raise if row counts differ."""
    with cached(zone.documents(EVENTS)) as documents:
        source_count = (
            with_record_count(documents).agg(sum_or_zero("records")).first()[0]
        )
        events = flat_events(documents).withColumn(
            "date", parse_local_date("received_at")
        )
        table = write_table(events, table_dir, by_date=True)
    target_count = table.count()
    if target_count != source_count:
        raise RuntimeError(
            f"{table_dir} holds {target_count} events, but the raw zone {source_count}"
        )
    return table
