"""Explicit schemas for API records and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


METADATA_RECORD = struct_of(
    hashed_id=TEXT, name=TEXT, duration=DoubleType(), created=TEXT
)

STATS_RECORD = struct_of(
    date=TEXT, load_count=LongType(), play_count=LongType(), hours_watched=DoubleType()
)

EVENT_RECORD = struct_of(
    event_key=TEXT,
    media_id=TEXT,
    visitor_key=TEXT,
    received_at=TEXT,
    percent_viewed=DoubleType(),
    embed_url=TEXT,
    ip=TEXT,
    country=TEXT,
    region=TEXT,
    city=TEXT,
    user_agent_details=struct_of(browser=TEXT, platform=TEXT, mobile=BooleanType()),
)

PLAY_EVENTS = struct_of(EVENT_RECORD, fetched_at=TimestampType())
MEDIA_STATS = struct_of(
    struct_of(file_path=TEXT), STATS_RECORD, fetched_at=TimestampType()
)
MEDIA_METADATA = struct_of(METADATA_RECORD, fetched_at=TimestampType())
RAW_FILES = struct_of(file_path=TEXT, content=TEXT, written_at=TimestampType())
TRACKED_MEDIA = struct_of(media_id=TEXT, account_id=LongType())
INGEST_WATERMARKS = struct_of(account_id=LongType(), content=TEXT)

API_RESPONSES = struct_of(
    media_id=TEXT,
    endpoint=TEXT,
    start_date=DateType(),
    end_date=DateType(),
    page=IntegerType(),
    attempt=IntegerType(),
    requested_at=TimestampType(),
    elapsed_ms=IntegerType(),
    http_status=IntegerType(),
    failure=TEXT,
    body=TEXT,
)

AD_SPEND = struct_of(
    account_id=LongType(),
    channel=TEXT,
    campaign=TEXT,
    date=DateType(),
    spend_cents=LongType(),
    fetched_at=TimestampType(),
)
