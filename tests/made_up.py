"""Factories for test input rows. All IDs, addresses and URLs in the tests are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.sources.tables import INPUT_TABLES, InputTable


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    key, video_id="v1", visitor="p1", time="2026-04-01T10:00:00Z", percent=0.5, **fields
) -> dict:
    """Build a play event in the API response format."""
    ids = {"event_key": str(key), "media_id": video_id, "visitor_key": visitor}
    return ids | {"received_at": time, "percent_viewed": percent} | fields


def make_play_row(*args, fetched="2026-04-02T08:00", **fields) -> dict:
    """Build a `play_events` row, forwarding extra arguments to `make_event`."""
    return make_event(*args, **fields) | {"fetched_at": parse_utc(fetched)}


def make_daily_stats(day="2026-04-01", loads=10, plays=5, hours=1.0) -> dict:
    """Build a daily stats record in the API response format."""
    return {
        "date": day,
        "load_count": loads,
        "play_count": plays,
        "hours_watched": hours,
    }


def stats(
    video_id="v1", day="2026-04-01", *, fetched="2026-04-02T08:00", path=None, **metrics
) -> dict:
    """Build a `media_stats` row."""
    path = path or f"stats_by_date/media_id={video_id}/date={day}/stats.json"
    return make_daily_stats(day, **metrics) | {
        "file_path": path,
        "fetched_at": parse_utc(fetched),
    }


def make_metadata_response(
    video_id="v1",
    name="Launch YouTube",
    duration=3600.0,
    created="2026-03-01T00:00:00Z",
) -> dict:
    """Build a video's metadata in the API response format."""
    return {
        "hashed_id": video_id,
        "name": name,
        "duration": duration,
        "created": created,
    }


def metadata(*args, fetched="2026-03-02T08:00", **fields) -> dict:
    """Build a `media_metadata` row, forwarding extra arguments to `make_metadata_response`."""
    return make_metadata_response(*args, **fields) | {"fetched_at": parse_utc(fetched)}


def make_raw_file_row(path: str, content, written_at="2026-05-02T08:00") -> dict:
    """Build a `raw_files` row. Non-string content is serialized as indented JSON."""
    text = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {"file_path": path, "content": text, "written_at": parse_utc(written_at)}


def call(
    video_id,
    endpoint,
    body,
    *,
    start="2026-05-08",
    end="2026-05-08",
    page=1,
    attempt=1,
    status=200,
) -> dict:
    """Build an `api_responses` row. The body is serialized as JSON unless it is a string or None."""
    return {
        "media_id": video_id,
        "endpoint": endpoint,
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
        "page": page,
        "attempt": attempt,
        "requested_at": parse_utc(f"{end}T08:{page:02}:{attempt:02}"),
        "elapsed_ms": None if status is None else 100 * attempt,
        "http_status": status,
        "failure": "timeout" if status is None else None,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def make_valid_fetches(video_id: str, day="2026-05-08", **date_range) -> list[dict]:
    """Build successful responses for all three endpoints: video metadata, one day's stats and one play event."""
    return [
        call(video_id, "metadata", make_metadata_response(video_id), **date_range),
        call(video_id, "stats", [make_daily_stats(day)], **date_range),
        call(
            video_id,
            "events",
            [make_event(f"{video_id}-{day}", video_id, time=f"{day}T01:00:00Z")],
            **date_range,
        ),
    ]


def tracked(**account_by_video: int) -> list[dict]:
    return [
        {"media_id": video_id, "account_id": account_id}
        for video_id, account_id in account_by_video.items()
    ]


def make_spend_row(
    account_id: int,
    campaign: str,
    spend_cents,
    channel="Facebook",
    day="2026-04-01",
    fetched="2026-04-02T08:00",
) -> dict:
    """Build an `ad_spend` row."""
    key_fields = {
        "account_id": account_id,
        "channel": channel,
        "campaign": campaign,
        "date": date.fromisoformat(day),
    }
    return key_fields | {"spend_cents": spend_cents, "fetched_at": parse_utc(fetched)}


def make_watermark_rows(content_by_account: dict[int, str]) -> list[dict]:
    return [
        {"account_id": account_id, "content": content}
        for account_id, content in content_by_account.items()
    ]


def write_rows(path: Path, table: InputTable, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables and return the data directory. Tables with no rows provided are written empty."""
    for table in INPUT_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)
