"""Tests for the raw zone's file layout and read behavior."""

import json
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from reelmart.gold.jobs import gold_build
from reelmart.rawzone.layout import EVENTS
from reelmart.rawzone.zone import SMALL_FILE_BYTES, RawZone
from tests.made_up import (
    parse_utc,
    make_event,
    make_raw_file_row,
    metadata,
    make_play_row,
)


def write_raw_file(root: Path, path: str, content) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(make_raw_file_row(path, content)["content"])


def read_json_records(directory: Path) -> list[dict]:
    return [
        record
        for path in directory.rglob("*.json")
        for record in json.loads(path.read_text())
    ]


def test_small_files_are_grouped_by_video_and_large_files_are_spread_across_partitions(
    spark, tmp_path
):
    for video in ("a", "b", "c", "large"):
        record = make_event(1, embed_url="x" * SMALL_FILE_BYTES * (video == "large"))
        for day in range(10, 22):
            write_raw_file(
                tmp_path,
                f"events/media_id={video}/date=2026-04-{day}/events.json",
                [record],
            )
    documents_df = RawZone(spark, str(tmp_path)).documents(EVENTS)
    video_partition_pairs = documents_df.selectExpr(
        "split(file_path, '[=/]')[2]", "spark_partition_id()"
    ).collect()
    assert sorted(video for (video, _), _ in groupby(video_partition_pairs)) == [
        "a",
        "b",
        "c",
        "large",
        "large",
    ]
