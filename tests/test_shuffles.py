"""Test how often jobs shuffle full rows by measuring shuffle bytes for large, incompressible synthetic values."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from random import Random

from pyspark.sql import SparkSession

from reelmart.gold import jobs as gold
from reelmart.gold.changes import diff_table
from reelmart.gold.serving import ServingDatabase
from reelmart.plans.star import EVENT_FACT
from tests.comparing import assert_same_rows
from tests.made_up import metadata, make_play_row, stats

VALUES = [Random(seed).randbytes(1_000).hex() for seed in range(300)]
VALUE_BYTES = sum(map(len, VALUES))


def measure_shuffle_ratio(spark: SparkSession, action: Callable[[], object]) -> float:
    """Run `action` and return the total size of its shuffle files as a multiple of `VALUE_BYTES`."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        # Spark deletes shuffle files soon after their last use, so poll for them while the action runs.
        while not is_done:
            is_done = bool(wait([future], timeout=0.005).done)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    future.result()
    return sum(file_sizes.values()) / VALUE_BYTES


def test_merge_shuffles_non_duplicate_plays_only_to_partition_by_date(spark, make_data):
    plays = [make_play_row(n, embed_url=value) for n, value in enumerate(VALUES)]
    data_dir = make_data(
        play_events=[
            *plays,
            plays[1],
            make_play_row(0, percent=1.0, fetched="2026-04-29T08:00"),
        ]
    )

    def merge_and_verify():
        merged_df = gold.fact_events_merge(spark, data_dir).select(
            "watched_percent_visitor"
        )
        assert_same_rows(merged_df, [(1.0,)] + [(0.5,)] * (len(plays) - 1))

    assert measure_shuffle_ratio(spark, merge_and_verify) < 1.5


def test_channel_report_does_not_shuffle_events_by_video_or_unused_columns(
    spark, make_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plays = [
        make_play_row(n, value, f"p{n}", city=value) for n, value in enumerate(VALUES)
    ] + [make_play_row("known")]
    data_dir = make_data(
        play_events=plays, media_metadata=[metadata()], media_stats=[stats()]
    )
    gold.serving_current_tables(session, data_dir, database="narrow_report")
    report_df = ServingDatabase(session, "narrow_report").channel_report()
    assert measure_shuffle_ratio(spark, report_df.collect) < 0.5
    assert_same_rows(
        report_df.select("channel", "events", "visitors"), [("YouTube", 1, 1)]
    )


def test_diff_table_shuffles_each_side_once(spark):
    partial_df = spark.createDataFrame(
        [(str(n), value) for n, value in enumerate(VALUES)],
        "event_key string, url string",
    )
    events_df = spark.createDataFrame([], EVENT_FACT.schema).unionByName(
        partial_df, allowMissingColumns=True
    )
    diff_df = diff_table(EVENT_FACT, events_df, events_df)
    assert measure_shuffle_ratio(spark, diff_df.collect) < 2.5
    assert diff_df.first().unchanged == len(VALUES)


def test_diff_table_handles_hot_keys(any_spark):
    def make_events_df(*urls):
        partial_df = any_spark.createDataFrame(
            [("1", "a"), *[(None, url) for url in urls]], "event_key string, url string"
        )
        return any_spark.createDataFrame([], EVENT_FACT.schema).unionByName(
            partial_df, allowMissingColumns=True
        )

    diff_df = diff_table(
        EVENT_FACT,
        make_events_df(*"a" * 30, *"b" * 5),
        make_events_df(*"a" * 20, *"c" * 25),
    )
    assert_same_rows(diff_df, [(EVENT_FACT.name, 36, 46, 10, 0, 15, 21)])
