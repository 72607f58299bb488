"""Tests for the star schema's business rules, incremental updates, publishing and serving."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, from_json, isnull, raise_error

from reelmart.definitions import get_sql_definition
from reelmart.gold import jobs
from reelmart.gold.changes import diff_table
from reelmart.gold.daily_refresh import IncrementalDailyFact
from reelmart.gold.merges import MergedEventFact, UpsertedVisitorDimension
from reelmart.gold.publishing import GoldVersions
from reelmart.gold.serving import ServingDatabase
from reelmart.plans.staging import get_latest_stats, get_latest_videos
from reelmart.plans.star import (
    DAILY_FACT,
    DIM_MEDIA,
    DIM_VISITOR,
    EVENT_FACT,
    STAR_TABLES,
    Feed,
    StarTable,
    build_daily_fact,
)
from reelmart.sources.tables import PLAYS, STATS, Tables
from reelmart.storage.commits import CommitLog
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.made_up import (
    parse_utc,
    metadata,
    make_play_row,
    make_valid_fetches,
    stats,
    tracked,
    make_watermark_rows,
    write_rows,
)

APRIL_1 = date(2026, 4, 1)
APRIL_2 = date(2026, 4, 2)


def make_failing_table(table: StarTable) -> StarTable:
    return table._replace(
        plan=lambda feed: table.plan(feed).where(isnull(raise_error("made-up fault")))
    )


@pytest.fixture
def feed(make_tables) -> Feed:
    plays = [
        make_play_row(
            1,
            visitor="p1",
            time="2026-04-01T23:30:00-05:00",
            percent=0.0,
            embed_url="b",
        ),
        make_play_row(2, visitor=None, percent=0.5, embed_url="a"),
        make_play_row(3, "unlisted", time="junk", percent=57.0),
    ]
    daily_stats = [stats(loads=3, plays=2), stats(day="2026-04-02", loads=0, plays=0)]
    return Feed.of(
        make_tables(
            play_events=plays, media_stats=daily_stats, media_metadata=[metadata()]
        )
    )


def test_event_fact_keeps_every_play_and_its_local_date(feed):
    assert_same_rows(
        EVENT_FACT.plan(feed).select(
            "event_key", "received_at", "date", "total_watch_time_hrs_visitor"
        ),
        [
            ("1", parse_utc("2026-04-02T04:30"), APRIL_1, 0.0),
            ("2", parse_utc("2026-04-01T10:00"), APRIL_1, 0.5),
            ("3", *[None] * 3),
        ],
    )


def test_daily_fact_keeps_days_without_loads_or_plays(feed):
    assert_same_rows(
        DAILY_FACT.plan(feed),
        [
            ("v1", APRIL_1, 3, 2, 1, 0.6667, 1.0, 0.25),
            ("v1", APRIL_2, 0, 0, None, None, 1.0, None),
        ],
    )


def test_dimensions_have_one_row_per_key(feed):
    assert_same_rows(
        DIM_MEDIA.plan(feed),
        [
            (
                "v1",
                "Launch YouTube",
                3600.0,
                parse_utc("2026-03-01T00:00"),
                "YouTube",
                "a",
            )
        ],
    )
    assert_same_rows(DIM_VISITOR.plan(feed).select("visitor_id"), [("p1",), (None,)])


def test_readers_see_previous_version_until_publish_completes(spark, feed, tmp_path):
    versions = GoldVersions(spark, str(tmp_path))
    versions.publish(1, feed._replace(plays=feed.plays.where("event_key = '1'")))
    with pytest.raises(Exception, match="made-up fault"):
        versions.publish(
            2,
            feed,
            (DIM_MEDIA, DIM_VISITOR, make_failing_table(EVENT_FACT), DAILY_FACT),
        )
    assert versions.open().read(DIM_VISITOR).count() == 1
    with pytest.raises(LookupError):
        versions.open(2)

    versions.publish(2, feed)
    assert [
        versions.open(version).read(EVENT_FACT).count() for version in (1, 2, None)
    ] == [1, 3, 3]


@pytest.mark.parametrize("order", [("early", "late"), ("late", "early")])
def test_merges_are_order_independent_and_idempotent(
    spark, make_tables, tmp_path, order
):
    batches = {
        "early": [
            make_play_row(1, percent=0.1, city="Old"),
            make_play_row(2, time="2026-04-03T00:00:00Z", city="Newest"),
        ],
        "late": [
            make_play_row(
                1,
                time="2026-04-02T10:00:00Z",
                percent=None,
                city="Late",
                fetched="2026-04-20T08:00",
            )
        ],
    }
    events = MergedEventFact(spark, str(tmp_path / "events"))
    visitors = UpsertedVisitorDimension(spark, str(tmp_path / "dim"))
    for batch_name in (*order, order[0]):
        tables = make_tables(play_events=batches[batch_name])
        events.merge(tables.plays, get_latest_videos(tables.metadata))
        visitors.upsert(tables.plays)
    assert_same_rows(
        events.read()
        .where("event_key = '1'")
        .select("date", "watched_percent_visitor", "first_fetched_at"),
        [(APRIL_2, None, parse_utc("2026-04-02T08:00"))],
    )
    assert_same_rows(
        visitors.read().select("city", "first_seen_at"),
        [("Newest", parse_utc("2026-04-01T10:00"))],
    )


def test_interrupted_refresh_recovers_without_duplicates_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    gold_dir = str(tmp_path / "gold")
    write_rows(
        tmp_path / "media_stats.parquet", STATS, [stats(), stats(day="2026-04-02")]
    )
    interrupted_fact = IncrementalDailyFact(spark, gold_dir)
    for i, percent in enumerate([0.0, 0.3, 0.9]):
        write_rows(
            tmp_path / f"play_events.parquet/{i}.parquet",
            PLAYS,
            [make_play_row(i, percent=percent)],
        )
        interrupted_fact.refresh(tables)
        interrupted_fact.log.write = lambda *_: None

    daily_fact = IncrementalDailyFact(spark, gold_dir)
    for _ in range(2):
        daily_fact.refresh(tables)
    assert_same_rows(
        daily_fact.read().drop("file_path"),
        build_daily_fact(get_latest_stats(tables.stats), tables.plays),
    )
    assert daily_fact.fact.live_folders() == [
        "batch=0/date=2026-04-02",
        "batch=1/date=2026-04-01",
    ]


def test_incremental_refresh_includes_plays_with_equal_or_older_fetch_time(
    spark, make_data, tmp_path
):
    fetch_times = ["2026-04-25T08:00", "2026-04-25T08:00", "2026-04-02T08:00"]
    plays = [
        make_play_row(n, visitor=f"p{n}", percent=n / 4, fetched=fetched_at)
        for n, fetched_at in enumerate(fetch_times)
    ]
    data_dir = make_data(media_stats=[stats()])
    for num_plays in (1, 2, 3):
        write_rows(Path(data_dir, "play_events.parquet"), PLAYS, plays[:num_plays])
        fact_df = jobs.daily_fact_incremental_refresh(spark, data_dir, str(tmp_path))
        assert_same_rows(
            fact_df.select("visitor_count_daily", "avg_watched_percent_daily"),
            [(num_plays, (num_plays - 1) / 8)],
        )


def test_upsert_writes_only_visitors_in_batch(spark, make_tables, tmp_path):
    visitors = UpsertedVisitorDimension(spark, str(tmp_path))
    visitors.upsert(
        make_tables(
            play_events=[make_play_row(n, visitor=f"p{n}") for n in range(50)]
        ).plays
    )
    visitors.upsert(
        make_tables(play_events=[make_play_row("again", visitor="p7")]).plays
    )
    assert (visitors.read().count(), spark.read.parquet(str(tmp_path)).count()) == (
        50,
        51,
    )


def test_reprocess_date_range_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_sorted_rows(
        jobs.reprocess_date_range(spark, odd_dir, str(tmp_path))
    )
    assert_same_rows(
        jobs.reprocess_date_range(spark, odd_dir, str(tmp_path)), first_run_rows
    )


def test_diff_table_pairs_rows_within_each_key(spark):
    def make_daily_fact_df(*rows):
        partial_df = spark.createDataFrame(
            rows,
            "media_id string, load_count_daily long, avg_watched_percent_daily double",
        )
        return spark.createDataFrame([], DAILY_FACT.schema).unionByName(
            partial_df, allowMissingColumns=True
        )

    before_df = make_daily_fact_df(
        ("a", 1, 0.3),
        ("a", 1, 0.3),
        ("a", 2, None),
        (None, 1, None),
        ("gone", 1, 0.1),
        ("b", 1, 0.5),
    )
    after_df = make_daily_fact_df(
        ("a", 1, 0.3 + 1e-12),
        ("a", 2, 0.0),
        ("a", 3, None),
        ("a", 4, None),
        (None, 1, None),
        ("b", 1, 0.5001),
    )
    assert_same_rows(
        diff_table(
            DAILY_FACT, before_df, after_df.union(make_daily_fact_df(("new", 0, 0.0)))
        ),
        [(DAILY_FACT.name, 6, 7, 2, 1, 3, 2)],
    )


def test_swapping_versions_swaps_added_and_removed_counts(spark, odd_dir, tmp_path):
    versions = GoldVersions(spark, str(tmp_path))
    versions.publish(1, Feed.of(Tables(spark, odd_dir, before=date(2026, 4, 17))))
    versions.publish(2, Feed.of(Tables(spark, odd_dir)))
    forward_diff_df, reverse_diff_df, self_diff_df = (
        jobs.gold_version_changes(spark, odd_dir, str(tmp_path), *pair)
        for pair in [(1, 2), (2, 1), (2, 2)]
    )
    swapped_columns = [
        "table_name",
        "rows_after",
        "rows_before",
        "removed",
        "added",
        "changed",
        "unchanged",
    ]
    assert_same_rows(reverse_diff_df.select(*swapped_columns), forward_diff_df)
    assert_same_rows(
        self_diff_df.select("table_name", "unchanged"),
        forward_diff_df.select("table_name", "rows_after"),
    )


def test_serving_batches_are_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_sorted_rows(
        jobs.serving_current_tables(spark, odd_dir, str(tmp_path)).where("batch = 3")
    )
    assert_same_rows(
        jobs.serving_current_tables(spark, odd_dir, str(tmp_path)).where("batch = 3"),
        first_run_rows,
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_fact_incremental_refresh,
        jobs.fact_events_merge,
        jobs.dim_visitor_upsert,
    ],
)
def test_incremental_job_is_idempotent_after_failed_commit(
    spark, odd_dir, tmp_path, job
):
    original_write = CommitLog.write

    def fail_incremental_commit(log, commit_number, payload):
        if commit_number == 1 and log.folder.endswith("_commits"):
            raise OSError("made-up stop")
        original_write(log, commit_number, payload)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up stop"
    ):
        patch.setattr(CommitLog, "write", fail_incremental_commit)
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)),
            run_sql(odd_dir, get_sql_definition(job)),
        )


def test_serving_views_match_channel_summary_and_previews(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            jobs.serving_views(spark, odd_dir, str(tmp_path), "odd_gold").count() == 4
        )
    serving = ServingDatabase(spark, "odd_gold")
    assert_same_rows(serving.channel_summary(), jobs.channel_summary(spark, odd_dir))

    for gold_dir in (str(tmp_path), None):
        previews_df = spark.createDataFrame(
            jobs.gold_previews(spark, odd_dir, gold_dir).toArrow()
        )
        for table in STAR_TABLES:
            table_preview_df = previews_df.where(col("view_name") == table.name)
            unmatched_rows = to_sorted_rows(serving.view(table.name))
            assert sorted(row.position for row in table_preview_df.collect()) == list(
                range(1, min(len(unmatched_rows), 10) + 1)
            )
            for row in to_sorted_rows(
                table_preview_df.select(
                    from_json("row_json", table.schema).alias("row")
                ).select("row.*")
            ):
                unmatched_rows.remove(row)
