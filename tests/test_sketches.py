"""Test sketch estimates against exact counts on the shared and edge-case datasets."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import hll_sketch_estimate, length

from reelmart.sketches import jobs, reach
from reelmart.sketches.heavy_urls import find_heavy_hitter_urls
from reelmart.sketches.similar_audiences import similar_audiences
from tests.brute_force import group_by_key
from tests.comparing import query_cleaned_inputs, to_sorted_rows


def assert_close_counts(
    estimated_rows: list[tuple], exact_rows: list[tuple], abs_tolerance: int
) -> None:
    """Assert that rows match, allowing the last column to differ by up to 5% or `abs_tolerance`."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=abs_tolerance)


def test_daily_visitors(any_data):
    exact_sql = """
        SELECT media_id, day, count(*) AS plays, count(DISTINCT visitor_key) AS visitors
        FROM plays WHERE day IS NOT NULL AND media_id IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        to_sorted_rows(jobs.approx_daily_visitors(*any_data)),
        query_cleaned_inputs(any_data.data_dir, exact_sql),
        2,
    )


def test_reach_rollup_for_every_period(any_data):
    exact_sql = """
        SELECT scope, period,
               CASE period WHEN 'all_time' THEN first_day ELSE date_trunc(period, day)::DATE END AS period_start,
               count(*) AS plays, count(DISTINCT visitor_key) AS reach
        FROM (SELECT *, min(day) OVER () AS first_day, unnest([channel, 'All']) AS scope
              FROM channel_plays WHERE day IS NOT NULL AND visitor_key IS NOT NULL),
             unnest(['week', 'month', 'all_time']) AS periods (period)
        GROUP BY ALL
    """
    assert_close_counts(
        to_sorted_rows(jobs.approx_reach_rollup(*any_data)),
        query_cleaned_inputs(any_data.data_dir, exact_sql),
        3,
    )


def test_hll_sketch_stays_small_at_high_cardinality(spark):
    sketch_df = (
        spark.range(300_000)
        .selectExpr("string(id) AS visitor_key")
        .agg(reach.visitor_sketch().alias("sketch"))
    )
    size_bytes, estimate = sketch_df.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).first()
    assert size_bytes < 17_000
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_watch_time_quantile_rank_error_is_within_half_a_percent(any_data):
    exact_sql = """
        SELECT channel, country, list(pct * duration_secs ORDER BY pct * duration_secs)
        FROM plays JOIN videos USING (media_id) WHERE pct IS NOT NULL AND duration_secs >= 0 GROUP BY ALL
    """
    watch_times_by_group = {
        (channel, country): watch_times
        for channel, country, watch_times in query_cleaned_inputs(
            any_data.data_dir, exact_sql
        )
    }
    for channel, country, num_plays, *estimates in to_sorted_rows(
        jobs.approx_watch_time_quantiles(*any_data)
    ):
        watch_times = watch_times_by_group.pop((channel, country))
        assert num_plays == len(watch_times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * num_plays), 1)
            max_rank = min(math.ceil((quantile + 0.005) * num_plays), num_plays)
            assert watch_times[min_rank - 1] <= estimate <= watch_times[max_rank - 1]
    assert not watch_times_by_group


def assert_heavy_hitter_urls(heavy_hitters: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {url for url, *_ in heavy_hitters} >= {
        url for url, count in exact_counts.items() if count >= 0.002 * total
    }
    for url, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact_counts[url] >= 0.001 * total
        assert abs(estimate - exact_counts[url]) <= total // 2000


def test_heavy_hitter_urls(any_data):
    exact_counts = query_cleaned_inputs(
        any_data.data_dir,
        "SELECT embed_url, count(*) FROM plays WHERE embed_url IS NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitter_urls(
        to_sorted_rows(jobs.approx_heavy_embed_urls(*any_data)),
        Counter(dict(exact_counts)),
    )


def test_heavy_hitter_urls_are_found_in_uniform_and_bursty_traffic(spark):
    url_expr = "CASE WHEN id % 500 = 0 THEN 'spread' WHEN id < 130 OR id % 2500 = 1 THEN 'at once' ELSE string(id) END"
    plays_df = spark.range(60_000, numPartitions=3).selectExpr(
        f"{url_expr} AS embed_url"
    )
    heavy_hitters = to_sorted_rows(find_heavy_hitter_urls(plays_df))
    assert len(heavy_hitters) == 2
    assert_heavy_hitter_urls(
        heavy_hitters, Counter(plays_df.toArrow()["embed_url"].to_pylist())
    )


def find_similar_pairs(views: list[tuple]) -> set[tuple]:
    audiences = sorted(group_by_key(views).items())
    pairs = [
        (a, b, len(x & y) / len(x | y), len(x), len(y))
        for (a, x), (b, y) in combinations(audiences, 2)
    ]
    return {pair for pair in pairs if pair[2] >= 0.2}


def test_similar_audiences(any_data):
    views = [
        view
        for view in query_cleaned_inputs(
            any_data.data_dir, "SELECT media_id, visitor_key FROM plays"
        )
        if None not in view
    ]
    assert set(
        to_sorted_rows(jobs.approx_similar_audiences(*any_data))
    ) == find_similar_pairs(views)


def test_similar_audiences_exceeding_signature_size_or_containing_only_crawlers(
    large_spark,
):
    visitor_ranges = {
        "a": range(3000),
        "b": range(1900, 4900),
        "c": range(4500, 7500),
        "inside": range(700),
    }
    views = [
        (video, str(visitor))
        for video, visitors in visitor_ranges.items()
        for visitor in visitors
    ]
    views += [
        (video, crawler)
        for video in [*visitor_ranges, *"uvwxyz"]
        for crawler in ("crawler 1", "crawler 2")
    ]
    actual_df = similar_audiences(
        large_spark.createDataFrame(views, "media_id string, visitor_key string")
    )
    assert set(to_sorted_rows(actual_df)) == find_similar_pairs(views)
