"""Test that models beat simple baselines on holdout dates without data leakage."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelmart import defaults
from reelmart.models import jobs, recommender
from reelmart.models.recommender import recommend
from reelmart.operators.keyed import top_per_group
from reelmart.settings import CANDIDATES_PER_TASK
from reelmart.sources.tables import Tables
from tests.brute_force import group_by_key
from tests.comparing import query_cleaned_inputs, assert_same_rows, to_sorted_rows
from tests.made_up import make_play_row, stats

CUTOFF = "DATE '2026-04-17'"
EXAMPLES_SQL = f"SELECT event_key, pct >= 0.95 FROM latest_plays WHERE pct IS NOT NULL AND day {{}} {CUTOFF}"
VIEWS_SQL = f"""
    SELECT DISTINCT visitor_key, media_id FROM plays
    WHERE visitor_key IS NOT NULL AND media_id IS NOT NULL AND day {{}} {CUTOFF}
"""


def test_completion_model(any_data):
    predictions = to_sorted_rows(jobs.play_completion_model(*any_data))
    assert_same_rows(
        [row[:2] for row in predictions],
        query_cleaned_inputs(any_data.data_dir, EXAMPLES_SQL.format(">=")),
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if len(predictions) >= 1000:
        base_rate = np.mean(
            [
                completed
                for _, completed in query_cleaned_inputs(
                    any_data.data_dir, EXAMPLES_SQL.format("<")
                )
            ]
        )
        completed, probability = np.array([row[1:] for row in predictions]).T
        assert np.mean((probability - completed) ** 2) < 0.98 * np.mean(
            (base_rate - completed) ** 2
        )


def test_return_model(any_data):
    labels_sql = f"""
        SELECT visitor_key, bool_or(day BETWEEN {CUTOFF} AND {CUTOFF} + 13)
        FROM plays WHERE visitor_key IS NOT NULL GROUP BY visitor_key HAVING min(day) < {CUTOFF}
    """
    predictions = to_sorted_rows(jobs.visitor_return_model(*any_data))
    assert_same_rows(
        [row[:2] for row in predictions],
        query_cleaned_inputs(any_data.data_dir, labels_sql),
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if len(predictions) >= 1000:
        negative_scores = sorted(
            probability for _, returned, probability in predictions if not returned
        )
        concordant_counts = np.searchsorted(
            negative_scores,
            [probability for _, returned, probability in predictions if returned],
        )
        assert concordant_counts.mean() / len(negative_scores) > 0.75


def test_forecast(any_data):
    daily_stats = query_cleaned_inputs(
        any_data.data_dir, "SELECT media_id, date, plays FROM daily_stats"
    )
    play_counts = {(video, day): count for video, day, count in daily_stats}
    forecasts = to_sorted_rows(jobs.daily_plays_forecast(*any_data))
    assert len(forecasts) == 7 * len(
        {video for video, day in play_counts if str(day) < "2026-04-24"}
    )
    errors, naive_errors = [], []
    for video, day, forecast, actual in forecasts:
        assert 0 <= forecast < math.inf
        assert actual == play_counts.get((video, day))
        if actual is not None:
            errors.append(abs(forecast - actual))
            naive_errors.append(
                abs(play_counts.get((video, day - timedelta(days=7)), 0) - actual)
            )
    assert len(errors) < 200 or sum(errors) < sum(naive_errors)


def test_recommendations(any_data):
    train_views, holdout_views = (
        query_cleaned_inputs(any_data.data_dir, VIEWS_SQL.format(operator))
        for operator in ("<", ">=")
    )
    audience_sizes = Counter(video for _, video in train_views)
    popularity_ranking = sorted(
        audience_sizes, key=lambda video: (-audience_sizes[video], video)
    )
    recs_by_visitor = group_by_key(
        (row[0], row[1:])
        for row in to_sorted_rows(jobs.video_recommendations(*any_data))
    )

    model_pairs, baseline_pairs = set(), set()
    for visitor, seen in group_by_key(train_views).items():
        unseen = [video for video in popularity_ranking if video not in seen]
        recs = sorted(recs_by_visitor.pop(visitor, []))
        assert [rank for rank, _, _ in recs] == list(range(1, len(unseen[:5]) + 1))
        assert recs == sorted(recs, key=lambda rec: -rec[2])
        assert len({video for _, video, _ in recs} & set(unseen)) == len(recs)
        model_pairs |= {(visitor, video) for _, video, _ in recs}
        baseline_pairs |= {(visitor, video) for video in unseen[:5]}
    assert not recs_by_visitor
    baseline_hits = len(baseline_pairs.intersection(holdout_views))
    assert (
        baseline_hits < 50
        or len(model_pairs.intersection(holdout_views)) >= baseline_hits
    )


def test_segments(any_data):
    features_sql = """
        SELECT visitor_key, count(*), count(DISTINCT day), avg(pct), avg((user_agent_details.mobile IS TRUE)::INT)
        FROM plays WHERE day IS NOT NULL AND visitor_key IS NOT NULL AND pct IS NOT NULL GROUP BY ALL
    """
    visitors = to_sorted_rows(jobs.visitor_segments(*any_data))
    assert_same_rows(
        [row[:-1] for row in visitors],
        query_cleaned_inputs(any_data.data_dir, features_sql),
    )
    if len(visitors) >= 100:
        segments = np.array([row[-1] for row in visitors])
        features = np.array(
            [
                [math.log(plays), math.log(days), *ratios]
                for _, plays, days, *ratios, _ in visitors
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        distances = np.array(
            [
                ((features - features[segments == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(5)
            ]
        )
        assert np.choose(segments, distances).sum() < 0.45 * (features**2).sum()
        assert np.mean(distances.argmin(axis=0) == segments) > 0.95


def test_invalid_traffic_flags_only_bot_and_its_ip(spark, make_data):
    human_plays = [
        make_play_row(
            f"{n}-{view}",
            f"v{view}",
            f"p{n}",
            f"2026-04-0{view + 1}T{8 + n % 12:02}:00:00Z",
            ip=f"home {n}",
        )
        for n in range(400)
        for view in range(1 + n % 3)
    ]
    bot_plays = [
        make_play_row(
            f"r{n}",
            f"v{n % 40}",
            "robot",
            f"2026-04-01T{n % 24:02}:00:{n % 60:02}Z",
            0.0,
            ip="192.0.2.9",
        )
        for n in range(300)
    ]
    anonymous_plays = [
        make_play_row("x", None, None, None, None),
        make_play_row("y", visitor="", time="junk", ip=""),
    ]
    scores_df = jobs.invalid_traffic_scores(
        spark,
        make_data(
            play_events=human_plays
            + bot_plays
            + anonymous_plays
            + human_plays[:1] * 500
        ),
    )
    flagged_df = scores_df.where("flagged").select("subject_type", "subject_id")
    assert_same_rows(flagged_df, [("visitor", "robot"), ("address", "192.0.2.9")])


def test_candidate_pruning_matches_exhaustive_scoring(spark, odd_dir):
    plays_df = Tables(spark, odd_dir).plays
    exhaustive_df = recommend(plays_df, defaults.CUTOFF, size=1_000)
    assert_same_rows(
        recommend(plays_df, defaults.CUTOFF, size=1), exhaustive_df.where("rank = 1")
    )


def test_scoring_partition_size_stays_bounded_as_visitor_count_grows(
    spark, monkeypatch
):
    session = spark.newSession()
    scored_dfs = []
    max_partition_sizes = []
    session.conf.set(CANDIDATES_PER_TASK.key, 2_000)
    monkeypatch.setattr(
        recommender,
        "top_per_group",
        lambda *args: scored_dfs.append(args[0]) or top_per_group(*args),
    )
    for num_visitors in (200, 800):
        plays_df = session.range(3 * num_visitors).selectExpr(
            "string(id div 3) AS visitor_key",
            "string(pmod(hash(id), 50)) AS media_id",
            "'2026-04-01' AS received_at",
        )
        assert recommend(plays_df, defaults.CUTOFF).count() == 5 * num_visitors
        max_partition_sizes.append(
            scored_dfs[-1]
            .groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_recommendations_do_not_depend_on_candidate_chunk_size(
    spark, odd_dir, monkeypatch
):
    plays_df = Tables(spark, odd_dir).plays
    expected = to_sorted_rows(recommend(plays_df, defaults.CUTOFF))
    monkeypatch.setattr(recommender, "OFFER_RUN", 2)
    assert_same_rows(recommend(plays_df, defaults.CUTOFF), expected)
