"""Test graph jobs against brute-force and direct linear algebra solutions."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from reelmart.graphs import jobs
from reelmart.graphs.co_viewing import co_viewed
from tests.brute_force import group_by_key, min_node_by_component
from tests.comparing import query_cleaned_inputs, assert_same_rows
from tests.made_up import parse_utc, metadata, make_play_row


def expected_households(data_dir: str) -> dict[str, str]:
    ip_visitor_pairs = query_cleaned_inputs(
        data_dir,
        "SELECT DISTINCT ip, visitor_key FROM plays WHERE visitor_key IS NOT NULL",
    )
    visitor_groups = [
        visitors
        for ip, visitors in group_by_key(ip_visitor_pairs).items()
        if ip and len(visitors) <= 20
    ]
    edges = [
        (visitor, min(visitors)) for visitors in visitor_groups for visitor in visitors
    ]
    return {
        visitor: visitor for _, visitor in ip_visitor_pairs
    } | min_node_by_component(edges)


def test_households(any_data):
    household_by_visitor = expected_households(any_data.data_dir)
    household_sizes = Counter(household_by_visitor.values())
    expected = [
        (visitor, household, household_sizes[household])
        for visitor, household in household_by_visitor.items()
    ]
    assert_same_rows(jobs.visitor_households(*any_data), expected)


def test_shared_ip_forms_household_only_up_to_twenty_visitors(spark, make_data):
    plays = [
        make_play_row(f"{size}-{n}", visitor=f"{size}-{n}", ip=f"192.0.2.{size}")
        for size in (20, 21)
        for n in range(size)
    ]
    households_df = jobs.visitor_households(spark, make_data(play_events=plays * 2))
    assert_same_rows(
        households_df.groupBy("household_size").count(), [(20, 20), (1, 21)]
    )


def test_household_reach(spark, odd_dir):
    household_by_visitor = expected_households(odd_dir)
    plays = query_cleaned_inputs(
        odd_dir,
        "SELECT channel, visitor_key FROM channel_plays WHERE visitor_key IS NOT NULL",
    )
    visitors_by_channel = defaultdict(list)
    for channel, visitor in plays:
        visitors_by_channel[channel].append(visitor)
        visitors_by_channel["All"].append(visitor)
    expected = []
    for channel, visitors in visitors_by_channel.items():
        num_households = len({household_by_visitor[visitor] for visitor in visitors})
        expected.append(
            (
                channel,
                len(visitors),
                len(set(visitors)),
                num_households,
                len(visitors) / num_households,
            )
        )
    assert_same_rows(jobs.household_reach(spark, odd_dir), expected)


def load_visitor_journeys(data_dir: str) -> list[list[tuple]]:
    """Return each visitor's plays as sorted (played_at, event_key, media_id, completed) tuples."""
    plays = query_cleaned_inputs(
        data_dir,
        "SELECT visitor_key, played_at, event_key, media_id, pct >= 0.95 FROM timed_plays WHERE media_id IS NOT NULL",
    )
    return [
        sorted(visitor_plays)
        for visitor_plays in group_by_key((row[0], row[1:]) for row in plays).values()
    ]


def test_journey_rank(any_data):
    transitions = [
        (source, target)
        for journey in load_visitor_journeys(any_data.data_dir)
        for (source_time, _, source, _), (target_time, _, target, _) in pairwise(
            journey
        )
        if source != target and target_time - source_time <= timedelta(minutes=30)
    ]
    index_by_video = {
        video: i
        for i, video in enumerate(
            {video for transition in transitions for video in transition}
        )
    }
    num_videos = len(index_by_video)
    counts = np.zeros((num_videos, num_videos), int)
    for source, target in transitions:
        counts[index_by_video[target], index_by_video[source]] += 1
    in_degree = counts.sum(axis=1)
    out_degree = counts.sum(axis=0)
    transition_matrix = np.where(
        out_degree, counts / np.maximum(out_degree, 1), np.ones(num_videos) / num_videos
    )
    scores = np.linalg.solve(
        np.eye(num_videos) - 0.85 * transition_matrix,
        np.full(num_videos, 0.15) / num_videos,
    )

    expected = zip(
        index_by_video, scores.tolist(), in_degree.tolist(), out_degree.tolist()
    )
    assert_same_rows(jobs.video_journey_rank(*any_data), expected, tolerance=1e-7)


def test_completion_probabilities(any_data):
    outcomes_by_video = defaultdict(list)
    for journey in load_visitor_journeys(any_data.data_dir):
        next_videos = [video for _, _, video, _ in journey[1:]] + [None]
        for (_, _, video, completed), next_video in zip(journey, next_videos):
            outcomes_by_video[video].append(completed or next_video)
            if completed:
                break
    num_videos = len(outcomes_by_video)
    transition_matrix = np.reshape(
        [
            outcomes.count(video) / len(outcomes)
            for outcomes in outcomes_by_video.values()
            for video in outcomes_by_video
        ],
        (num_videos, num_videos),
    )
    probabilities = np.linalg.solve(
        np.eye(num_videos) - transition_matrix,
        [
            outcomes.count(True) / len(outcomes)
            for outcomes in outcomes_by_video.values()
        ],
    )

    expected = [
        (video, len(outcomes), outcomes.count(True), probability)
        for (video, outcomes), probability in zip(
            outcomes_by_video.items(), probabilities
        )
    ]
    assert_same_rows(jobs.completion_path_value(*any_data), expected, tolerance=1e-7)


def test_cycle_without_completion_has_exactly_zero_probability(spark, make_data):
    plays = [make_play_row(f"{n:02}", "ab"[n % 2], "looper") for n in range(30)] + [
        make_play_row(40, "c"),
        make_play_row(41, "d", percent=1.0),
    ]
    path_values_df = jobs.completion_path_value(spark, make_data(play_events=plays))
    probabilities = dict(path_values_df.select("media_id", "success_chance").collect())
    assert probabilities == {
        "a": 0,
        "b": 0,
        "c": pytest.approx(1),
        "d": pytest.approx(1),
    }


@pytest.mark.parametrize("partners", [1, 2, 5])
def test_co_viewing_is_exact_regardless_of_crawler_pruning(large_spark, partners):
    rng = Random(partners)
    videos_per_visitor = [30, 25, 20, 15, 15, 8, 6] + [2] * 25
    views = [
        (f"v{n}", f"p{visitor}")
        for visitor, num_videos in enumerate(videos_per_visitor)
        for n in rng.sample(range(30), num_videos)
    ]
    audiences = group_by_key(views)
    expected = []
    for video, audience in audiences.items():
        overlaps = {
            other_video: len(audience & other_audience)
            for other_video, other_audience in audiences.items()
            if other_video != video and audience & other_audience
        }
        for rank, other_video in enumerate(
            sorted(overlaps, key=lambda media_id: (-overlaps[media_id], media_id))[
                :partners
            ],
            start=1,
        ):
            expected.append(
                (
                    video,
                    rank,
                    other_video,
                    overlaps[other_video],
                    overlaps[other_video] / len(audience | audiences[other_video]),
                )
            )
    plays_df = large_spark.createDataFrame(views, "media_id string, visitor_key string")
    assert_same_rows(co_viewed(plays_df, partners), expected)


def test_completion_probability_converges_to_one_on_bidirectional_chain(
    spark, make_data
):
    path = [*range(500), *range(498, 0, -1)] * 3
    plays = [
        make_play_row(f"{step:05}", f"v{video}", percent=float(step == len(path) - 1))
        for step, video in enumerate(path)
    ]
    probabilities_df = jobs.completion_path_value(
        spark, make_data(play_events=plays)
    ).select("success_chance")
    assert_same_rows(probabilities_df, [(1.0,)] * 500, tolerance=1e-6)


def test_costs_use_latest_fetch_of_each_spend_row_and_play(spark, make_data):
    def make_spend_row(channel, cents, campaign="spring", fetched="2026-04-02T08:00"):
        date_fields = {"date": date(2026, 4, 1), "fetched_at": parse_utc(fetched)}
        return {
            "account_id": 1,
            "channel": channel,
            "campaign": campaign,
            "spend_cents": cents,
            **date_fields,
        }

    spend = [
        make_spend_row("Youtube Ads", 900, fetched="2026-04-01T08:00"),
        *[make_spend_row("Youtube Ads", 700)] * 2,
        make_spend_row("youtube", -100),
    ]
    spend += [
        make_spend_row("Facebook", 500),
        make_spend_row("Newsletter", 50),
        make_spend_row("Newsletter", None, fetched="2026-04-03T08:00"),
    ]
    plays = [
        make_play_row(1, ip="home"),
        make_play_row(1, percent=0.95, ip="home", fetched="2026-04-03T08:00"),
        make_play_row(2, visitor="p2", ip="home"),
    ]
    plays += [make_play_row(3, visitor=None, percent=57.0), make_play_row(4, None)]
    costs_df = jobs.channel_cost_per_completion(
        spark, make_data(ad_spend=spend, play_events=plays, media_metadata=[metadata()])
    )
    expected = [
        ("YouTube", 6.0, 3, 1, 1, 2.0, 6.0, 6.0),
        ("Facebook", 5.0, 0, 0, 0, *[None] * 3),
    ]
    assert_same_rows(costs_df, [*expected, ("Unknown", None, 1, 0, 1, *[None] * 3)])
