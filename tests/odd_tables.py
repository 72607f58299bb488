"""Small synthetic input tables covering malformed values, duplicates and data skew."""

import json
from random import Random

from tests import made_up
from tests.made_up import (
    call,
    make_daily_stats,
    make_metadata_response,
    make_event,
    make_raw_file_row,
)

DAYS = [
    "2026-03-06",
    "2026-04-02",
    "2026-04-16",
    "2026-04-17",
    "2026-04-24",
    "2026-04-27",
]
FETCH_TIMESTAMPS = [
    "2026-04-03T08:00",
    "2026-04-16T23:59:59.999999",
    "2026-04-17T00:00",
    "2026-04-25T08:00",
    "2026-04-29T08:00",
]
TIMES_OF_DAY = [
    "10:00:00Z",
    "10:00:00.5",
    "10:01:00Z",
    "10:31:00Z",
    "11:01:00.001Z",
    "23:50:00-05:00",
    "00:10:00+05:45",
]
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2026-02-30T10:00:00Z",
    "2026-04-02T25:00:00Z",
    "2026-04-02",
    " 2026-04-02",
    "2026",
]
VIDEOS = ["v1", "v2", "v3", "0123", "V1", "unlisted", "a/b c%2F", "é😀", "", None]
TITLES = [
    "Gap Facebook ad",
    "gap  YOUTUBE ad ",
    "YouTube and facebook",
    "Face book",
    "Ünï 😀",
    "",
    None,
]
PERCENTS = [0.0, 0.25, 0.35, 0.5, 0.5, 0.123, 0.75, 0.95, 1.0, 57.0, -1.0, None]
URLS = [
    "https://shop.example/a?utm_source=Mail&utm_campaign=x&utm_source=no",
    "HTTPS://Shop.example:8443/A#?utm_source=hidden",
    "http://blog.example/ü?xutm_source=no&utm_campaign=",
    "https://blog.example/line\nbreak?utm_source=a=b?c",
    " https://padded.example/",
    "https:///no-host",
    "android-app://player",
    "",
    None,
]
CAMPAIGNS = [
    "x",
    " X ",
    "%78",
    "a+b",
    "A%20b",
    "%C3%9C",
    "ü",
    "50%off%20",
    "%ff",
    "%+1",
    "",
    "%20",
]
CORRUPT_PAYLOADS = [
    "",
    '[{"event_key": "cut',
    "<html>busy</html>",
    "[1, 2]",
    "[{}, null]",
    "null",
    '{"a": 1} trailing',
    "[[]]",
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "play_events": _add_duplicates(_generate_plays(rng)),
        "media_stats": _add_duplicates(_generate_stats(rng)),
        "media_metadata": _add_duplicates(_generate_metadata(rng)),
        "raw_files": _add_duplicates(_generate_raw_files(rng)),
        "api_responses": _add_duplicates(_generate_api_calls(rng)),
        "ad_spend": _add_duplicates(_generate_spend(rng)),
        "tracked_media": made_up.tracked(
            v1=1, v2=1, v3=2, gone=2, V1=3, unlisted=4, **{"0123": 5}
        )
        * 2,
        "ingest_watermarks": made_up.make_watermark_rows(
            {
                1: " 2026-05-07\r\n",
                2: "2026-05-07",
                3: "2026-05-09",
                4: "2026-13-01",
                9: "2026-05-07",
            }
        ),
    }


def _add_duplicates(rows: list[dict]) -> list[dict]:
    """Duplicate every ninth row, and add skew by repeating the first until it is about a third of the table."""
    return rows + rows[::9] + rows[:1] * (len(rows) // 2)


def _generate_spend(rng: Random) -> list[dict]:
    return [
        made_up.make_spend_row(
            account_id,
            campaign,
            rng.choice([1_250, 99, 0, -300, None]),
            day=rng.choice(DAYS[:2]),
            fetched=fetched_at,
        )
        for account_id in (1, 2, 9)
        for campaign in CAMPAIGNS
        for fetched_at in FETCH_TIMESTAMPS[:3]
    ]


def _generate_event(rng: Random, key, video_id: str | None, day: str) -> dict:
    device = {
        "browser": rng.choice(["Firefox", "", None]),
        "platform": rng.choice(["Linux", None]),
        "mobile": rng.choice([True, False, None]),
    }
    visitor = rng.choice(["busy"] * 12 + [f"p{i}" for i in range(22)] + ["", None])
    return make_event(
        key,
        video_id,
        visitor,
        (
            rng.choice(MALFORMED_TIMESTAMPS)
            if rng.random() < 0.1
            else f"{day}T{rng.choice(TIMES_OF_DAY)}"
        ),
        rng.choice(PERCENTS),
        embed_url=rng.choice(URLS),
        ip=rng.choice(["192.0.2.1"] * 4 + [f"home of {visitor}"[:10], "", None]),
        country=rng.choice(["DE", "US", None]),
        region=rng.choice(["North", "", None]),
        city=rng.choice(["Springfield", "", None]),
        user_agent_details=rng.choice([device, device, None]),
    )


def _generate_plays(rng: Random) -> list[dict]:
    burst_rows = [
        made_up.make_play_row(f"burst{n}", "v1", "busy", "2026-04-02T10:00:00Z", 0.0)
        for n in range(40)
    ]
    # Each delivery of an event is generated independently, so a redelivery can change any field.
    return burst_rows + [
        _generate_event(rng, key, rng.choice(["v1"] * 4 + VIDEOS), rng.choice(DAYS))
        | {"fetched_at": made_up.parse_utc(fetched_at)}
        for key in range(300)
        for fetched_at in rng.sample(FETCH_TIMESTAMPS, rng.choice([1, 1, 1, 2]))
    ]


def _generate_metrics(rng: Random) -> dict:
    return {
        "loads": rng.choice([0, 0, 32, 32, 70, 160, -8, None]),
        "plays": rng.choice([0, 1, 3, 3, 5, 90, -1, None]),
        "hours": rng.choice([0.0, 0.125, 1.005, -0.5, None]),
    }


def _generate_stats(rng: Random) -> list[dict]:
    days = [f"2026-04-{day_of_month}" for day_of_month in range(14, 26)]
    regular_rows = [
        made_up.stats(video_id, day, fetched=fetched_at, **_generate_metrics(rng))
        for video_id in VIDEOS[:6]
        for day in rng.sample(days, 10)
        for fetched_at in rng.sample(FETCH_TIMESTAMPS, rng.choice([1, 2]))
    ]
    inactive_rows = [
        made_up.stats("idle", day, loads=0, plays=0) for day in days[:4] + days[5:8]
    ]
    refetched_rows = [
        made_up.stats(
            "v1", DAYS[1], fetched=f"2026-04-05T08:{n:02}", **_generate_metrics(rng)
        )
        for n in range(40)
    ]
    path_mismatch_rows = [
        made_up.stats(
            day=rng.choice([*DAYS, "2026-02-30", "2026-4-2", None]),
            fetched=fetched_at,
            path=path,
        )
        for path in (
            "stats_by_date/media_id=v1/date=2026-04-20/stats_old.json",
            "stats.json",
            "media_id=/x.json",
        )
        for fetched_at in FETCH_TIMESTAMPS
    ]
    return regular_rows + inactive_rows + refetched_rows + path_mismatch_rows


def _generate_metadata(rng: Random) -> list[dict]:
    fetches = [
        (video_id, fetched_at)
        for video_id in VIDEOS[:5]
        for fetched_at in rng.sample(FETCH_TIMESTAMPS[:4], 3)
    ]
    fetches += [("v1", f"2026-04-02T10:{minute:02}") for minute in range(40)]
    created_timestamps = [
        "2026-04-15T23:00:00-05:00",
        "2026-03-01T00:00:00",
        "2026-06-01T00:00:00Z",
        "soon",
        None,
    ]
    historical_rows = [
        made_up.metadata(
            video_id,
            rng.choice(TITLES),
            rng.choice([90.0, 0.0, None]),
            rng.choice(created_timestamps),
            fetched=fetched_at,
        )
        for video_id, fetched_at in fetches
    ]
    return historical_rows + [
        made_up.metadata(video_id, title, fetched=FETCH_TIMESTAMPS[4])
        for video_id, title in zip(VIDEOS, TITLES[:2])
    ]


def _generate_raw_events(
    rng: Random, video_id: str, day: str, num_events: int
) -> list[dict]:
    schema_drift_fields = [
        {"percent_viewed": "0.5"},
        {"user_agent_details": {"mobile": "yes"}},
        {"new": {"a": [1], "b": None}},
    ]
    return [
        _generate_event(rng, rng.randrange(500), video_id, day)
        | rng.choice([{}] * 6 + schema_drift_fields)
        for _ in range(num_events)
    ]


def _generate_raw_files(rng: Random) -> list[dict]:
    rows = []
    for video_id in VIDEOS[:5]:
        for day in ("2026-05-01", "2026-05-08", "", "junk"):
            payloads_by_template = {
                "metadata/{}/metadata.json": [
                    make_metadata_response(
                        video_id, rng.choice(TITLES), rng.choice([60, "long"])
                    )
                ],
                "stats_by_date/{}/stats.json": [
                    make_daily_stats(day, **_generate_metrics(rng)),
                    make_daily_stats(day, loads="many"),
                ],
                "stats_by_date/{}/stats_old.json": [
                    [make_daily_stats("2026-04-30"), {}]
                ],
                "events/{}/events.json": [
                    _generate_raw_events(rng, video_id, "2026-05-01", num_events)
                    for num_events in (0, 3, 6)
                ],
                "events/{}/events.json.tmp": [[make_event("left over")]],
            }
            for path_template, well_formed_payloads in payloads_by_template.items():
                path = path_template.format(f"media_id={video_id}/date={day}")
                for hour in rng.sample(range(10, 20), rng.choice([0, 1, 2, 3])):
                    content = (
                        rng.choice(CORRUPT_PAYLOADS)
                        if rng.random() < 0.25
                        else rng.choice(well_formed_payloads)
                    )
                    rows.append(make_raw_file_row(path, content, f"2026-05-02T{hour}"))
    return rows + [
        make_raw_file_row(
            "stats_by_date/media_id=v2/date=2026-05-03/stats.json",
            make_daily_stats("2026-05-04"),
        ),
        make_raw_file_row(
            "events/_other/.hidden/lone.json", make_event("lone object", "v2")
        ),
        make_raw_file_row("events/too/deep/by/one.json", [make_event("unseen")]),
        make_raw_file_row(
            "Events/media_id=v1/date=2026-05-01/events.json", [make_event("unseen")]
        ),
    ]


def _generate_api_calls(rng: Random) -> list[dict]:
    def make_events_page(
        video_id: str, num_events: int, page_number: int, **kwargs
    ) -> dict:
        return call(
            video_id,
            "events",
            _generate_raw_events(rng, video_id, "2026-05-08", num_events),
            page=page_number,
            **kwargs,
        )

    wider_range = {"start": "2026-05-07", "end": "2026-05-09"}
    return [
        *made_up.make_valid_fetches("v2"),
        *made_up.make_valid_fetches("v3"),
        *made_up.make_valid_fetches("0123", start="2026-03-06"),
        *made_up.make_valid_fetches(
            "0123", "2026-05-09", start="2026-05-09", end="2026-05-09"
        ),
        *made_up.make_valid_fetches("unlisted", start="2026-03-06", end="2026-05-10"),
        *made_up.make_valid_fetches("a/b c%2F"),
        *made_up.make_valid_fetches("v2", **wider_range),
        call("v1", "metadata", None, status=None),
        call(
            "v1",
            "metadata",
            make_metadata_response("v1", "Now Facebook", "long", None),
            attempt=2,
        ),
        call(
            "v1",
            "stats",
            [
                make_daily_stats("2026-05-08", 1),
                make_daily_stats(None),
                make_daily_stats("2026-05-08", 32, 1),
            ],
        ),
        call("v1", "events", "slow down", status=429),
        make_events_page("v1", 100, 1, attempt=3),
        make_events_page("v1", 0, 2),
        make_events_page("v1", 5, 3),
        make_events_page("v3", 100, 1, **wider_range),
        make_events_page("v3", 5, 3, **wider_range),
        call("v3", "metadata", {}, **wider_range),
        call("v3", "stats", make_daily_stats("2026-05-09"), **wider_range),
        call("gone", "metadata", "not found", status=404),
        call("gone", "metadata", make_metadata_response("gone"), attempt=2),
        *[
            call("gone", "stats", "oops", status=503, attempt=attempt)
            for attempt in (1, 2, 3)
        ],
        call("gone", "stats", [make_daily_stats()], attempt=4),
        *[
            call(f"broken{i}", "events", body)
            for i, body in enumerate([*CORRUPT_PAYLOADS, None])
        ],
        call("V1", "metadata", json.dumps([make_metadata_response("V1")])),
    ]
