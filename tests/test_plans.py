"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from reelmart.plans.staging import get_latest_stats
from reelmart.plans.star import DAILY_FACT, EVENT_FACT, Feed
from reelmart.reports import jobs as reports
from reelmart.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)


def test_daily_fact_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(DAILY_FACT.plan(Feed.of(Tables(spark, small_dir))))
    assert (
        "struct<media_id:string,visitor_key:string,received_at:string,percent_viewed:double>"
        in plan
    )


def test_small_dimension_is_broadcast_without_shuffling_plays(
    spark, small_dir, plan_of
):
    plan = plan_of(EVENT_FACT.plan(Feed.of(Tables(spark, small_dir))))
    assert "BroadcastHashJoin" in plan
    assert ["hashed_id" in keys for keys in extract_shuffle_keys(plan)] == [True]


def test_large_dimension_uses_salted_join_instead_of_broadcast(
    large_spark, small_dir, plan_of
):
    plan = plan_of(EVENT_FACT.plan(Feed.of(Tables(large_spark, small_dir))))
    assert "Broadcast" not in plan
    assert sum("_salt" in keys for keys in extract_shuffle_keys(plan)) == 2


def test_stats_are_partially_deduplicated_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_stats(Tables(spark, small_dir).stats)
    )


def test_sessionization_shuffles_once_by_play_and_once_by_visitor(
    spark, small_dir, plan_of
):
    assert (
        len(extract_shuffle_keys(plan_of(reports.viewing_sessions(spark, small_dir))))
        == 2
    )
