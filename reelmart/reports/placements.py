"""Player placement reports by embedding site, page and ad campaign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if, try_divide

from reelmart.functions.engagement import is_completed, valid_percent_viewed
from reelmart.functions.urls import (
    extract_host,
    strip_query_and_fragment,
    normalize_tracking_tag,
    extract_query_parameter,
)
from reelmart.operators.keyed import most_frequent
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import get_latest_spend, get_latest_plays


def _reach_aggregates() -> list[Column]:
    return [
        count("*").alias("plays"),
        count_distinct("visitor_key").alias("visitors"),
        count_distinct("media_id").alias("videos"),
    ]


def aggregate_by_site(plays: DataFrame) -> DataFrame:
    """Count plays, visitors, videos and pages per embedding host, and find its most played page."""
    page_stats = (
        plays.where("embed_url IS NOT NULL")
        .groupBy(strip_query_and_fragment("embed_url").alias("page"))
        .count()
        .groupBy(extract_host("page").alias("host"))
        .agg(
            count("*").alias("pages"),
            most_frequent("page", "count").alias("top_page"),
            F.max("count").alias("top_page_plays"),
        )
    )
    host_stats = plays.groupBy(extract_host("embed_url").alias("host")).agg(
        *_reach_aggregates()
    )
    return host_stats.join(page_stats, "host", "left").fillna(0)


def aggregate_by_campaign(plays: DataFrame) -> DataFrame:
    """Aggregate reach and engagement by the embed URL's UTM source and campaign."""
    utm_cols = [
        extract_query_parameter("embed_url", name).alias(name)
        for name in ("utm_source", "utm_campaign")
    ]
    return plays.groupBy(*utm_cols).agg(
        *_reach_aggregates(),
        avg(valid_percent_viewed()).alias("avg_percent"),
        count_if(is_completed()).alias("completions"),
    )


def compute_campaign_costs(
    ad_spend: DataFrame, plays: DataFrame, tracked_videos: DataFrame
) -> DataFrame:
    """Compute cost per play and per completion by account and campaign, using spend net of credits.

    Campaign names differ between billing data and URLs, so both go through `normalize_tracking_tag`.
    Untagged plays fall under `(none)`. Spend lines and plays are deduplicated to their latest fetch, and
    only tracked videos map to an account. A cost is null if spend is missing or its denominator is zero.
    """
    spend_lines = get_latest_spend(ad_spend).withColumn(
        "campaign", normalize_tracking_tag("campaign")
    )
    campaign_spend = spend_lines.groupBy("account_id", "campaign").agg(
        (F.sum("spend_cents") / 100).alias("spend")
    )

    campaign_tag = extract_query_parameter("embed_url", "utm_campaign").alias("tag")
    latest_plays = get_latest_plays(
        plays, "media_id", campaign_tag, is_completed().alias("completed")
    )
    video_totals = latest_plays.groupBy("media_id", "tag").agg(
        count("*").alias("plays"), count_if("completed").alias("ends")
    )
    campaign_totals = (
        lookup(video_totals, tracked_videos, ["media_id"], "inner")
        .groupBy("account_id", normalize_tracking_tag("tag").alias("campaign"))
        .agg(F.sum("plays").alias("plays"), F.sum("ends").alias("completions"))
    )
    joined = campaign_spend.join(
        campaign_totals, ["account_id", "campaign"], "full"
    ).fillna(0, ["plays", "completions"])
    return joined.withColumns(
        {
            "cost_per_play": try_divide("spend", "plays"),
            "cost_per_completion": try_divide("spend", "completions"),
        }
    )
