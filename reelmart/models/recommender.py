"""Item-to-item recommendations of unseen videos, based on consecutive views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from reelmart.functions.times import parse_timestamp
from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.operators.ordered import OrderedRows
from reelmart.plans.staging import get_valid_plays
from reelmart.settings import CANDIDATES_PER_TASK, task_count_for_rows
from reelmart.storage.folders import materialize

HALF_LIFE_DAYS = 7
POPULARITY_WEIGHT = 0.3

# Pseudocount added to each video's link total, so that a few coincidental links don't score highly.
PRIOR_LINKS = 5

# Ranked lists are split into chunks of this size, so one visitor's candidates can be generated across tasks.
OFFER_RUN = 1000

VISITOR_COLUMNS = ["visitor_key", "places"]


def recommend(plays: DataFrame, cutoff: date, size: int = 5) -> DataFrame:
    """Return up to `size` top-scoring videos that each visitor had not played before `cutoff`.

    A video's score is its recent popularity plus its strongest link from a video the visitor has seen.
    No links are pruned, but the top unseen videos must be in the first `seen + size` entries of the popularity
    ranking or of a seen video's neighbour list. Scoring only those candidates is equivalent to scoring all videos.
    """
    views = materialize(_aggregate_views(plays, cutoff))
    popularity = materialize(_rank_by_popularity(views))
    links = materialize(_build_item_links(views, popularity))
    candidate_limits = materialize(
        views.groupBy("visitor_key").agg((count("*") + size).alias("places"))
    )

    degrees = materialize(links.groupBy("media_id").agg(count("*").alias("degree")))
    enriched_views = lookup(
        lookup(views, candidate_limits, ["visitor_key"]), degrees, ["media_id"]
    )
    seen = materialize(
        enriched_views.selectExpr(
            *VISITOR_COLUMNS, "media_id", "least(places, coalesce(degree, 0)) AS wanted"
        )
    )
    popularity_requests = candidate_limits.withColumn("wanted", col("places"))
    popularity_scores = popularity.selectExpr(
        "place", "media_id AS neighbour", f"{POPULARITY_WEIGHT}D * share AS score"
    )
    candidates = (
        _generate_candidates(seen, links, "media_id")
        .union(_generate_candidates(popularity_requests, popularity_scores))
        .union(seen.selectExpr(*VISITOR_COLUMNS, "media_id", "NULL"))
    )
    estimated_rows = (
        seen.selectExpr("wanted + 1")
        .union(popularity_requests.select("wanted"))
        .groupBy()
        .sum()
        .first()[0]
        or 0
    )
    unseen = _filter_unseen(
        candidates,
        task_count_for_rows(plays.sparkSession, estimated_rows, CANDIDATES_PER_TASK),
    )
    recommendations = top_per_group(
        unseen, ["visitor_id"], [desc("score"), "media_id"], size
    )
    return recommendations.select("visitor_id", "rank", "media_id", "score")


def _aggregate_views(plays: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per visitor and video, with the first play's timestamp and the last play's recency weight."""
    played_at = coalesce(
        parse_timestamp("received_at"),
        expr("timestamp_seconds(86400L * unix_date(date))"),
    )
    recency_weight = F.pow(0.5, datediff(lit(cutoff), F.max("date")) / HALF_LIFE_DAYS)
    return (
        get_valid_plays(plays, "visitor_key", "media_id")
        .where(col("date") < cutoff)
        .groupBy("visitor_key", "media_id")
        .agg(
            F.min(played_at).alias("first_at"),
            greatest(recency_weight, lit(1e-9)).alias("freshness"),
        )
    )


def _rank_by_popularity(views: DataFrame) -> DataFrame:
    """Return each video's recency-weighted view `share`, its `trend` and its zero-based rank by share (`place`)."""
    total_weight, total_views = views.agg(_stable_sum("freshness"), count("*")).first()
    share = _stable_sum("freshness") / lit(total_weight)
    trend = share * total_views / count("*")
    videos = views.groupBy("media_id").agg(
        share.alias("share"), trend.alias("trend"), lit(0).alias("chart")
    )
    return _with_rank(videos, "chart", "share", "media_id").drop("chart")


def _build_item_links(views: DataFrame, popularity: DataFrame) -> DataFrame:
    """Score and rank each video's neighbours: the videos a visitor first played directly before or after it."""
    links = materialize(
        OrderedRows.by(views, ["visitor_key"], ["first_at", "media_id"])
        .with_previous()
        .rows()
        .where("previous IS NOT NULL")
        .selectExpr(
            "stack(2, media_id, previous.media_id, previous.media_id, media_id) AS (media_id, neighbour)"
        )
        .groupBy("media_id", "neighbour")
        .count()
    )
    totals = materialize(links.groupBy("media_id").agg(F.sum("count").alias("total")))
    neighbour_popularity = popularity.selectExpr(
        "media_id AS neighbour", "trend", "share"
    )
    score_sql = f"count * trend / (total + {PRIOR_LINKS}) + {POPULARITY_WEIGHT}D * share AS score"
    enriched_links = lookup(
        lookup(links, neighbour_popularity, ["neighbour"]), totals, ["media_id"]
    )
    return _with_rank(
        enriched_links.selectExpr("media_id", "neighbour", score_sql),
        "media_id",
        "score",
        "neighbour",
    )


def _with_rank(df: DataFrame, key: str, score: str, name: str) -> DataFrame:
    """Add `place`, the zero-based rank within each `key` by descending `score`, breaking ties by `name`."""
    ordered = OrderedRows.by(
        materialize(df.withColumn("falling", -col(score))), [key], ["falling", name]
    )
    return (
        ordered.with_preceding("place", F.sum, lit(1))
        .rows()
        .fillna({"place": 0})
        .drop("falling")
    )


def _generate_candidates(
    requests: DataFrame, rankings: DataFrame, *join_keys: str
) -> DataFrame:
    """Return the top `wanted` ranked entries per request. Entries are joined in chunks and exploded afterwards."""
    chunk_start = expr(f"place - place % {OFFER_RUN} AS run")
    entries = sort_array(collect_list(struct("place", "neighbour", "score"))).alias(
        "entries"
    )
    chunks = materialize(rankings.groupBy(*join_keys, chunk_start).agg(entries))
    chunk_requests = requests.where("wanted > 0").selectExpr(
        "*", f"explode(sequence(0, wanted - 1, {OFFER_RUN})) AS run"
    )
    explode_sql = f"inline(slice(entries, 1, int(least(wanted - run, {OFFER_RUN}))))"
    candidates = lookup(
        chunk_requests, chunks, [*join_keys, "run"], "inner"
    ).selectExpr(*VISITOR_COLUMNS, explode_sql)
    return candidates.selectExpr(*VISITOR_COLUMNS, "neighbour AS media_id", "score")


def _filter_unseen(candidates: DataFrame, num_partitions: int) -> DataFrame:
    """Keep the highest score per visitor and video, dropping videos marked as seen by a null score.

    Duplicates are rare within an input partition, so map-side aggregation would only waste memory.
    Candidates are repartitioned by visitor first, salted by video for visitors with long candidate lists.
    """
    salt = when(col("places") > OFFER_RUN, F.hash("media_id"))
    return (
        candidates.select(
            col("visitor_key").alias("visitor_id"),
            salt.alias("lane"),
            "media_id",
            "score",
        )
        .repartition(num_partitions, "visitor_id", "lane")
        .groupBy("visitor_id", "lane", "media_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_seen"))
        .where("NOT is_seen")
        .drop("lane", "is_seen")
    )


def _stable_sum(column: str) -> Column:
    """Sum `column` and round to single precision, so that summation order doesn't affect tie-breaking."""
    return F.sum(column).cast("float").cast("double")
