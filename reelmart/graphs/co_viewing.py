"""Top co-viewed videos for each video, ranked by exact shared visitor counts over all visitors.

A self-join on visitor is cheap for typical viewers, but monitoring bots that play the whole catalogue
would make it quadratic. To avoid this, each video's high-degree visitors are sorted by descending degree
and a prefix of that list (the `beginning` column) is handled separately: the longest prefix shared by
enough other videos to fill the video's ranking.

* Visitors outside the prefix are joined to all their views, and the resulting pairs are counted.
* A candidate that shares none of those visitors shares at most the prefix, and enough videos share all
  of it. So only the smallest IDs among them can rank, and one search covers all videos with that prefix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, desc, lit, max_by, struct, xxhash64

from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.plans.audiences import Audiences
from reelmart.storage.folders import materialize

PAIR_KEYS = ["media_id", "other_media_id"]
PREFIX_MATCH_KEYS = ["beginning", "other_media_id"]


def co_viewed(plays: DataFrame, size: int = 5) -> DataFrame:
    """Return each video's top `size` co-viewed videos by shared visitors, with their Jaccard similarity."""
    audiences = Audiences.of(plays)
    prefix_views = _build_prefix_views(audiences, size)
    other_views = audiences.views.selectExpr(
        "visitor_key", "media_id AS other_media_id", "breadth"
    )

    non_prefix_views = lookup(
        audiences.views,
        prefix_views.select("media_id", "visitor_key"),
        ["media_id", "visitor_key"],
        "anti",
    )
    co_views = lookup(
        other_views,
        materialize(non_prefix_views.drop("breadth")),
        ["visitor_key"],
        "inner",
    )
    prefixes = prefix_views.groupBy("media_id").agg(
        max_by(struct("beginning", "visitor_key"), "depth").alias("last")
    )
    prefixes = materialize(prefixes.select("media_id", "last.*"))
    pairs = co_views.groupBy(*PAIR_KEYS).agg(count("*").alias("paired"))
    pairs = materialize(lookup(pairs, prefixes.drop("visitor_key"), ["media_id"]))

    overlaps = _count_prefix_overlaps(
        prefixes, prefix_views, pairs, other_views.where("breadth IS NOT NULL")
    )
    top_overlaps = materialize(
        _top_co_viewed(overlaps, "beginning", size + 1).drop("rank")
    )
    pair_totals = lookup(pairs, overlaps, PREFIX_MATCH_KEYS).selectExpr(
        *PAIR_KEYS, "paired + zeroifnull(shared_visitors)"
    )
    prefix_matches = lookup(prefixes, top_overlaps, ["beginning"], "inner").select(
        *PAIR_KEYS, "shared_visitors"
    )
    candidates = prefix_matches.union(pair_totals).where("media_id != other_media_id")
    scored = candidates.groupBy(*PAIR_KEYS).agg(
        F.max("shared_visitors").alias("shared_visitors")
    )

    ranked = _top_co_viewed(scored, "media_id", size)
    for side in ("", "other_"):
        audience_sizes = audiences.videos.selectExpr(
            f"media_id AS {side}media_id", f"audience AS {side}audience"
        )
        ranked = lookup(ranked, audience_sizes, [f"{side}media_id"])
    jaccard = (
        "shared_visitors / (audience + other_audience - shared_visitors) AS jaccard"
    )
    return ranked.selectExpr(
        "media_id", "rank", "other_media_id", "shared_visitors", jaccard
    )


def _build_prefix_views(audiences: Audiences, size: int) -> DataFrame:
    """Return the views in each video's prefix, with their `depth` and the ID of the prefix they end (`beginning`)."""
    ordered = audiences.widest_first().with_preceding(
        "before", bit_xor, xxhash64("visitor_key")
    )
    ordered = (
        ordered.with_preceding("depth", F.sum, lit(1))
        .rows()
        .fillna(0, ["before", "depth"])
    )
    prefix_id_expr = "concat(before, ' ', visitor_key) AS beginning"
    entries = materialize(
        ordered.selectExpr("media_id", "visitor_key", "depth", prefix_id_expr)
    )
    frequent_prefixes = (
        entries.groupBy("beginning")
        .count()
        .where(f"count > {size}")
        .select("beginning")
    )
    return materialize(lookup(entries, frequent_prefixes, ["beginning"], "semi"))


def _count_prefix_overlaps(
    prefixes: DataFrame,
    prefix_views: DataFrame,
    pairs: DataFrame,
    high_degree_views: DataFrame,
) -> DataFrame:
    """Count the visitors that each prefix shares with each of its candidate videos.

    Candidates are the videos watched by the prefix's last visitor, plus those already paired with
    a video that has the prefix.
    """
    representatives = prefixes.groupBy("beginning", "visitor_key").agg(
        F.min("media_id").alias("media_id")
    )
    last_visitor_views = lookup(
        high_degree_views, representatives.drop("media_id"), ["visitor_key"], "inner"
    )
    candidates = (
        last_visitor_views.select(*PREFIX_MATCH_KEYS)
        .union(pairs.select(*PREFIX_MATCH_KEYS).dropna())
        .distinct()
    )
    members = (
        prefix_views.select("media_id", "visitor_key")
        .join(representatives.drop("visitor_key"), "media_id")
        .drop("media_id")
    )
    candidate_views = lookup(candidates, members, ["beginning"], "inner")
    shared_views = candidate_views.join(
        high_degree_views, ["other_media_id", "visitor_key"], "semi"
    )
    return materialize(
        shared_views.groupBy(*PREFIX_MATCH_KEYS).agg(
            count("*").alias("shared_visitors")
        )
    )


def _top_co_viewed(candidates: DataFrame, key: str, size: int) -> DataFrame:
    return top_per_group(
        candidates, [key], [desc("shared_visitors"), "other_media_id"], size
    )
