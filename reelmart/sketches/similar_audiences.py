"""Find video pairs with overlapping audiences using a set similarity join (Xiao et al., WWW 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    sort_array,
    zeroifnull,
)

from reelmart.operators.lookup import lookup
from reelmart.plans.audiences import Audiences
from reelmart.storage.folders import materialize

PAIR_COLUMNS = ["media_id_a", "media_id_b", "audience_a", "audience_b"]

# Tolerance on the pruning bounds, so floating-point error can't exclude a pair exactly at the threshold.
EPSILON = 1e-9


def similar_audiences(plays: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Return all video pairs whose audience Jaccard similarity is at least `threshold`, with its exact value.

    Uses prefix filtering with visitors ordered by ascending frequency. Narrow (low-degree) visitors
    generate candidate pairs directly. A wide (high-degree) visitor is only needed for pairs that
    share no rarer visitor, and generates one only if both videos have enough remaining visitors to
    reach the threshold. This prunes pairs that are connected only by a crawler.
    """
    audiences = Audiences.of(plays)
    narrow_views = audiences.views.where("breadth IS NULL")
    narrow_views = lookup(narrow_views, audiences.videos, ["media_id"]).withColumn(
        "left", col("audience")
    )
    wide_views = audiences.widest_first().with_preceding("left", F.sum, lit(1)).rows()
    wide_views = lookup(
        wide_views.withColumn("left", zeroifnull("left") + 1),
        audiences.videos,
        ["media_id"],
    )
    # Matching a larger audience requires more overlap, so the smaller side of a pair can use a shorter prefix.
    prefixes = materialize(
        narrow_views.unionByName(wide_views).where(
            col("left") >= threshold * col("audience") - EPSILON
        )
    )
    short_prefixes = prefixes.where(
        _meets_jaccard_threshold(col("left"), 2 * col("audience"), threshold)
    )

    size_sum = col("audience_a") + col("audience_b")
    candidates = materialize(
        lookup(
            _suffix_columns(prefixes, "b"),
            _suffix_columns(short_prefixes, "a"),
            ["visitor_key"],
            "inner",
        )
        .where(
            "audience_a < audience_b OR audience_a = audience_b AND media_id_a < media_id_b"
        )
        .where(_meets_jaccard_threshold(least("left_a", "left_b"), size_sum, threshold))
        .groupBy(
            *PAIR_COLUMNS,
            least("wide_visitors_a", "wide_visitors_b").alias("wide_at_most"),
        )
        .agg(count_if(isnull("breadth_a")).alias("narrow"))
        .where(
            _meets_jaccard_threshold(
                col("narrow") + col("wide_at_most"), size_sum, threshold
            )
        )
    )
    overlap = col("narrow") + zeroifnull("count")
    sorted_pair = sort_array(
        array(
            *[
                expr(f"(media_id_{side} AS id, audience_{side} AS size)")
                for side in "ab"
            ]
        )
    )
    return (
        candidates.join(
            _match_wide_visitors(candidates, audiences.views), PAIR_COLUMNS[:2], "left"
        )
        .select(
            sorted_pair[0]["id"].alias("media_id_a"),
            sorted_pair[1]["id"].alias("media_id_b"),
            (overlap / (size_sum - overlap)).alias("approx_similarity"),
            sorted_pair[0]["size"].alias("audience_a"),
            sorted_pair[1]["size"].alias("audience_b"),
        )
        .where(col("approx_similarity") >= threshold)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: float
) -> Column:
    return overlap >= threshold / (1 + threshold) * size_sum - EPSILON


def _suffix_columns(views: DataFrame, suffix: str) -> DataFrame:
    return views.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in views.columns if name != "visitor_key"}
    )


def _match_wide_visitors(candidates: DataFrame, views: DataFrame) -> DataFrame:
    """Count each pair's shared wide visitors by semi-joining the smaller audience to the larger one."""
    wide_views = views.where("breadth IS NOT NULL").drop("breadth")
    return (
        lookup(
            _suffix_columns(wide_views, "a"),
            candidates.select(*PAIR_COLUMNS[:2]),
            ["media_id_a"],
            "inner",
        )
        .join(_suffix_columns(wide_views, "b"), ["media_id_b", "visitor_key"], "semi")
        .groupBy(*PAIR_COLUMNS[:2])
        .count()
    )
