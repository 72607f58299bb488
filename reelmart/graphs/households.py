"""Households: connected components of visitors who share IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, expr, lit

from reelmart.operators.components import connected_components
from reelmart.operators.keyed import top_per_group
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import with_channel
from reelmart.storage.folders import materialize


def assign_households(plays: DataFrame, max_visitors_per_ip: int = 20) -> DataFrame:
    """Return each visitor with their household's ID (its smallest visitor key) and size.

    An IP with more than `max_visitors_per_ip` visitors is treated as an office or carrier gateway and adds no edges.
    """
    identified_plays = plays.where("visitor_key IS NOT NULL")
    members = connected_components(
        materialize(_build_shared_ip_edges(identified_plays, max_visitors_per_ip))
    )
    households = members.groupBy("component").agg(
        F.min("node").alias("household_id"), count("*").alias("household_size")
    )
    return (
        identified_plays.selectExpr("visitor_key AS node")
        .distinct()
        .join(lookup(members, households, ["component"]), "node", "left")
        .selectExpr(
            "node AS visitor_id",
            "coalesce(household_id, node) AS household_id",
            "coalesce(household_size, 1) AS household_size",
        )
    )


def compute_channel_reach(
    plays: DataFrame, metadata: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute visitor reach, household reach and play frequency per channel, plus an `All` total."""
    per_visitor = (
        with_channel(plays, metadata)
        .groupBy(col("visitor_key").alias("visitor_id"), "channel")
        .count()
    )
    return (
        per_visitor.join(households, "visitor_id")
        .withColumn("channel", explode(array("channel", lit("All"))))
        .groupBy("channel", "household_id", "visitor_id")
        .agg(F.sum("count").alias("plays"))
        .groupBy("channel")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("visitors"),
            count_distinct("household_id").alias("households"),
        )
        .withColumn("plays_per_household", expr("plays / households"))
    )


def _build_shared_ip_edges(plays: DataFrame, max_visitors_per_ip: int) -> DataFrame:
    """Link each visitor of an IP to that IP's smallest visitor key, forming a star graph instead of all pairs."""
    ip_visitors = plays.where("ip != ''").select("ip", "visitor_key").distinct()
    # One visitor over the limit is enough to detect a gateway, so no task has to process all of its visitors.
    capped_visitors = top_per_group(
        ip_visitors, ["ip"], ["visitor_key"], max_visitors_per_ip + 1
    )
    ip_window = Window.partitionBy("ip")
    return (
        capped_visitors.select(
            F.min("visitor_key").over(ip_window).alias("a"),
            col("visitor_key").alias("b"),
            count("*").over(ip_window).alias("visitors"),
        )
        .where(f"a != b AND visitors <= {max_visitors_per_ip}")
        .select("a", "b")
    )
