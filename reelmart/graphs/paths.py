"""PageRank and completion probabilities from viewers' video-to-video transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from reelmart.operators.fixed_point import solve_fixed_point
from reelmart.operators.lookup import lookup
from reelmart.plans.journeys import take_until_first_completion, get_video_transitions
from reelmart.storage.folders import materialize


def compute_journey_pagerank(plays: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each video in the transition graph.

    Random jumps and dangling nodes both distribute their score uniformly, so together they add the
    same constant to every video. Solving with that constant set to 1 and normalizing the scores to sum
    to 1 gives the exact ranks, without summing over the dangling nodes in every iteration.
    """
    transition_counts = (
        get_video_transitions(plays).groupBy("from_media_id", "to_media_id").count()
    )
    transitions = materialize(transition_counts.toDF("source", "target", "moves"))
    videos = materialize(
        transitions.selectExpr(
            "stack(2, target, moves, 0L, source, 0L, moves) AS (node, moves_in, moves_out)"
        )
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    edges = lookup(
        transitions, videos.selectExpr("node AS source", "moves_out"), ["source"]
    )
    ranks = solve_fixed_point(
        videos.selectExpr("node", "1D AS base"),
        edges.selectExpr(
            "source", "target", f"{damping}D * moves / moves_out AS weight"
        ),
    )
    scores = ranks.select(
        "node", (col("value") / ranks.agg(F.sum("value")).scalar()).alias("score")
    )
    return scores.join(videos, "node").withColumnRenamed("node", "media_id")


def compute_completion_probabilities(plays: DataFrame) -> DataFrame:
    """Compute the probability that a viewer of each video completes either that video or a later one.

    Journeys form a Markov chain over videos, with completion and drop-off as absorbing states.
    Replays are self-loops that only delay the outcome, so they are factored out before solving.
    Otherwise, a visitor who replays one video a million times would slow convergence proportionally.
    """
    steps = materialize(
        take_until_first_completion(plays, "media_id", source=plays)
        .groupBy("previous_step", "media_id")
        .agg(count("*").alias("plays"), count_if("completed").alias("completions"))
    )
    videos = materialize(
        steps.groupBy(col("media_id").alias("node")).agg(
            F.sum("plays").alias("journey_plays"),
            F.sum("completions").alias("completions"),
            expr("sum(IF(previous_step = media_id, 0, plays)) AS stays"),
        )
    )
    reversed_transitions = steps.where("previous_step != media_id").selectExpr(
        "media_id AS source", "previous_step AS target", "plays"
    )
    edges = lookup(
        reversed_transitions, videos.selectExpr("node AS target", "stays"), ["target"]
    )
    probabilities = solve_fixed_point(
        videos.selectExpr("node", "completions / stays AS base"),
        edges.selectExpr("source", "target", "plays / stays AS weight"),
    )
    return videos.join(probabilities, "node").selectExpr(
        "node AS media_id",
        "journey_plays",
        "completions",
        "greatest(0, least(value, 1)) AS success_chance",
    )
