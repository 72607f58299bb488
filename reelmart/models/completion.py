"""Play completion prediction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, xxhash64

from reelmart.functions.engagement import CHANNELS, is_completed
from reelmart.functions.times import parse_local_date
from reelmart.models.logistic import fit_logistic_regression
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import get_latest_plays, with_channel
from reelmart.storage.folders import materialize

# Target-encoded columns and their smoothing weights, in plays at the global completion rate.
# Smoothing keeps groups with little history close to the global rate.
PRIOR_PLAYS = {"media_id": 20, "visitor_key": 5, "device": 50}

FEATURES = (
    *[f"ln({group_col}_rate / (1 - {group_col}_rate))" for group_col in PRIOR_PLAYS],
    *[f"channel = '{channel}'" for channel in CHANNELS],
    "is_mobile IS TRUE",
    "IF(duration_secs BETWEEN 1 AND 1e6, ln(duration_secs), 0)",
    "(duration_secs BETWEEN 1 AND 1e6) IS TRUE",
)


def score_completions(plays: DataFrame, metadata: DataFrame, cutoff: date) -> DataFrame:
    """Train on plays before `cutoff` and predict the completion probability of plays on or after it."""
    examples = materialize(
        _build_examples(plays, metadata).withColumn("is_past", col("date") < cutoff)
    )
    train_df = examples.where("is_past")
    global_rate = train_df.selectExpr(
        "(count_if(completed) + 1) / (count(*) + 2)"
    ).first()[0]

    features_df = examples
    for group_col, prior_plays in PRIOR_PLAYS.items():
        group_stats = train_df.groupBy(group_col).agg(
            count("*").alias("seen"), count_if("completed").alias("finished")
        )
        # Leave-one-out encoding: exclude each training example from its own rate to avoid target leakage.
        completed_count_sql = "coalesce(finished - int(is_past AND completed), 0)"
        play_count_sql = "coalesce(seen - int(is_past), 0)"
        features_df = lookup(features_df, group_stats, [group_col]).selectExpr(
            "* EXCEPT (seen, finished)",
            f"({completed_count_sql} + {prior_plays * global_rate!r}D) / ({play_count_sql} + {prior_plays}) AS {group_col}_rate",
        )
    probability = fit_logistic_regression(
        features_df.where("is_past"), FEATURES, "completed"
    )
    return features_df.where("NOT is_past").select(
        "event_key", "completed", probability.alias("probability")
    )


def _build_examples(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    latest_plays = get_latest_plays(
        with_channel(plays, metadata, "duration_secs"),
        "media_id",
        "visitor_key",
        "channel",
        "duration_secs",
        "percent_viewed",
        parse_local_date("received_at").alias("date"),
        xxhash64("user_agent_details").alias("device"),
        col("user_agent_details.mobile").alias("is_mobile"),
    )
    valid_plays = latest_plays.where(
        "date IS NOT NULL AND percent_viewed BETWEEN 0 AND 1"
    )
    return valid_plays.withColumn("completed", is_completed()).drop("percent_viewed")
