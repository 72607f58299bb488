"""Anomaly scoring of visitors and IP addresses to detect automated or purchased traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, log10

from reelmart.functions.times import parse_timestamp, time_bucket
from reelmart.operators.lookup import lookup
from reelmart.plans.staging import get_latest_plays
from reelmart.storage.folders import materialize

SUBJECT_KEYS = ["subject_type", "subject_id"]

# Higher is more suspicious for every signal. `partners` counts distinct IPs per visitor, or visitors per IP.
SIGNALS = (
    "plays",
    "peak_minute_plays",
    "hours_of_day",
    "unwatched_plays",
    "videos",
    "partners",
)

# Values are grouped into log-scale bins about 9% wide, so a signal has at most a few hundred bins.
BINS_PER_DOUBLING = 8


def score_traffic(plays: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return one row per visitor and per IP address, with its signals, anomaly `score` and `main_reason`.

    The baseline is each signal's empirical distribution over subjects of the same type. A signal
    adds -log10 of its upper-tail probability to the score: 1 for the top 10%, 2 for the top 1%, and
    so on (based on ECOD, Li et al., 2022). This needs no labels or feature scaling and is robust to
    heavy tails. Subjects scoring at least `threshold` are `flagged`.
    """
    subjects = materialize(_compute_signals(plays))
    score_exprs = [f"surprises['{name}'][{_log_bin_sql(name)}]" for name in SIGNALS]
    reason_exprs = [
        f"({score_expr} AS surprise, '{name}' AS signal)"
        for name, score_expr in zip(SIGNALS, score_exprs)
    ]
    return (
        lookup(subjects, materialize(_fit_baseline(subjects)), ["subject_type"])
        .selectExpr(
            *SUBJECT_KEYS,
            *SIGNALS,
            f"{' + '.join(score_exprs)} AS score",
            f"IF(score > 0, greatest({', '.join(reason_exprs)}).signal, NULL) AS main_reason",
        )
        .withColumn("flagged", col("score") >= threshold)
    )


def _log_bin_sql(column: str) -> str:
    return f"floor({BINS_PER_DOUBLING} * log2(1 + {column}))"


def _fit_baseline(subjects: DataFrame) -> DataFrame:
    """Return one row per subject type, with `surprises` mapping each signal and bin to its anomaly score."""
    signal_window = Window.partitionBy("subject_type", "signal")
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(desc("bin"))
    )
    return (
        subjects.unpivot("subject_type", list(SIGNALS), "signal", "value")
        .groupBy("subject_type", "signal", expr(_log_bin_sql("value")).alias("bin"))
        .count()
        .withColumn("surprise", log10(inverse_tail_prob))
        .groupBy("subject_type", "signal")
        .agg(
            expr("map_from_entries(sort_array(collect_list((bin, surprise)))) AS bins")
        )
        .groupBy("subject_type")
        .agg(expr("map_from_entries(collect_list((signal, bins))) AS surprises"))
    )


def _compute_signals(plays: DataFrame) -> DataFrame:
    minute = time_bucket(parse_timestamp("received_at"), timedelta(minutes=1)).alias(
        "minute"
    )
    is_unwatched = expr("percent_viewed = 0 AS is_unwatched")
    unpivot_sql = "stack(2, 'visitor', visitor_key, ip, 'address', ip, visitor_key)"
    subject_plays = (
        get_latest_plays(plays, "visitor_key", "ip", "media_id", minute, is_unwatched)
        .selectExpr(
            f"{unpivot_sql} AS (subject_type, subject_id, partner)",
            "media_id",
            "minute",
            "is_unwatched",
        )
        .where("subject_id != ''")
    )
    dimensions = ["minute", "media_id", "partner"]
    # Each play is counted once per grouping set, with the other two dimensions null in that row.
    return (
        subject_plays.groupingSets(
            [[*SUBJECT_KEYS, dimension] for dimension in dimensions],
            *SUBJECT_KEYS,
            *dimensions,
        )
        .agg(count("*").alias("plays"), count_if("is_unwatched").alias("unwatched"))
        .groupBy(*SUBJECT_KEYS)
        .agg(
            expr(f"sum(plays) DIV {len(dimensions)} AS plays"),
            expr(f"sum(unwatched) DIV {len(dimensions)} AS unwatched_plays"),
            expr("max(plays) FILTER (WHERE minute IS NOT NULL) AS peak_minute_plays"),
            expr(
                "bigint(bit_count(bit_or(shiftleft(1, int(pmod(minute DIV 60, 24)))))) AS hours_of_day"
            ),
            count("media_id").alias("videos"),
            count("partner").alias("partners"),
        )
        .fillna(0)
    )
