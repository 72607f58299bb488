"""Visitor segmentation by viewing behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_distinct, expr, lit

from reelmart.plans.staging import get_valid_plays
from reelmart.session import run_concurrently
from reelmart.storage.folders import materialize

FEATURES = ("ln(plays)", "ln(active_days)", "avg_percent", "mobile_share")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def segment_visitors(plays: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each visitor's viewing features and `segment`, assigned by k-means on the standardised features."""
    visitors = materialize(_build_visitor_features(plays))
    feature_stats = visitors.selectExpr(
        *[f"struct(avg({feature}), stddev_pop({feature}))" for feature in FEATURES]
    ).first()
    scaled_features = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(FEATURES, feature_stats)
        if (stddev or 0) > 1e-12
    ]
    if not scaled_features:
        return visitors.withColumn("segment", lit(0))
    features_df = visitors.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    best_model = min(
        run_concurrently(plays.sparkSession, fit_kmeans, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def _build_visitor_features(plays: DataFrame) -> DataFrame:
    return (
        get_valid_plays(plays, "visitor_key")
        .where("percent_viewed BETWEEN 0 AND 1")
        .groupBy(col("visitor_key").alias("visitor_id"))
        .agg(
            count("*").alias("plays"),
            count_distinct("date").alias("active_days"),
            avg("percent_viewed").alias("avg_percent"),
            expr("avg(int(user_agent_details.mobile IS TRUE)) AS mobile_share"),
        )
    )
