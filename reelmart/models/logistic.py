"""Logistic regression for the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from reelmart.storage.folders import materialize


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a model for the boolean `label_col` and return the predicted probability as a column expression.

    `features` are SQL expressions that must not be null. If either class is missing from the training
    data, no model can be fitted and the Laplace-smoothed positive rate is returned instead.
    """
    feature_cols = [expr(f"double({feature})") for feature in features]
    labelled_df = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    examples = materialize(labelled_df)
    num_examples, num_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5).fit(examples)
    terms = [
        feature_col * float(weight)
        for feature_col, weight in zip(feature_cols, model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
