"""Logistic regression that returns the fitted model as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.scratch import materialize


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true as an expression over ``features``.

    Features must be finite and non-null. Rows with the same label and features are aggregated into one
    weighted row, so low-cardinality features keep iterations cheap at any scale. If the training data
    does not contain both classes, the result is the Laplace-smoothed positive rate.
    """
    feature_cols = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    weighted_df = materialize(
        train_df.withColumns(feature_cols)
        .groupBy(label.cast("double").alias("label"), *feature_cols)
        .count()
    )
    class_counts = dict(weighted_df.groupBy("label").agg(F.sum("count")).collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))
    assembled_df = weighted_df.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(
            model.coefficients.toArray(), feature_cols.values(), strict=True
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
