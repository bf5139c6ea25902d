"""Estimate owners from followers and reviews using robust log-log regression.

Apps are hashed into folds and predicted out-of-fold, so an app's own label never leaks into its
prediction. Spark aggregates the normal equations for all folds in one pass, and only those sums
are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
)

from apptally.operators.daily import get_latest_complete_rows
from apptally.scratch import checkpoint_with_metrics

NUM_FOLDS = 5
MIN_LABELLED_APPS = 10
# After the first fit, residuals above this threshold (in natural log units) are down-weighted with
# Huber weights, so that counts misparsed by a factor of a thousand cannot bias the model.
_ROBUST_RESIDUAL_THRESHOLD = 0.2
_FIT_ITERATIONS = 3
_MAX_LOG_COUNT = float(np.log(2.0**63))


def _feature_columns() -> list[Column]:
    reviews = col("positive_reviews").cast("double") + col("negative_reviews")
    return [lit(1.0), log1p("current_followers"), log1p(reviews)]


def _predict_log_owners(coefficients: np.ndarray, fold_column: str) -> Column:
    """Predict log owners using the model whose index is in `fold_column`."""
    terms = zip(coefficients.T.tolist(), _feature_columns())
    return sum(
        lit(fold_coefs)[col(fold_column)] * feature for fold_coefs, feature in terms
    )


def _fit_weighted_least_squares(training_data: DataFrame, weight: Column) -> np.ndarray:
    """Fit weighted least squares and return one row of coefficients per `model`."""
    features = _feature_columns()
    sum_exprs = [
        F.sum(col("weight") * left * right)
        for left in features
        for right in (*features, col("label"))
    ]
    coefficients = np.zeros((NUM_FOLDS, len(features)))
    per_model = (
        training_data.withColumn("weight", weight).groupBy("model").agg(*sum_exprs)
    )
    for model_index, *totals in per_model.collect():
        equations = np.reshape(totals, (len(features), -1))
        coefficients[model_index] = np.linalg.lstsq(
            equations[:, :-1], equations[:, -1], rcond=1e-10
        )[0]
    return coefficients


def estimate_owners(metrics: DataFrame) -> DataFrame:
    """Predict owners from each app's latest complete row.

    `predicted_owners` is null if fewer than `MIN_LABELLED_APPS` apps have a positive owner count.
    """
    has_label = col("owner_estimation") > 0
    apps, stats = checkpoint_with_metrics(
        get_latest_complete_rows(metrics).withColumn(
            "fold", pmod(F.hash("app_id"), lit(NUM_FOLDS))
        ),
        labelled=count_if(has_label),
    )
    predicted = lit(None).cast("double")
    if stats["labelled"] >= MIN_LABELLED_APPS:
        training_data = (
            apps.filter(has_label)
            .withColumn("label", log("owner_estimation"))
            .withColumn("model", explode(lit(list(range(NUM_FOLDS)))))
            .filter(col("model") != col("fold"))
        )
        weight = lit(1.0)
        for _ in range(_FIT_ITERATIONS):
            coefficients = _fit_weighted_least_squares(training_data, weight)
            residual = F.abs(col("label") - _predict_log_owners(coefficients, "model"))
            weight = 1 / greatest(residual, lit(_ROBUST_RESIDUAL_THRESHOLD))
        clamped_log_owners = greatest(
            _predict_log_owners(coefficients, "fold"), lit(0.0)
        )
        predicted = exp(least(clamped_log_owners, lit(_MAX_LOG_COUNT)))
    return apps.select(
        "app_id", "scrape_date", "owner_estimation", predicted.alias("predicted_owners")
    )
