"""Multivariate anomaly detection on account billing and usage.

Fixed rules check a single ratio. The Mahalanobis distance also detects accounts whose measures are individually normal
but anomalous in combination, such as many sessions with very little data usage.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from airtally.folders import materialize
from airtally.functions.numbers import log_scale
from airtally.insights.customer_value import classify_mismatch

MEASURES = (
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "total_sessions",
)
# 99.9th percentile of the squared distance for normally distributed data (chi-squared, four degrees of freedom).
OUTLIER_THRESHOLD = 18.467
N_REFITS = 2
# Added to the diagonal to keep the covariance matrix invertible when measures are constant or collinear.
RIDGE = 1e-4

_LOG_COLUMNS = [f"log_{name}" for name in MEASURES]


class _GaussianModel(NamedTuple):
    """Mean and precision (inverse covariance) matrix of the log-scaled measures of inlier accounts."""

    mean: np.ndarray
    precision: np.ndarray

    def surprises(self) -> list[Column]:
        """Return each measure's z-score conditional on the other measures."""
        return [
            self._combine(row / np.sqrt(row[index]))
            for index, row in enumerate(self.precision)
        ]

    def squared_distance(self) -> Column:
        return sum(
            F.pow(self._combine(axis), 2)
            for axis in np.linalg.cholesky(self.precision).T
        )

    def _combine(self, weights: np.ndarray) -> Column:
        return sum(
            col(name) * float(weight) for name, weight in zip(_LOG_COLUMNS, weights)
        ) - float(weights @ self.mean)


def score_account_anomalies(analytics: DataFrame) -> DataFrame:
    """Compute each active customer's ``unusual_score``, with the most anomalous measure and its direction.

    The model is refitted without the detected outliers, so they cannot mask themselves by inflating the covariance.
    ``rule_mismatch`` holds the rule-based classification; an anomaly without one was missed by the fixed rules.
    """
    active = analytics.filter(col("total_transactions") + col("total_sessions") > 0)
    log_features = (
        log_scale(name).alias(log_name)
        for name, log_name in zip(MEASURES, _LOG_COLUMNS)
    )
    accounts = materialize(active.select("customer_id", *MEASURES, *log_features))

    model = _fit_gaussian(accounts)
    for _ in range(N_REFITS):
        model = _fit_gaussian(
            accounts.filter(model.squared_distance() <= OUTLIER_THRESHOLD)
        )

    residuals = (
        struct(F.abs(z_score), lit(name).alias("measure"), (z_score > 0).alias("high"))
        for name, z_score in zip(MEASURES, model.surprises())
    )
    return accounts.withColumns(
        {"squared": model.squared_distance(), "worst": greatest(*residuals)}
    ).select(
        "customer_id",
        *MEASURES,
        sqrt("squared").alias("unusual_score"),
        (col("squared") > OUTLIER_THRESHOLD).alias("unusual"),
        col("worst.measure").alias("least_expected"),
        when(col("worst.high"), "high").otherwise("low").alias("direction"),
        classify_mismatch().alias("rule_mismatch"),
    )


def _fit_gaussian(accounts: DataFrame) -> _GaussianModel:
    means = array(*map(avg, _LOG_COLUMNS))
    covariances = array(
        *(
            covar_pop(*sorted([col_a, col_b]))
            for col_a in _LOG_COLUMNS
            for col_b in _LOG_COLUMNS
        )
    )
    mean, covariance = (
        np.nan_to_num(np.array(values, float))
        for values in accounts.agg(means, covariances).first()
    )
    n_features = len(_LOG_COLUMNS)
    return _GaussianModel(
        mean,
        np.linalg.inv(
            covariance.reshape(n_features, n_features) + RIDGE * np.eye(n_features)
        ),
    )
