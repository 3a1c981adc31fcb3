"""Customer segmentation by revenue and network usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, broadcast, lit, row_number, stddev_pop

from airtally.folders import ScratchFolder, materialize
from airtally.functions.numbers import log_scale
from airtally.session import run_in_parallel

MEASURES = (
    "total_revenue",
    "total_data_used_mb",
    "total_sessions",
    "avg_session_duration_sec",
)


def segment_customers(
    analytics: DataFrame, n_segments: int = 5, n_restarts: int = 3
) -> DataFrame:
    """Assign each customer a ``segment`` by running k-means on the log-scaled, standardised ``MEASURES``.

    Segments are numbered from 1 by ascending mean revenue. The best of several runs is kept, since a single run can
    converge to a poor local optimum. Customers with identical features, such as all inactive ones, are deduplicated into
    one weighted point for training.
    """
    spark = analytics.sparkSession
    customers = materialize(analytics.select("customer_id", *MEASURES))
    features = _standardise_features(customers)
    if features is None:
        return customers.withColumn("segment", lit(1))

    with ScratchFolder(spark) as scratch:
        point_counts = scratch.keep(customers.groupBy(features.alias("point")).count())
        training_set = point_counts.select(
            array_to_vector("point").alias("features"), "count"
        )
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = partial(
            KMeans,
            k=n_segments,
            weightCol="count",
            solver="row",
            initSteps=4,
            tol=0.01,
            maxIter=50,
        )
        models = run_in_parallel(
            spark,
            *(
                partial(kmeans(seed=seed).fit, training_set)
                for seed in range(n_restarts)
            )
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    clustered = best_model.transform(
        customers.withColumn("features", array_to_vector(features))
    )
    segment_lookup = (
        clustered.groupBy("prediction")
        .agg(avg("total_revenue").alias("revenue"))
        .select(
            "prediction",
            row_number().over(Window.orderBy("revenue", "prediction")).alias("segment"),
        )
    )
    return clustered.join(broadcast(segment_lookup), "prediction").select(
        *customers.columns, "segment"
    )


def _standardise_features(customers: DataFrame) -> Column | None:
    """Return an array of z-scores of the log-scaled measures (0 for constant ones), or ``None`` if all are constant."""
    log_features = [log_scale(name) for name in MEASURES]
    stats = customers.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    return array(
        *(
            (value - mean) / stddev if stddev else lit(0.0)
            for value, (mean, stddev) in zip(log_features, stats)
        )
    )
