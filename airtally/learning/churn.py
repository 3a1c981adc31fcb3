"""Customer churn prediction.

The model is trained on earlier cutoffs, for which both the features and the outcome are already known. To prevent data
leakage, no events at or after the prediction cutoff are used in features or training labels.
"""

import warnings
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, lit, when

from airtally.folders import materialize
from airtally.functions.numbers import floor_div, log_scale, total
from airtally.functions.times import SECONDS_PER_DAY, seconds_between
from airtally.models.analytics import union_activity

# Time buckets are indexed relative to the cutoff: bucket -1 ends at the cutoff and bucket 0 starts at it.
BUCKET_DAYS = 15
CHURN_HORIZON_BUCKETS = 4
TRAINING_CUTOFFS = (-4, -6)
LOOKBACK_BUCKETS = (1, 2, 4, 12)


def predict_churn(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability of 60 inactive days for each customer active before ``cutoff``, with the actual outcome."""
    examples = materialize(
        _build_examples(customers, union_activity(billing, sessions), cutoff)
    )
    with_vectors = examples.withColumn("features", array_to_vector(col("features")))
    training_set = with_vectors.filter(col("cut") < 0).select(
        "features", col("silent").cast("double").alias("label")
    )
    scoring_set = with_vectors.filter(col("cut") == 0)

    if training_set.isEmpty():
        warnings.warn(
            "nobody was active early enough to learn from, so every churn score is 0.5",
            stacklevel=2,
        )
        scored = scoring_set.withColumn("churn_score", lit(0.5))
    else:
        model = LogisticRegression(regParam=0.001).fit(training_set)
        scored = model.transform(scoring_set).withColumn(
            "churn_score", vector_to_array("probability")[1]
        )
    return scored.select("customer_id", "last_activity", "churned", "churn_score")


def _build_examples(
    customers: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build features and labels for each customer and cutoff (training or prediction) with prior activity."""
    bucket = col("slot")
    cutoff_bucket = col("cut")

    def count_events(start: Column, end: Column) -> Column:
        return total(when((bucket >= start) & (bucket < end), col("events")), "bigint")

    def seconds_since_cutoff(ts_col: str) -> Column:
        return seconds_between(lit(cutoff), ts_col)

    def days_before_example_cutoff(ts_col: str) -> Column:
        return (
            cutoff_bucket * BUCKET_DAYS - seconds_since_cutoff(ts_col) / SECONDS_PER_DAY
        )

    inactive_days = days_before_example_cutoff("last_activity")
    daily_rate = col("events") / (
        days_before_example_cutoff("first_activity") - inactive_days + 30
    )
    missed_events = daily_rate * inactive_days
    features = [
        inactive_days,
        daily_rate * 30,
        missed_events,
        *(col(f"recent_{n}") for n in LOOKBACK_BUCKETS),
    ]
    return (
        events.groupBy(
            "customer_id",
            floor_div(
                seconds_since_cutoff("event_ts"), BUCKET_DAYS * SECONDS_PER_DAY
            ).alias("slot"),
        )
        .agg(
            count("*").alias("events"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
        )
        .join(customers, "customer_id", "left_semi")
        .withColumn("cut", explode(lit([0, *TRAINING_CUTOFFS])))
        .groupBy("customer_id", "cut")
        .agg(
            F.min(when(bucket < cutoff_bucket, col("first"))).alias("first_activity"),
            F.max(when(bucket < cutoff_bucket, col("last"))).alias("last_activity"),
            F.sum(when(bucket < cutoff_bucket, col("events"))).alias("events"),
            *(
                count_events(cutoff_bucket - n, cutoff_bucket).alias(f"recent_{n}")
                for n in LOOKBACK_BUCKETS
            ),
            (
                count_events(cutoff_bucket, cutoff_bucket + CHURN_HORIZON_BUCKETS) == 0
            ).alias("silent"),
            (F.max(bucket) < cutoff_bucket).alias("churned"),
        )
        .filter(isnotnull("last_activity"))
        .withColumn("features", array(*map(log_scale, features)))
        .select("customer_id", "cut", "last_activity", "silent", "churned", "features")
    )
