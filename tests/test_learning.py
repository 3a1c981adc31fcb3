"""Evaluate fitted models on held-out data or against reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from airtally.folders import materialize
from airtally.learning import anomalies, segments
from airtally.learning.churn import predict_churn
from airtally.learning.forecast import forecast_revenue
from airtally.learning.usage import estimate_missing_usage
from airtally.models.analytics import METRIC_COLUMNS
from airtally.models.inputs import read_staged_tables
from airtally.periods import instant
from airtally.sources.feeds import SESSIONS
from airtally.statements import render_statement
from tests.building import make_df, make_raw_df, write_tables
from tests.comparing import run_duckdb_query, collect_sorted_rows
from tests.dates import HISTORY, QUERIES

CUTOFF = instant("2026-04-13")
MAY = date(2026, 5, 1)
MODELS = [
    "churn_prediction",
    "revenue_forecast",
    "customer_segments",
    "unusual_account_scores",
]


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def staged(spark, medium_data):
    return [materialize(df) for df in read_staged_tables(spark, medium_data, HISTORY)]


@pytest.fixture(scope="module")
def events(medium_data):
    return run_duckdb_query(render_statement("staged_activity"), medium_data)


@pytest.fixture(scope="module")
def churn(spark, medium_data):
    return to_pandas_by_customer(QUERIES["churn_prediction"](spark, medium_data))


@pytest.fixture(scope="module")
def forecast(spark, medium_data):
    return to_pandas_by_customer(QUERIES["revenue_forecast"](spark, medium_data))


def filter_facts_before(staged, cutoff):
    _, billing, sessions = staged
    return billing.where(col("transaction_ts") < cutoff), sessions.where(
        col("start_ts") < cutoff
    ).repartition(3)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_churn_population_and_labels_match_reference(churn, events, medium_data):
    customer_events = events[
        events.customer_id.isin(
            run_duckdb_query(render_statement("stg_customers"), medium_data).customer_id
        )
    ]
    last_activity = (
        customer_events[customer_events.event_ts < CUTOFF]
        .groupby("customer_id")
        .event_ts.max()
    )
    assert churn.last_activity.to_dict() == last_activity.to_dict()
    assert (
        churn.churned
        != churn.index.isin(
            customer_events[customer_events.event_ts >= CUTOFF].customer_id
        )
    ).all()


def test_churn_scores_outperform_recency_and_constant_baselines(churn):
    recency_auc = compute_roc_auc(churn.churned, CUTOFF - churn.last_activity)
    assert compute_roc_auc(churn.churned, churn.churn_score) > recency_auc
    assert ((churn.churn_score - churn.churned) ** 2).mean() < churn.churned.var(
        ddof=0
    ) / 2


def test_churn_scores_have_no_leakage_from_post_cutoff_data(churn, staged):
    pre_cutoff_churn = to_pandas_by_customer(
        predict_churn(staged[0], *filter_facts_before(staged, CUTOFF), CUTOFF)
    )
    assert pre_cutoff_churn.churn_score.to_dict() == pytest.approx(
        churn.churn_score.to_dict(), abs=1e-6
    )


def test_forecast_population_and_actuals_match_reference(forecast, events):
    payments = events[events.amount.notna()]
    assert set(forecast.index) == set(
        payments[payments.event_ts < instant(MAY)].customer_id
    )
    for column, month in (
        ("previous_revenue", "2026-04"),
        ("actual_revenue", "2026-05"),
    ):
        revenue = (
            payments[payments.event_ts.dt.strftime("%Y-%m") == month]
            .groupby("customer_id")
            .amount.sum()
        )
        assert (
            forecast[column].tolist()
            == revenue.reindex(forecast.index, fill_value=0).tolist()
        )


def test_forecast_outperforms_previous_month_and_zero_baselines(forecast):
    previous, actual, predicted = forecast.astype(float).to_numpy().T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).mean() < 0.9 * min(
        abs(previous - actual).mean(), abs(actual).mean()
    )


def test_forecast_has_no_leakage_from_target_month(forecast, staged):
    pre_cutoff_forecast = to_pandas_by_customer(
        forecast_revenue(*filter_facts_before(staged, instant(MAY)), MAY)
    )
    assert pre_cutoff_forecast.predicted_revenue.to_dict() == pytest.approx(
        forecast.predicted_revenue.to_dict()
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, n_clusters, n_init=20):
    """Return the lowest within-cluster sum of squares over ``n_init`` randomly initialized k-means runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), n_clusters, replace=False)
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["small_data", "medium_data", "awkward_data"])
def test_segments_are_well_clustered_and_ordered_by_revenue(spark, request, data):
    customers = to_pandas_by_customer(
        QUERIES["customer_segments"](spark, request.getfixturevalue(data))
    ).astype(float)
    log_features = np.log1p(customers[list(segments.MEASURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = squared_distances(
        points.to_numpy(), points.groupby(customers.segment).mean().to_numpy()
    )
    labels = customers.segment.to_numpy(int) - 1

    revenue = customers.groupby("segment").total_revenue.mean()
    assert list(revenue.index) == [1, 2, 3, 4, 5] and revenue.is_monotonic_increasing
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.4 * best_kmeans_cost(
        points.to_numpy(), 5
    )


def make_accounts_df(spark, measures, rows):
    columns = {"customer_id": "string"} | {
        name: METRIC_COLUMNS[name] for name in measures
    }
    return make_df(
        spark, columns, [(f"c{index:03d}", *row) for index, row in enumerate(rows)]
    )


@pytest.mark.parametrize("revenues", [[7], [0, 9], [0, 1, 2, 3, 1_000_000]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, revenues):
    customers = make_accounts_df(
        spark, segments.MEASURES, [(revenue, 5, 1, 0) for revenue in revenues * 20]
    )
    actual = set(
        collect_sorted_rows(
            segments.segment_customers(customers), "segment", "total_revenue"
        )
    )
    assert actual == set(enumerate(revenues, 1))


def test_anomaly_scoring_flags_multivariate_outlier(spark):
    rng = np.random.default_rng(0)
    samples = (
        rng.lognormal(3, 1, (300, 1))
        * [1000, 5, 200, 10]
        * rng.lognormal(0, 0.1, (300, 4))
    )
    typical_rows = [tuple(map(int, row)) for row in samples]
    high_usage_low_revenue = (4_000, 400, 16_000, 800)
    inactive = (0, 0, 0, 0)
    customers = make_accounts_df(
        spark, anomalies.MEASURES, [high_usage_low_revenue, inactive, *typical_rows]
    )

    scores = to_pandas_by_customer(anomalies.score_account_anomalies(customers))
    assert scores.unusual_score.idxmax() == "c000" and "c001" not in scores.index
    assert scores.loc["c000", ["unusual", "least_expected", "direction"]].tolist() == [
        True,
        "total_revenue",
        "low",
    ]
    assert scores.unusual.sum() <= 4

    log_features = np.log1p(scores[list(anomalies.MEASURES)].astype(float))
    inliers = log_features[~scores.unusual]
    precision = np.linalg.inv(inliers.cov(ddof=0) + anomalies.RIDGE * np.eye(4))
    deviations = (log_features - inliers.mean()).to_numpy()
    assert scores.unusual_score.to_numpy() == pytest.approx(
        np.sqrt((deviations @ precision * deviations).sum(axis=1))
    )


def test_usage_imputation_falls_back_from_regression_to_mean_to_null(spark):
    def make_session_row(session_id, end, usage):
        return session_id, "c1", "2026-01-01 00:00:00", f"2026-01-01 00:{end}", usage

    training_rows = [
        ("00:20", "1"),
        ("00:30", "3"),
        ("00:40", "-9"),
        ("02:00", "4"),
        ("02:00", "6"),
    ]
    to_impute = {
        "on the line": "00:50",
        "below zero": "00:05",
        "the mean": "03:00",
        "no fit": "10:00",
        "no time": "00:00",
    }
    rows = [make_session_row(str(n), *row) for n, row in enumerate(training_rows)] + [
        make_session_row(*row, None) for row in to_impute.items()
    ]
    estimates = dict(
        collect_sorted_rows(
            estimate_missing_usage(make_raw_df(spark, SESSIONS, rows), HISTORY),
            "session_id",
            "estimated_mb",
        )
    )
    assert estimates == {
        "on the line": pytest.approx(7),
        "below zero": 0,
        "the mean": 5,
        "no fit": None,
    }


@pytest.mark.filterwarnings("ignore:nobody was active early enough")
@pytest.mark.parametrize("model", MODELS)
def test_models_return_complete_rows_for_edge_case_tiny_and_empty_tables(
    spark, tmp_path, awkward_data, empty_data, model
):
    single_customer_data = write_tables(
        tmp_path,
        src_customers=[("c1", None, None, None, None, "2026-01-01")],
        src_billing_transactions=[
            ("t1", "c1", "-5", None, "2026-01-01 00:00:00", "2026-01-01")
        ],
    )
    data_dirs = (awkward_data, single_customer_data, empty_data)
    edge_case, tiny, empty = (
        to_pandas_by_customer(QUERIES[model](spark, data_dir)) for data_dir in data_dirs
    )
    assert len(edge_case) > 10 and len(tiny) == 1 and len(empty) == 0
    for result in (edge_case, tiny):
        assert result.index.is_unique and result.drop(
            columns="rule_mismatch", errors="ignore"
        ).notna().all(axis=None)
        assert np.isfinite(result.select_dtypes("float")).all(axis=None)
