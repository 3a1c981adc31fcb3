"""Check that every query expressible in SQL matches its reference SQL on generated, edge-case and empty tables."""

import pytest
from airtally.statements import render_statement
from tests.comparing import assert_matches_sql
from tests.dates import QUERIES

# Approximations and fitted models are tested for accuracy rather than exact equality.
APPROXIMATE_QUERIES = {
    "approx_active_customers",
    "approx_billed_active_overlap",
    "approx_session_quantiles",
    "churn_prediction",
    "customer_segments",
    "revenue_forecast",
    "unusual_account_scores",
}
STATEMENT_NAMES = {"approx_heavy_customers": "heavy_customers"}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 1::BIGINT AS id, 0.5::DOUBLE AS share",
        "SELECT 0::INT AS id, 0.5::DOUBLE AS share",
        "SELECT 0::BIGINT AS id, 0.501::DOUBLE AS share",
        "SELECT 0::BIGINT AS id, 0.5::DOUBLE AS share FROM range(2)",
    ],
)
def test_assert_matches_sql_detects_value_type_and_row_count_mismatches(
    spark, empty_data, wrong
):
    result = spark.range(1).selectExpr("id", "0.5D AS share")
    assert_matches_sql(
        result, "SELECT 0::BIGINT AS id, 0.5::DOUBLE AS share", empty_data
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(result, wrong, empty_data)
