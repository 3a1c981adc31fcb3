-- Every table's size after the raw tables are profiled, checked, and run without their null-id rows.
-- uses: user_analytics, raw_facts, profile_sources, validation_log, quarantine_null_ids
WITH findings AS (
    SELECT if(count(*) FILTER (in_history) > 1, count(*), 0) + count(*) FILTER (in_history AND backwards) AS captured
    FROM raw_facts
    WHERE NOT lacks_id
    GROUP BY source, record_id
    UNION ALL
    SELECT count(*) FROM quarantine_null_ids
), sizes (table_name, row_count, control_total) AS (
    SELECT 'src_billing_transactions', count(*), sum(amount) FROM src_billing_transactions
    UNION ALL SELECT 'src_network_sessions', count(*), sum(data_used_mb) FROM src_network_sessions
    UNION ALL SELECT 'src_customers', count(*), 0 FROM src_customers
    UNION ALL SELECT 'profile_sources', count(*), sum(distinct_values)::BIGINT FROM profile_sources
    UNION ALL SELECT 'validation_log', count(*), sum(issue_count)::BIGINT FROM validation_log
    UNION ALL SELECT 'quarantine', sum(captured)::BIGINT, 0 FROM findings
    UNION ALL SELECT 'stg_billing', count(*), sum(amount) FROM stg_billing
    UNION ALL SELECT 'stg_sessions', count(*), sum(session_duration_sec)::BIGINT FROM stg_sessions
    UNION ALL SELECT 'stg_customers', count(*), 0 FROM stg_customers
    UNION ALL SELECT 'agg_user_revenue', count(*), sum(total_revenue) FROM agg_user_revenue
    UNION ALL SELECT 'agg_user_usage', count(*), sum(total_data_used_mb) FROM agg_user_usage
    UNION ALL SELECT 'agg_monthly_revenue', count(*), sum(total_revenue) FROM agg_monthly_revenue
    UNION ALL SELECT 'agg_arpu', count(*), sum(arpu) FROM agg_arpu
    UNION ALL SELECT 'session_buckets', count(*), 0 FROM session_buckets
    UNION ALL SELECT 'agg_session_distribution', count(*), sum(long_sessions)::BIGINT FROM agg_session_distribution
    UNION ALL SELECT 'user_analytics', count(*), sum(total_revenue) FROM user_analytics
)
SELECT table_name, row_count, coalesce(control_total, 0)::DECIMAL(28, 2) AS control_total FROM sizes
