-- Why each unread fact was missed.
-- uses: unread_facts
SELECT source, record_id, customer_id, event_ts, ingested_at,
       floor((epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000)::BIGINT AS lag_sec,
       if(EXISTS (FROM run_ranges WHERE event_ts >= range_start AND event_ts < window_end), 'late', 'no_run') AS reason
FROM unread_facts
