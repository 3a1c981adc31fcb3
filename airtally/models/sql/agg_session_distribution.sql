-- Sessions per id and bucket.
-- uses: session_buckets
SELECT customer_id,
       count_if(session_bucket = 'short')::BIGINT AS short_sessions,
       count_if(session_bucket = 'medium')::BIGINT AS medium_sessions,
       count_if(session_bucket = 'long')::BIGINT AS long_sessions
FROM session_buckets
GROUP BY customer_id
