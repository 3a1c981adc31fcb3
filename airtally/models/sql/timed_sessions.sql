-- Raw sessions with their times as instants.
SELECT *, parse_time(start_time) AS event_ts, parse_time(end_time) AS end_ts
FROM src_network_sessions
