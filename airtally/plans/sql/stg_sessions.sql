-- The latest version of each session in the history.
-- uses: chosen_sessions
SELECT * EXCLUDE (reported_mb) FROM chosen_sessions
