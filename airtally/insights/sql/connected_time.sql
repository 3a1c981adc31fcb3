-- Each customer's sessions merged into episodes.
-- uses: session_intervals
WITH marked AS (
    SELECT *, opens > max(closes) OVER (
                  PARTITION BY customer_id ORDER BY opens, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) AS after_gap
    FROM session_intervals
), episodes AS (
    SELECT customer_id, max(closes) - min(opens) AS seconds, sum(session_duration_sec) AS summed
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY opens) AS episode FROM marked)
    GROUP BY customer_id, episode
)
SELECT customer_id, count(*) AS episodes, sum(seconds)::BIGINT AS connected_sec, max(seconds) AS longest_episode_sec,
       sum(summed - seconds)::BIGINT AS overlap_sec
FROM episodes
GROUP BY customer_id
