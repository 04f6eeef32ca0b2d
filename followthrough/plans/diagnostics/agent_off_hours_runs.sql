WITH off_hours AS (
    SELECT *, attempted_at > lag(attempted_at) OVER (PARTITION BY agent_id ORDER BY attempted_at) + INTERVAL 30 MINUTE AS after_pause
    FROM outreach_attempts
    WHERE hour(attempted_at) NOT BETWEEN 7 AND 20
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY agent_id ORDER BY attempted_at) AS run FROM off_hours
)
SELECT agent_id, min(attempted_at) AS run_start, max(attempted_at) AS run_end, count(*) AS attempts, count(DISTINCT lead_id) AS leads
FROM runs
GROUP BY agent_id, run
