-- uses: keyed_leads, ordered_attempts
WITH outreach AS (
    SELECT *, min(attempted_at) FILTER (is_connect) OVER (PARTITION BY phone_e164) AS reached_at
    FROM keyed_leads LEFT JOIN ordered_attempts USING (lead_id)
)
SELECT phone_e164, count(DISTINCT lead_id) AS leads, count(attempt_id) AS attempts, count(DISTINCT agent_id) AS agents,
       count(DISTINCT lead_id) FILTER (is_connect) AS connected_leads, min(reached_at) AS first_connect_at,
       count(*) FILTER (attempted_at > reached_at) AS attempts_after_connect
FROM outreach
GROUP BY phone_e164
HAVING count(DISTINCT lead_id) > 1
