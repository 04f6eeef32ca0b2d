-- uses: streamed_attempts
WITH new_attempts AS (
    SELECT * FROM streamed_attempts ANTI JOIN outreach_attempts USING (attempt_id)
), first_connects AS (
    SELECT lead_id, attempt_id AS connect_attempt_id, attempted_at AS first_connect_at
    FROM (FROM outreach_attempts UNION ALL BY NAME FROM new_attempts)
    WHERE status = 'completed'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY attempted_at, attempt_id) = 1
)
SELECT attempt_id AS event_id, lead_id, channel, agent_id, attempted_at, connect_attempt_id, first_connect_at
FROM new_attempts JOIN first_connects USING (lead_id)
WHERE attempted_at > first_connect_at
