-- uses: streamed_leads, streamed_attempts, stream_clock
-- A lead's state can change only at its receipt or at an attempt, so it is worked out afresh at each of those moments.
WITH moments AS (
    SELECT lead_id, received_at AS moment FROM streamed_leads
    UNION
    SELECT lead_id, attempted_at FROM streamed_attempts JOIN streamed_leads USING (lead_id) WHERE attempted_at > received_at
), states AS (
    SELECT m.lead_id, moment, lead(moment) OVER (PARTITION BY m.lead_id ORDER BY moment) AS next_moment,
           count(*) FILTER (NOT starts_with(status, 'failed')) AS touches,
           count(*) FILTER (status = 'completed') AS connects, count(*) FILTER (channel = 'sms') AS texts,
           min(attempted_at) AS first_at, max(attempted_at) AS last_at
    FROM moments m LEFT JOIN streamed_attempts a ON a.lead_id = m.lead_id AND attempted_at <= moment
    GROUP BY m.lead_id, moment
), owed AS (
    SELECT lead_id, coalesce(next_moment, (SELECT as_of FROM stream_clock)) AS held_until,
           CASE WHEN first_at IS NULL THEN {what: 'Route and place the first call', due: received_at + INTERVAL 15 MINUTE}
                WHEN touches = 0 THEN {what: 'Call instead: the SMS path is unusable', due: last_at + INTERVAL 5 MINUTE}
                WHEN consent_sms AND texts = 0 THEN {what: 'Send the follow-up text', due: first_at + INTERVAL 20 MINUTE}
                ELSE {what: 'Place the follow-up call', due: received_at + INTERVAL 360 MINUTE} END AS task
    FROM states JOIN streamed_leads USING (lead_id)
    WHERE connects = 0 AND touches < if(consent_sms, 3, 2)
)
SELECT DISTINCT lead_id, task.what AS next_expected_action, task.due AS next_action_due_at FROM owed WHERE task.due < held_until
