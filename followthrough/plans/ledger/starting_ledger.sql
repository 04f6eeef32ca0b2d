-- The three columns of the stored tables' ledger by which an update is recognized.
WITH facts AS (
    SELECT lead_id, received_at, consent_sms IS TRUE AS may_text,
           right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits,
           count(attempt_id) AS attempts,
           count(CASE WHEN NOT starts_with(a.status, 'failed') THEN 1 END) AS touches,
           bool_or(a.status = 'completed') AS connected, bool_or(channel = 'sms') AS texted,
           min(attempted_at) AS first_at, max(attempted_at) AS last_at
    FROM leads LEFT JOIN outreach_attempts a USING (lead_id)
    GROUP BY ALL
), timed AS (
    SELECT *,
           CASE WHEN connected OR touches >= if(may_text, 3, 2) THEN NULL
                WHEN touches = 0 THEN coalesce(last_at + INTERVAL 5 MINUTE, received_at + INTERVAL 15 MINUTE)
                ELSE if(may_text AND NOT texted, first_at + INTERVAL 20 MINUTE, received_at + INTERVAL 360 MINUTE)
           END AS due_at,
           date_diff('microsecond', due_at, (SELECT max(attempted_at) FROM outreach_attempts)) / 3.6e9 AS hours_past
    FROM facts
)
SELECT lead_id, attempts,
       count(*) OVER (PARTITION BY digits) > 1 AS flag_duplicate_journey,
       CASE WHEN hours_past > 24 THEN 'Overdue 24h+' WHEN hours_past > 1 THEN 'Overdue 1h+' WHEN hours_past > 0 THEN 'Overdue'
            ELSE if(due_at IS NULL, 'Complete', 'Not yet due') END AS next_action_status
FROM timed
