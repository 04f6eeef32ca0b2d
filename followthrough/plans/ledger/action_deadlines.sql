-- uses: log_clock, owed_actions
WITH timed AS (
    SELECT lead_id, received_at, due_at,
           (SELECT as_of FROM log_clock) AS as_of,
           date_diff('microsecond', due_at, (SELECT as_of FROM log_clock)) / 3.6e9 AS hours_past
    FROM leads LEFT JOIN owed_actions USING (lead_id)
)
SELECT lead_id, as_of,
       round(date_diff('microsecond', received_at, as_of) / 3.6e9)::INT AS lead_age_hours,
       due_at AS next_action_due_at,
       CASE WHEN hours_past > 24 THEN 'Overdue 24h+' WHEN hours_past > 1 THEN 'Overdue 1h+' WHEN hours_past > 0 THEN 'Overdue'
            ELSE if(due_at IS NULL, 'Complete', 'Not yet due') END AS next_action_status,
       if(hours_past > 0, round(hours_past)::INT, NULL) AS hours_overdue
FROM timed
