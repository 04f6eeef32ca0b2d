-- uses: owed_actions
WITH sweeps AS (
    SELECT unnest(['2026-03-12 15:30', '2026-03-12 22:00', '2026-03-13 16:00', '2026-03-14 08:00'])::TIMESTAMP AS as_of
), timed AS (
    SELECT as_of, lead_id, source, owed_action, due_at, date_diff('microsecond', due_at, as_of) / 3.6e9 AS hours_past,
           CASE WHEN hours_past > 24 THEN 'Overdue 24h+' WHEN hours_past > 1 THEN 'Overdue 1h+'
                WHEN hours_past > 0 THEN 'Overdue' ELSE 'Not yet due' END AS next_action_status
    FROM leads JOIN owed_actions USING (lead_id), sweeps
)
SELECT as_of, lead_id, source, lag(next_action_status) OVER (PARTITION BY lead_id ORDER BY as_of) AS previous_status,
       next_action_status, owed_action AS next_expected_action, due_at AS next_action_due_at,
       round(hours_past)::INT AS hours_overdue,
       row_number() OVER (PARTITION BY as_of ORDER BY due_at, lead_id) AS queue_position
FROM timed
QUALIFY hours_past > 0 AND previous_status IS DISTINCT FROM next_action_status
