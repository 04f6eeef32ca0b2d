-- uses: ordered_attempts, lead_progress, lead_zones
SELECT attempt_id, lead_id, channel, attempted_at, a.status, a.agent_id, attempt_number,
       round(date_diff('microsecond', received_at, attempted_at) / 6e7)::INT AS minutes_since_received,
       round(date_diff('microsecond', lag(attempted_at) OVER (PARTITION BY lead_id ORDER BY attempt_number),
                       attempted_at) / 6e7)::INT AS minutes_since_prev_attempt,
       hour(timezone(lead_timezone, timezone('America/Chicago', attempted_at)))::INT AS lead_local_hour,
       CASE WHEN is_connect THEN 'Contact made'
            WHEN is_touch THEN 'Touch, no contact'
            ELSE 'Not a touch at all (carrier failure)' END AS what_it_meant,
       CASE WHEN is_connect THEN 'Stop outreach, hand to agent match, write status back'
            WHEN is_touch THEN 'Continue cadence'
            ELSE 'Switch to a call now, never retry SMS' END AS should_have_triggered,
       lead_local_hour NOT BETWEEN 8 AND 20 AS outside_quiet_hours,
       hour(attempted_at) NOT BETWEEN 7 AND 20 AS is_outside_ops_hours,
       channel = 'sms' AND NOT may_text AS sms_without_consent,
       (attempted_at > first_connect_at) IS TRUE AS after_connect
FROM ordered_attempts a JOIN lead_progress USING (lead_id) JOIN lead_zones USING (lead_id)
