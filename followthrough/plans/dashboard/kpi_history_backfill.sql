-- uses: keyed_leads, ordered_attempts
WITH tallied AS (
    SELECT as_of, l.lead_id, source, phone_e164, received_at, may_text, touches_owed,
           count(*) FILTER (is_touch) AS touches, count(*) FILTER (channel = 'sms') AS texts,
           min(attempted_at) AS first_attempt_at, min(attempted_at) FILTER (is_touch) AS first_touch_at,
           min(attempted_at) FILTER (is_connect) AS first_connect_at, max(attempted_at) AS last_attempt_at
    FROM generate_series(TIMESTAMP '2025-10-21', TIMESTAMP '2026-03-13', INTERVAL 1 DAY) AS midnights(as_of)
    JOIN keyed_leads l ON received_at <= as_of
    LEFT JOIN ordered_attempts a ON a.lead_id = l.lead_id AND attempted_at <= as_of
    GROUP BY ALL
), judged AS (
    SELECT as_of, source, touches, first_connect_at IS NOT NULL AS connected,
           connected OR touches >= touches_owed AS finished,
           (first_touch_at < received_at + INTERVAL 930 SECOND) IS TRUE AS timely,
           touches = 0 OR (texts > 0 AND NOT may_text) OR last_attempt_at > first_connect_at
               OR count(phone_e164) OVER (PARTITION BY as_of, phone_e164) > 1 AS critical,
           CASE WHEN finished THEN NULL
                WHEN first_attempt_at IS NULL THEN received_at + INTERVAL 15 MINUTE
                WHEN touches = 0 THEN last_attempt_at + INTERVAL 5 MINUTE
                WHEN may_text AND texts = 0 THEN first_attempt_at + INTERVAL 20 MINUTE
                ELSE received_at + INTERVAL 360 MINUTE END AS due_at
    FROM tallied
)
SELECT as_of, source, count(*) AS leads,
       avg((finished AND timely)::INT) AS handling_success_rate, avg((NOT finished)::INT) AS process_failure_rate,
       avg(timely::INT) AS sla_attainment,
       avg(finished::INT) FILTER (touches > 0 AND NOT connected) AS cadence_completion,
       avg(connected::INT) AS connect_rate, count(*) FILTER (critical) AS critical_exceptions,
       count(*) FILTER (due_at < as_of) AS overdue
FROM judged
GROUP BY as_of, source
