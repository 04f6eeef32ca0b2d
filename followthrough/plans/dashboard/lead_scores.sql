-- uses: lead_progress
-- Each lead's contribution to the six headline metrics. All are averaged except the last, which is counted.
SELECT lead_id, source, received_at, consent_sms, attempts,
       (first_touch_at < received_at + INTERVAL 930 SECOND) IS TRUE AS is_timely,
       (outcome >= 4 AND is_timely)::INT AS succeeded,
       (outcome <= 3)::INT AS failed,
       is_timely::INT AS timely,
       CASE outcome WHEN 3 THEN 0 WHEN 4 THEN 1 END AS completed,
       (outcome = 5)::INT AS connected,
       CASE WHEN outcome <= 2 OR (texts > 0 AND NOT may_text) OR last_attempt_at > first_connect_at
                 OR count(*) OVER (PARTITION BY phone_e164) > 1 THEN 1 END AS critical
FROM lead_progress
