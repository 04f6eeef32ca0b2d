-- uses: keyed_leads
SELECT lead_id, phone_e164 AS person_key,
       count(*) OVER (PARTITION BY phone_e164) AS person_lead_count,
       row_number() OVER person AS person_lead_rank,
       (received_at <= lag(received_at) OVER person + INTERVAL 720 HOUR) IS TRUE AS is_repeat_lead
FROM keyed_leads
WINDOW person AS (PARTITION BY phone_e164 ORDER BY received_at, lead_id)
