-- uses: merged_leads
SELECT lead_id, phone_e164, received_at,
       lag(lead_id) OVER person AS previous_lead_id, lag(received_at) OVER person AS previous_received_at
FROM (SELECT *, '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164 FROM merged_leads)
WHERE phone IS NOT NULL
WINDOW person AS (PARTITION BY phone_e164 ORDER BY received_at, lead_id)
QUALIFY received_at <= previous_received_at + INTERVAL 720 HOUR AND lead_id NOT IN (SELECT lead_id FROM leads)
