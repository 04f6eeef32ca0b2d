-- uses: delivery_quarantine
WITH typed AS (
    SELECT delivery_id,
           max(as_time) FILTER (column_name = 'received_at') AS received_at,
           max(as_boolean) FILTER (column_name = 'consent_sms') AS consent_sms,
           max(as_boolean) FILTER (column_name = 'consent_call') AS consent_call
    FROM checked_fields
    WHERE delivery_id IN (SELECT delivery_id FROM delivery_quarantine WHERE accepted)
    GROUP BY delivery_id
), versions AS (
    SELECT * FROM leads
    UNION ALL BY NAME
    SELECT * FROM (SELECT * EXCLUDE (received_at, consent_sms, consent_call) FROM lead_deliveries) JOIN typed USING (delivery_id)
)
SELECT * EXCLUDE (delivery_id, partner_lead_id, batch_id, ingested_at),
       '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164, delivery_id, batch_id, ingested_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY ingested_at DESC NULLS LAST, delivery_id DESC) = 1
