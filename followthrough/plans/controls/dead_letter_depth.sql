-- uses: delivery_quarantine
WITH checked AS (
    SELECT d.*, accepted, reasons FROM lead_deliveries d JOIN delivery_quarantine USING (delivery_id)
), letters AS (
    SELECT coalesce(source, '(unknown)') AS source, unnest(reasons) AS reason, ingested_at,
           NOT EXISTS (SELECT 1 FROM checked good
                       WHERE good.accepted AND good.source = bad.source AND good.partner_lead_id = bad.partner_lead_id
                         AND good.ingested_at > bad.ingested_at) AS is_unresolved
    FROM checked bad
    WHERE NOT accepted
)
SELECT source, reason, count(*) AS parked, count(*) FILTER (is_unresolved) AS unresolved,
       date_diff('microsecond', min(ingested_at) FILTER (is_unresolved), (SELECT max(ingested_at) FROM checked)) / 3.6e9
           AS oldest_age_hours
FROM letters
GROUP BY source, reason
