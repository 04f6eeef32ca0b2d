SELECT delivery_id, source, partner_lead_id, lead_id, batch_id, ingested_at,
       count(*) OVER record AS copies, max(ingested_at) OVER record AS last_ingested_at
FROM lead_deliveries
WHERE source IS NOT NULL AND partner_lead_id IS NOT NULL
WINDOW record AS (PARTITION BY source, partner_lead_id)
QUALIFY row_number() OVER (record ORDER BY ingested_at, delivery_id) = 1
UNION ALL
SELECT delivery_id, source, partner_lead_id, lead_id, batch_id, ingested_at, 1, ingested_at
FROM lead_deliveries
WHERE source IS NULL OR partner_lead_id IS NULL
