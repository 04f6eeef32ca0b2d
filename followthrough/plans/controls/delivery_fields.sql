SELECT delivery_id, column_name, written
FROM (SELECT * EXCLUDE (partner_lead_id, batch_id, ingested_at) FROM lead_deliveries)
UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id))))
