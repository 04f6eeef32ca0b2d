-- uses: delivery_fields AS raw_fields, checked_fields
SELECT delivery_id, source, lead_id, ingested_at, count(rule) = 0 AS accepted,
       coalesce(list_sort(list(rule || ':' || column_name) FILTER (rule IS NOT NULL)), []) AS reasons
FROM lead_deliveries JOIN checked_fields USING (delivery_id)
GROUP BY delivery_id, source, lead_id, ingested_at
