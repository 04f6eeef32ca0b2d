-- uses: source_cells
SELECT table_name, column_name, coalesce(value, 'null') AS value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM source_cells
WHERE column_name IN ('source', 'consent_sms', 'consent_call', 'property_zip', 'lead_type', 'status', 'channel', 'agent_id')
GROUP BY table_name, column_name, source_cells.value
