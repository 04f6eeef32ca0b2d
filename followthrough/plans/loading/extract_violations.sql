-- uses: read_lead_files, read_attempt_files
SELECT table_name, file_name, line_no, 'malformed' AS rule, '*' AS column_name FROM split_lines WHERE NOT well_formed
UNION ALL
SELECT table_name, file_name, line_no, rule, column_name FROM checked_fields WHERE rule IS NOT NULL
UNION ALL
SELECT table_name, file_name, line_no, 'primary_key', agreed[1] FROM parsed_lines WHERE texts[agreed[1]] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, texts[agreed[1]] ORDER BY file_name, line_no) > 1
UNION ALL
SELECT 'outreach_attempts', file_name, line_no, 'foreign_key', 'lead_id'
FROM read_attempt_files ANTI JOIN read_lead_files USING (lead_id)
WHERE lead_id IS NOT NULL
