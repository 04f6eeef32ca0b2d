SELECT 'leads' AS table_name, * FROM lead_csv_lines
UNION ALL
SELECT 'outreach_attempts', * FROM attempt_csv_lines
