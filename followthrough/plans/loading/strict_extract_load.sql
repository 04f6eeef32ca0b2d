-- uses: extract_violations
WITH loaded_leads AS (
    SELECT lead_id FROM read_lead_files
    WHERE file_name NOT IN (SELECT file_name FROM extract_violations WHERE table_name = 'leads')
), bad AS (
    SELECT table_name, file_name, line_no, line_no AS bad_line FROM extract_violations
    UNION
    SELECT 'outreach_attempts', file_name, line_no, line_no FROM read_attempt_files ANTI JOIN loaded_leads USING (lead_id)
)
SELECT table_name, file_name, count(*) FILTER (line_no > 1) AS data_rows, count(bad_line) AS bad_rows,
       min(bad_line) AS first_bad_line, bad_rows = 0 AS loaded
FROM extract_lines LEFT JOIN bad USING (table_name, file_name, line_no)
GROUP BY table_name, file_name
