-- uses: kept_leads
SELECT * EXCLUDE (file_name, line_no, well_formed)
FROM read_attempt_files ANTI JOIN (FROM extract_violations WHERE table_name = 'outreach_attempts') USING (file_name, line_no)
WHERE lead_id IN (SELECT lead_id FROM kept_leads)
