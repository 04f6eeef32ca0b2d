-- uses: extract_violations
SELECT * EXCLUDE (file_name, line_no, well_formed, phone_e164)
FROM read_lead_files ANTI JOIN (FROM extract_violations WHERE table_name = 'leads') USING (file_name, line_no)
